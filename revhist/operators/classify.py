"""Score accounts of the change feed for bot-like behaviour.

Features are per ``(wiki, user_name)`` aggregates of the account's distinct
revisions, computed in one grouped aggregation: volume, page spread, share of
minor edits, comment habits, edits per active hour and whether the name reads as a
bot name. A logistic regression (Spark ML, trained distributed) learns from the
labelled accounts of the training split; every account is then scored.

Accounts whose name's CRC-32 is divisible by 5 are held out of training, so the
model can be judged on labels it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage

FEATURES = [
    "log_revisions",
    "log_pages",
    "minor_share",
    "no_comment_share",
    "log_comment_len",
    "per_active_hour",
    "bot_name",
]


def held_out(user_name: Column) -> Column:
    """The evaluation split: CRC-32 of the UTF-8 name divisible by 5."""
    return F.crc32(F.encode(user_name, "UTF-8")) % 5 == 0


def account_features(feed: DataFrame) -> DataFrame:
    """One row per named account with its behaviour features."""
    revs = feed.where(F.col("user_name").isNotNull()).dropDuplicates(["wiki", "rev_id"])
    comment_len = F.length(F.trim(F.coalesce(F.col("comment"), F.lit(""))))
    agg = revs.groupBy("wiki", "user_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("page_id").alias("pages"),
        F.avg(F.col("minor").cast("double")).alias("minor_share"),
        F.avg((comment_len == 0).cast("double")).alias("no_comment_share"),
        F.avg(comment_len).alias("comment_len"),
        F.count_distinct(F.date_trunc("hour", "ts")).alias("hours"),
    )
    return agg.select(
        "wiki",
        "user_name",
        F.log1p("n").alias("log_revisions"),
        F.log1p("pages").alias("log_pages"),
        "minor_share",
        "no_comment_share",
        F.log1p("comment_len").alias("log_comment_len"),
        (F.col("n") / F.col("hours")).alias("per_active_hour"),
        F.lower("user_name").rlike(r"(^|[^a-z])bot([^a-z]|$)").cast("double").alias("bot_name"),
    )


def labelled(features: DataFrame, flags: DataFrame) -> DataFrame:
    labels = flags.groupBy("wiki", "user_name").agg(F.max("is_bot").cast("double").alias("label"))
    return features.join(labels, ["wiki", "user_name"])


def bot_account_scores(feed: DataFrame, flags: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``wiki, user_name, p_bot, is_bot`` for every named account of the feed."""
    # One small row per account; stored once so training and scoring share it.
    features = stage(account_features(feed), "account-features")
    train = labelled(features, flags).where(~held_out(F.col("user_name")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features)
    p_bot = vector_to_array("probability").getItem(1)
    return scored.select(
        "wiki",
        "user_name",
        p_bot.alias("p_bot"),
        (p_bot >= threshold).cast("int").alias("is_bot"),
    )


def held_out_accuracy(scores: DataFrame, flags: DataFrame) -> DataFrame:
    """Share of held-out labelled accounts whose prediction matches the label."""
    labels = flags.groupBy("wiki", "user_name").agg(F.max("is_bot").alias("label"))
    test = scores.join(labels, ["wiki", "user_name"]).where(held_out(F.col("user_name")))
    return test.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg((F.col("is_bot") == F.col("label")).cast("double")).alias("accuracy"),
    )
