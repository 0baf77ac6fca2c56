"""Jobs over a folder of stored tables (``<folder>/<table>.parquet``) holding the feed.

Each job takes the session and the folder, reads the tables it needs and returns
its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revhist.operators import feed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def feed_rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Contributors of the change feed ranked by distinct revisions."""
    return feed.feed_rank_contributors(read_table(spark, folder, "revision_feed"))


# Reference SQL (DuckDB) for feed_rank_contributors over the same table.
FEED_RANK_CONTRIBUTORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, contributor) AS BIGINT) AS rank,
       contributor, CAST(n AS BIGINT) AS revisions
FROM (
    SELECT contributor, count(*) AS n FROM (
        SELECT DISTINCT wiki, rev_id, coalesce(user_name, user_ip, '') AS contributor FROM revision_feed
    ) GROUP BY contributor
)
"""


def bot_account_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Bot scores for every named account of the feed, learned from the account labels."""
    from revhist.operators.classify import bot_account_scores

    feed_table = read_table(spark, folder, "revision_feed")
    flags = read_table(spark, folder, "account_flags")
    return bot_account_scores(feed_table, flags)


def bot_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accounts and the share of them the bot classifier labels correctly."""
    from revhist.operators.classify import held_out_accuracy

    return held_out_accuracy(bot_account_classifier(spark, folder), read_table(spark, folder, "account_flags"))
