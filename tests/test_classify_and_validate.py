"""Bot scores on the stored feed, and validation of damaged records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from small_dumps import table_dir, write_file
from revhist.operators import classify
from revhist.plans import validation


def test_bot_scores_on_held_out_accounts(spark):
    folder = table_dir()
    feed = spark.read.parquet(os.path.join(folder, "revision_feed.parquet"))
    flags = spark.read.parquet(os.path.join(folder, "account_flags.parquet"))
    scores = classify.bot_account_scores(feed, flags)
    accounts = feed.where(F.col("user_name").isNotNull()).select("wiki", "user_name").distinct().count()
    assert scores.count() == accounts
    assert scores.where((F.col("p_bot") < 0) | (F.col("p_bot") > 1)).count() == 0
    result = classify.held_out_accuracy(scores, flags).first()
    assert result.accounts == 0 or result.accuracy >= 0.9


def test_validation_reasons(spark, scratch):
    # Made-up damaged records, one per kind of damage.
    ts = "<timestamp>2013-01-01T00:00:00Z</timestamp>"
    pages = [
        f"<page><id>12x</id><revision><id>1</id>{ts}</revision></page>",
        f"<page><id> 5 </id><revision><id>1</id>{ts}</revision></page>",
        f"<page><id>6</id><revision><id>9z</id>{ts}</revision></page>",
        "<page><id>7</id><revision><id>3</id><timestamp>2013-01-01</timestamp></revision></page>",
        "<page><id>8</id><revision><id>3</id></revision></page>",
        "<page><id>9</id><title>none</title></page>",
        f"<page><title>fine</title><revision><id>4</id>{ts}</revision></page>",
    ]
    path = write_file(scratch, "salvage/s.xml", "<mediawiki>" + "".join(pages) + "\n</mediawiki>\n")
    out = os.path.join(scratch, "checked")
    rows = {r.record: r.reason for r in validation.validate_dump(spark, path, out).collect()}
    assert rows == {0: "bad_page_id", 1: "bad_page_id", 2: "bad_revision_id", 3: "bad_timestamp",
                    4: "bad_timestamp", 5: "no_revision", 6: "ok", 7: "no_revision"}
    assert spark.read.parquet(out + "/quarantine").count() == 5
    (art,) = spark.read.parquet(out + "/articles").collect()
    assert art.title == "fine" and art.aid == 4
