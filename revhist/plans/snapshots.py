"""A stored articles table that follows a wiki from one full dump to the next.

A new snapshot repeats most pages unchanged. So the table is kept in layers: the first
holds all articles, and each refresh adds a layer with the changed pages alone and the ids
of the pages that it replaces or removes. Readers take each page from the newest layer
that names it. After :data:`MOST_LAYERS` layers a refresh writes the table whole again.

A layer counts from the moment that it stands in the log ``_layers``, so a refresh that
fails half-way changes nothing, and readers of the older layers are never disturbed.

A page is all articles with one ``aid``. Pages are compared as multisets of articles, by
sums of two hashes of each article, so neither the order of a dump's files nor that of
repeated pages matters, and no page is ever gathered in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.sources.dumps import flatten_articles, load_articles

MOST_LAYERS = 8

_LOG = "position bigint, whole boolean, folder string"


def _layers(spark: SparkSession, table: str) -> list:
    """The table's layers, oldest first, from the last one that holds it whole."""
    log = spark.read.schema(_LOG).parquet(f"{table}/_layers")
    last_whole = log.where("whole").agg(F.max("position")).first()[0]
    return log.where(F.col("position") >= last_whole).orderBy("position").collect()


def _add_layer(articles: DataFrame, table: str, position: int, replaced: DataFrame | None) -> None:
    spark, folder = articles.sparkSession, uuid.uuid4().hex
    articles.write.parquet(f"{table}/{folder}/articles")
    if replaced is not None:
        replaced.write.parquet(f"{table}/{folder}/replaced")
    row = spark.createDataFrame([(position, replaced is None, folder)], _LOG)
    row.coalesce(1).write.mode("append").parquet(f"{table}/_layers")


def store_articles(articles: DataFrame, table: str) -> None:
    """Store ``articles`` as the new table ``table``."""
    _add_layer(articles, table, 0, None)


def read_articles(spark: SparkSession, table: str) -> DataFrame:
    """The table's articles as of the last refresh."""
    first, *later = _layers(spark, table)
    rows = spark.read.parquet(f"{table}/{first['folder']}/articles")
    for layer in later:
        replaced = spark.read.parquet(f"{table}/{layer['folder']}/replaced")
        newer = spark.read.parquet(f"{table}/{layer['folder']}/articles")
        rows = rows.join(replaced, "aid", "left_anti").select(*newer.columns).unionByName(newer)
    return rows


def _of_side(side: str, value: Column) -> Column:
    return F.when(F.col("side") == side, value)


def changed_pages(old: DataFrame, new: DataFrame) -> DataFrame:
    """``aid, old_title, new_title`` of every page whose articles differ between two article tables.

    A title is null where the table lacks the page, and the smallest if it has several.
    """
    # Sums of hashes may exceed 64 bits.
    hashes = [F.xxhash64(F.lit(k), "title", "revisions").cast("decimal(38,0)") for k in range(2)]
    parts = [
        df.select("aid", "title", F.lit(side).alias("side"), *[h.alias(f"hash{k}") for k, h in enumerate(hashes)])
        for side, df in (("old", old), ("new", new))
    ]
    sums = [
        F.struct(F.count(_of_side(side, F.lit(1))).alias("n"), *[F.sum(_of_side(side, F.col(f"hash{k}"))).alias(f"s{k}") for k in range(2)])
        for side in ("old", "new")
    ]
    pages = parts[0].unionByName(parts[1]).groupBy("aid").agg(
        F.min(_of_side("old", F.col("title"))).alias("old_title"),
        F.min(_of_side("new", F.col("title"))).alias("new_title"),
        sums[0].alias("old"), sums[1].alias("new"),
    )
    return pages.where(~F.col("old").eqNullSafe(F.col("new"))).select("aid", "old_title", "new_title")


def _revision_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per page, how many distinct revisions only the new or only the old table has."""
    parts = [
        flatten_articles(df).select("aid", "rid", "contributor", "ts", F.lit(side).alias("side"))
        for side, df in (("old", old), ("new", new))
    ]
    revisions = parts[0].unionByName(parts[1]).groupBy("aid", "rid", "contributor", "ts").agg(
        F.min("side").alias("first"), F.max("side").alias("last")
    )
    # "new" sorts before "old", so a revision of both tables is neither.
    return revisions.groupBy("aid").agg(
        F.count_if(F.col("last") == "new").alias("revisions_added"),
        F.count_if(F.col("first") == "old").alias("revisions_removed"),
    )


def refresh_articles(spark: SparkSession, dump: str | Sequence[str], table: str) -> DataFrame:
    """Bring the stored table to the state of ``dump``, writing changed pages only.

    Returns a row for each changed page: ``aid, old_title, new_title, revisions_added,
    revisions_removed``.
    """
    layers = _layers(spark, table)
    old, new = read_articles(spark, table), stage(load_articles(spark, dump), "snapshot")
    changed = stage(changed_pages(old, new), "changed-pages")
    ids = changed.select("aid")
    newer = new.join(ids, "aid", "left_semi").select(*new.columns)
    counts = _revision_changes(old.join(ids, "aid", "left_semi"), newer)
    report = stage(changed.join(counts, "aid"), "page-changes")
    whole = len(layers) >= MOST_LAYERS
    if not changed.isEmpty():
        _add_layer(new if whole else newer, table, layers[-1]["position"] + 1, None if whole else ids)
    return report
