"""A dump stored so that single pages can be read without the rest.

Page records are kept as written, in compressed blocks of :data:`PAGES_PER_BLOCK`. A small
index beside them names the file and block of every page id. A fetch opens only the files
that the index names, and in those reads only the parts that hold the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.markup import element_text, has_element
from revhist.sources.dumps import page_records, parse_id, parse_pages, plain_path

PAGES_PER_BLOCK = 50

#: Bytes after which the writer closes a part of a file that can be read alone.
PART_BYTES = 1 << 20


def store_indexed(spark: SparkSession, dump: str | Sequence[str], folder: str) -> None:
    """Store ``dump``'s articles with an index of their ids, in the new folder ``folder``."""
    records = page_records(spark, dump).where(has_element(F.col("value"), "revision"))
    block = F.floor(F.monotonically_increasing_id() / PAGES_PER_BLOCK).cast("bigint")
    pages = records.select("file", block.alias("block"), parse_id(element_text(F.col("value"), "id"), "page id").alias("aid"), "value")
    pages.write.option("compression", "zstd").option("parquet.block.size", PART_BYTES).parquet(f"{folder}/pages")
    # Only the two small columns are read back.
    places = spark.read.parquet(f"{folder}/pages").select("aid", F.col("_metadata.file_path").alias("stored_in"), "block")
    places.repartitionByRange("aid").sortWithinPartitions("aid").write.parquet(f"{folder}/index")


def fetch_articles(spark: SparkSession, folder: str, aids: Sequence[int]) -> DataFrame:
    """``file, aid, title, revisions`` of the articles with one of ``aids``, a few wanted ids.

    ``file`` is the dump file that an article came from. Ids that the dump lacks give no rows.
    """
    wanted = [int(aid) for aid in aids]
    found = spark.read.parquet(f"{folder}/index").where(F.col("aid").isin(wanted)).select("stored_in", "block").distinct().collect()
    files, blocks = sorted({plain_path(row["stored_in"]) for row in found}), sorted({row["block"] for row in found})
    pages = spark.read.parquet(*(files or [f"{folder}/pages"]))
    pages = pages.where(F.col("block").isin(blocks) & F.col("aid").isin(wanted))
    return parse_pages(pages.select("file", "value"))
