"""Load dump files as they land in a folder.

The folder is read as a stream of files (``readStream`` text source, split on
``</page>`` like the batch loader, so records never cross files). The stream's
checkpoint records which files each micro-batch took, and the Parquet file sink
commits each batch's output through its own log, so a run that is stopped at any
moment and started again loads every file exactly once: no file twice, none
skipped, none partly.

:func:`load_new_dump_files` is the same job run as an incremental batch load
(``availableNow``): each run takes the files that arrived since the last run and
stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.markup import has_element
from revhist.sources.dumps import RECORD_DELIMITER, article_columns
from revhist.streaming.feed import ANY_AGE


def dump_article_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Articles of the dump files landing in ``folder``, with the ``file`` they came from."""
    reader = (
        spark.readStream.format("text")
        .option("lineSep", RECORD_DELIMITER)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(folder)
    records = raw.where(F.col("value") != "").select(
        F.col("_metadata.file_path").alias("file"),
        F.concat("value", F.lit(RECORD_DELIMITER)).alias("value"),
    )
    kept = records.where(has_element(F.col("value"), "revision"))
    return kept.select("file", *article_columns(F.col("value")))


def ingest_dump_files(
    spark: SparkSession, folder: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append the articles of every file not yet loaded to the Parquet table ``table``."""
    query = (
        dump_article_stream(spark, folder, files_per_batch)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_new_dump_files(spark: SparkSession, folder: str, table: str, state: str) -> None:
    """One incremental run: load the files that arrived in ``folder`` since the last run.

    ``state`` keeps the record of loaded files between runs.
    """
    ingest_dump_files(spark, folder, table, state)
