"""Write pages as dump files that load like any other dump."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.markup import element_text, elements, has_element
from revhist.sources.dumps import parse_id, revision_struct


def current_pages(records: DataFrame) -> DataFrame:
    """``value``: a page element for each article, holding its latest revision as written.

    The latest revision has the greatest ``ts``, then the greatest ``rid``, then the last
    place in the page. A page's title and id are left out where the article has none.
    """
    value = F.col("value")
    pages = records.where(has_element(value, "revision")).select(
        element_text(value, "title").alias("title"),
        parse_id(element_text(value, "id"), "page id").alias("aid"),
        elements(value, "revision").alias("revisions"),
    )

    def age(revision: Column, pos: Column) -> Column:
        parsed = revision_struct(revision)
        return F.struct(parsed["ts"].alias("ts"), parsed["rid"].alias("rid"), pos.alias("pos"))

    latest = F.get("revisions", F.array_max(F.transform("revisions", age))["pos"])
    title = F.when(F.col("title") != "", F.concat(F.lit("<title>"), "title", F.lit("</title>")))
    aid = F.when(F.col("aid") != -1, F.concat(F.lit("<id>"), F.col("aid").cast("string"), F.lit("</id>")))
    return pages.select(F.concat_ws("\n", F.lit("<page>"), title, aid, latest, F.lit("</page>")).alias("value"))


def _enclose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages of a task, which become one file, between the tags of the file."""
    yield pa.record_batch([pa.array(["<mediawiki>"])], ["value"])
    for batch in batches:
        yield pa.record_batch(batch.columns, ["value"])
    yield pa.record_batch([pa.array(["</mediawiki>"])], ["value"])


def write_dump(pages: DataFrame, folder: str) -> None:
    """Write page elements as XML files into the new folder ``folder``, one for each task."""
    files = pages.select("value").mapInArrow(_enclose, "value string")
    files.write.mode("errorifexists").option("maxRecordsPerFile", 0).text(folder)
