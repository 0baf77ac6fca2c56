"""Check a damaged dump record by record, quarantine what would break the load, load the rest.

The checks are the loader's own failure conditions, evaluated as boolean
expressions instead of failing: a page id or revision id that is not all ASCII
digits or doesn't fit 64 bits, a revision without a timestamp or with one that is not a strict ISO-8601
UTC instant, and records with no complete revision. Each record gets the first
reason that applies, or ``ok``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.markup import element_text, elements
from revhist.functions.times import ISO_INSTANT_RE
from revhist.plans.loading import write_table
from revhist.sources.dumps import ID_RE, page_records, parse_pages


def _bad_id(text: Column) -> Column:
    return (text != "") & (~text.rlike(ID_RE) | text.try_cast("bigint").isNull())


def _bad_timestamp(text: Column) -> Column:
    return (text == "") | ~text.rlike(ISO_INSTANT_RE) | text.try_cast("timestamp").isNull()


def record_reason(value: Column) -> Column:
    """The first problem of a page record that would fail the load, else ``ok``."""
    revs = elements(value, "revision")
    return (
        F.when(_bad_id(element_text(value, "id")), "bad_page_id")
        .when(F.exists(revs, lambda r: _bad_id(element_text(r, "id"))), "bad_revision_id")
        .when(F.exists(revs, lambda r: _bad_timestamp(element_text(r, "timestamp"))), "bad_timestamp")
        .when(F.size(revs) == 0, "no_revision")
        .otherwise("ok")
    )


def classify_records(spark: SparkSession, dump: str | Sequence[str]) -> DataFrame:
    """``file, record, reason, value`` for every page record of the dump."""
    records = page_records(spark, dump, with_position=True)
    return records.select("file", "record", record_reason(F.col("value")).alias("reason"), "value")


def validate_dump(spark: SparkSession, dump: str | Sequence[str], out: str) -> DataFrame:
    """Classify, quarantine and load a dump under folder ``out``; returns the classification.

    ``out/records`` holds every record with its reason, ``out/quarantine`` the
    records that would break the load (with their text), and ``out/articles`` the
    articles of the ``ok`` records.
    """
    stored = write_table(classify_records(spark, dump), f"{out}/records")
    write_table(stored.where(F.col("reason").startswith("bad_")), f"{out}/quarantine")
    write_table(parse_pages(stored.where(F.col("reason") == "ok"), keep=("file", "record")), f"{out}/articles")
    return stored.select("file", "record", "reason")
