"""Read MediaWiki XML page-history dumps into page records, articles and revisions.

A dump is one or more XML files. Spark's text source splits them on the record
delimiter ``</page>`` (``lineSep``), so a dump is read in parallel Hadoop splits,
compressed (bzip2 splits too) or not, without any file ever passing through one
task whole. Every piece is a *page record*: empty pieces are dropped and
``</page>`` is put back on the rest. The first record of a file therefore also
holds the ``<mediawiki>``/``<siteinfo>`` header, and the trailer
``</mediawiki>`` is a record of its own. A file that stops inside a page gives a
last record closed by the appended delimiter, which keeps its complete revisions.

Parsing is one projection of built-in regular-expression expressions
(:mod:`revhist.functions.markup`):

* ``title``: text of the first ``title`` element, else ``""``;
* ``aid``: text of the first ``id`` element as a ``bigint``, ``-1`` if none;
* ``revisions``: every complete ``revision`` element, in document order, each with
  ``rid`` (its first ``id``, ``-1`` if none), ``contributor`` (its ``username``,
  else its ``ip``, else ``""``) and ``ts`` (its ``timestamp``, truncated to
  microseconds).

An id that is not an integer, or a missing or malformed timestamp, fails the job,
as a loader of clean dumps should; :mod:`revhist.plans.validation` checks damaged
dumps without failing. Nothing is deduplicated: a page present twice is two
articles.

A single page record is one JVM string, so one page history (with its revision
texts) must stay below about 2 GB; dumps without revision text stay far below it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revhist.functions.markup import element_text, elements, has_element
from revhist.functions.times import parse_instant
from revhist.schema import ARTICLES

RECORD_DELIMITER = "</page>"

# An id as dumps write it: ASCII digits and nothing else.
ID_RE = r"\A[0-9]+\z"


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def plain_path(uri: str) -> str:
    """A path to load, from the address by which Spark names a file: decoded, and matching that file alone."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def _raw_pieces(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    reader = (
        spark.read.format("text")
        .option("lineSep", RECORD_DELIMITER)
        .option("recursiveFileLookup", "true")
    )
    return reader.load(_paths(path))


def page_records(
    spark: SparkSession, path: str | Sequence[str], *, with_position: bool = False
) -> DataFrame:
    """Split dump files into page records.

    Returns ``(file, value)``: ``file`` is the path of the file the record came
    from and ``value`` the record text ending in ``</page>``. With
    ``with_position`` a column ``record`` holds the 0-based index of the record in
    its file; it costs a second pass over the text, because a record's index
    depends on how many records the earlier splits of its file hold.
    """
    raw = _raw_pieces(spark, path)
    pieces = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value"),
    ).where(F.col("value") != "")
    records = pieces.select(
        "file", "_block", F.concat("value", F.lit(RECORD_DELIMITER)).alias("value")
    )
    if not with_position:
        return records.drop("_block")
    return _with_record_position(spark, records)


def _with_record_position(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Number the records of each file without moving record text.

    Inside one split records arrive in file order, so the position inside the split
    is the distance from the split's first ``monotonically_increasing_id``. The
    index in the file adds the record counts of the file's earlier splits. Only the
    per-split table is joined back. It has one small row for each split, of which the
    session's own plan of the scan already holds an object each, so it can be sent to
    every task.
    """
    tagged = records.withColumn("_mid", F.monotonically_increasing_id())
    splits = tagged.groupBy("file", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    joined = tagged.join(F.broadcast(offsets), ["file", "_block"])
    return joined.select(
        "file",
        (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("int").alias("record"),
        "value",
    )


def first_article(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The first article of a dump: earliest file by path, then earliest record.

    Files are opened in path order until one holds an article, and Spark reads only as
    many splits of it as it takes to find one.
    """
    parsed = None
    for file in sorted(map(plain_path, _raw_pieces(spark, path).inputFiles())):
        parsed = load_articles(spark, file)
        if rows := parsed.take(1):
            return spark.createDataFrame(rows, parsed.schema)
    return spark.createDataFrame([], ARTICLES)


def parse_id(text: Column, what: str) -> Column:
    """Integer id from element text: ``-1`` when absent, a job failure when bad."""
    return F.when(text == "", F.lit(-1).cast("bigint")).otherwise(
        F.coalesce(
            F.when(text.rlike(ID_RE), text.try_cast("bigint")),
            F.raise_error(F.concat(F.lit(f"unparsable {what}: '"), text, F.lit("'"))),
        )
    )


def revision_contributor(revision: Column) -> Column:
    """Contributor of a revision element: username, else IP, else ``""``."""
    name = element_text(revision, "username")
    return F.when(name != "", name).otherwise(element_text(revision, "ip"))


def revision_struct(revision: Column, extra: Sequence[str] = ()) -> Column:
    """Parse one revision element into ``struct<rid, contributor, ts>`` and the texts of ``extra`` elements."""
    return F.struct(
        parse_id(element_text(revision, "id"), "revision id").alias("rid"),
        revision_contributor(revision).alias("contributor"),
        parse_instant(element_text(revision, "timestamp"), "revision timestamp").alias("ts"),
        *[element_text(revision, name).alias(name) for name in extra],
    )


def article_columns(value: Column, extra: Sequence[str] = ()) -> list[Column]:
    """``aid``, ``title`` and nested ``revisions`` parsed from a page record."""
    return [
        parse_id(element_text(value, "id"), "page id").alias("aid"),
        element_text(value, "title").alias("title"),
        F.transform(elements(value, "revision"), lambda r: revision_struct(r, extra)).alias("revisions"),
    ]


def parse_pages(records: DataFrame, keep: Sequence[str] = ("file",), extra: Sequence[str] = ()) -> DataFrame:
    """Parse every page record into an article row, keeping records without revisions.

    The trailer and pages with no complete revision give an empty ``revisions``
    array. Columns named in ``keep`` are carried along. ``extra`` names further revision
    elements (``sha1``, ``text``, ...) whose text each revision gets as a field.
    """
    kept = [c for c in keep if c in records.columns]
    return records.select(*kept, *article_columns(F.col("value"), extra))


def load_articles(
    spark: SparkSession, path: str | Sequence[str], *, keep_file: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Articles of a dump: parsed page records holding at least one revision.

    ``extra`` names further revision elements, as in :func:`parse_pages`.

    The revision test runs on the raw record before parsing, so the parse
    expression is evaluated once per kept record.
    """
    records = page_records(spark, path).where(has_element(F.col("value"), "revision"))
    return parse_pages(records, keep=("file",) if keep_file else (), extra=extra)


def load_revisions(
    spark: SparkSession,
    path: str | Sequence[str],
    *,
    keep_file: bool = False,
    extra: Sequence[str] = (),
    page_key: bool = False,
) -> DataFrame:
    """One row per revision: ``aid, title, pos, rid, contributor, ts``.

    Built straight from the records by exploding the revision elements, so each
    field is a column of its own and a query that needs only ``contributor``
    never runs the id and timestamp expressions (Catalyst prunes them).

    ``extra`` names further revision elements (``sha1``, ``comment``, ...) whose
    text is added as columns of the same names. ``page_key`` adds ``page``, a
    number of the page record, so a page that occurs twice is two pages.
    """
    records = page_records(spark, path).where(has_element(F.col("value"), "revision"))
    value = F.col("value")
    # Parse the page fields and cut out the revision elements before exploding, so
    # the exploded rows carry small columns instead of the whole page record.
    front = (["file"] if keep_file else []) + (["page"] if page_key else [])
    parsed = records.select(
        *(["file"] if keep_file else []),
        *([F.monotonically_increasing_id().alias("page")] if page_key else []),
        parse_id(element_text(value, "id"), "page id").alias("aid"),
        element_text(value, "title").alias("title"),
        elements(value, "revision").alias("_revs"),
    )
    exploded = parsed.select(*front, "aid", "title", F.posexplode_outer("_revs").alias("pos", "_rev"))
    # The outer form keeps Spark from parsing again to filter out empty lists.
    exploded = exploded.where(F.col("pos").isNotNull())
    rev = F.col("_rev")
    return exploded.select(
        *front,
        "aid",
        "title",
        F.col("pos").cast("int").alias("pos"),
        parse_id(element_text(rev, "id"), "revision id").alias("rid"),
        revision_contributor(rev).alias("contributor"),
        parse_instant(element_text(rev, "timestamp"), "revision timestamp").alias("ts"),
        *[element_text(rev, name).alias(name) for name in extra],
    )


def flatten_articles(articles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten nested articles to one row per revision, keeping ``pos``."""
    kept = [c for c in keep if c in articles.columns]
    exploded = articles.select(
        *kept, "aid", "title", F.posexplode_outer("revisions").alias("pos", "_rev")
    ).where(F.col("pos").isNotNull())
    return exploded.select(
        *kept,
        "aid",
        "title",
        F.col("pos").cast("int").alias("pos"),
        F.col("_rev.rid").alias("rid"),
        F.col("_rev.contributor").alias("contributor"),
        F.col("_rev.ts").alias("ts"),
    )
