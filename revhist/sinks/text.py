"""Text exports: one line (or block) per row, written as Spark text part files.

The writer refuses an existing folder, so an export never mixes with an older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.functions.times import iso_instant, iso_instant_micros
from revhist.operators.activity import revisions_grouped_by_year


def write_text(lines: DataFrame, path: str, column: str | None = None) -> DataFrame:
    """Write a string column as text files into a new folder ``path``; returns the rows written.

    Values stand in the files as they are, so one that holds a line break takes several
    lines there. The rows returned are stored aside and keep their bounds.
    """
    col = column or lines.columns[0]
    rows = stage(lines.select(F.col(col).cast("string").alias(col)), "text-export")
    rows.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)
    return rows


def keyed_revision_lines(revisions: DataFrame) -> DataFrame:
    """``contributor<TAB>rid,contributor,ts`` for every revision, unquoted."""
    line = F.concat(
        F.col("contributor"),
        F.lit("\t"),
        F.col("rid").cast("string"),
        F.lit(","),
        F.col("contributor"),
        F.lit(","),
        iso_instant(F.col("ts")),
    )
    return revisions.select(line.alias("line"))


def _json_revision(r: Column) -> Column:
    return F.struct(
        r.getField("rid").alias("rid"),
        r.getField("contributor").alias("contributor"),
        iso_instant_micros(r.getField("ts")).alias("ts"),
    )


def year_group_lines(revisions: DataFrame, zone: str = "UTC") -> DataFrame:
    """``year<TAB>[{"rid":..,"contributor":..,"ts":..},...]`` for every year.

    The array is compact JSON sorted by ts, then rid, then contributor; ``ts`` is
    ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ``.
    """
    groups = revisions_grouped_by_year(revisions, zone)
    body = F.to_json(F.transform("revisions", _json_revision))
    return groups.select(F.concat(F.col("year").cast("string"), F.lit("\t"), body).alias("line"))
