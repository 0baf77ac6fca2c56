"""Remove a person who asks to be forgotten from stored dumps and tables.

In a dump every contributor element with the person's account name becomes
``<contributor deleted="deleted" />``, as wikis themselves hide names; comments, texts and
everything else stay byte for byte. Dumps are read in splits that end at contributor
elements, so neither a page nor a file is ever held whole. Only files that name the person
are read again and written, each by one task that streams it.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlsplit
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.sources.dumps import plain_path

_START, _END, _HIDDEN = "<contributor>", "</contributor>", '<contributor deleted="deleted" />'


def _pieces(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """What stands between two starts of contributor elements: ``file, value`` and the order in ``block, row``."""
    text = spark.read.format("text").option("lineSep", _START).option("recursiveFileLookup", "true").load(path)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )


def _names(value: Column, name: str) -> Column:
    """Whether the element that ``value`` continues is the person's."""
    account = f"<username>{escape(name, {'"': '&quot;'})}</username>"
    return value.contains(_END) & F.substring_index(value, _END, 1).contains(account)


def _write_files(source: str, target: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write each file under a name of its own and rename it when complete, so a repeated task does no harm."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(target)
        current, stream, written = None, None, []

        def close() -> None:
            if stream is not None:
                stream.close()
                system.move(unfinished, final)
                written.append(current)

        for batch in batches:
            for file, text in zip(*(column.to_pylist() for column in batch.columns)):
                if file != current:
                    close()
                    current = file
                    final = posixpath.join(root, posixpath.relpath(unquote(urlsplit(file).path), source))
                    folder, name = posixpath.split(final)
                    system.create_dir(folder, recursive=True)
                    # The ending stays, as it tells how to compress.
                    unfinished = posixpath.join(folder, f".{uuid.uuid4().hex}.{name}")
                    stream = system.open_output_stream(unfinished)
                    text = text.removeprefix(_START)
                stream.write(text.encode())
        close()
        yield pa.record_batch([pa.array(written, pa.string())], ["file"])

    return write


def forget_in_dumps(spark: SparkSession, path: str, name: str, target: str) -> DataFrame:
    """Hide account ``name`` in all dump files below the folder ``path``.

    Changed files are written below the new folder ``target``, under the paths that they have
    below ``path``. Returns ``file, hidden``: the contributor elements replaced in each file that
    isn't empty. The name is given as people read it, and matches exactly.
    """
    pieces = _pieces(spark, path)
    hidden = stage(pieces.groupBy("file").agg(F.count_if(_names(F.col("value"), name)).alias("hidden")), "forgotten")
    # One name for each changed file; the session's plan of the scan already lists them all.
    changed = [plain_path(row.file) for row in hidden.where("hidden > 0").select("file").collect()]
    if changed:
        value = F.col("value")
        rest = F.substring(value, F.locate(_END, value) + len(_END), F.length(value))
        text = F.when(_names(value, name), F.concat(F.lit(_HIDDEN), rest)).otherwise(F.concat(F.lit(_START), value))
        ordered = _pieces(spark, changed).select("file", "block", "row", text.alias("text"))
        ordered = ordered.repartition("file").sortWithinPartitions("file", "block", "row").select("file", "text")
        written = ordered.mapInArrow(_write_files(unquote(urlsplit(path).path), _uri(target)), "file string")
        written.write.format("noop").mode("overwrite").save()
    return hidden


def _uri(path: str) -> str:
    if path.startswith("file:"):
        path = urlsplit(path).path
    return path if "://" in path else os.path.abspath(path)


def forget_in_feed(feed: DataFrame, name: str) -> DataFrame:
    """The change feed with ``user_name``, ``user_ip`` and ``user_id`` null in the person's rows."""
    other = ~F.col("user_name").eqNullSafe(name)
    return feed.withColumns({c: F.when(other, F.col(c)) for c in ("user_name", "user_ip", "user_id")})


def forget_in_labels(flags: DataFrame, name: str) -> DataFrame:
    """The account labels without the person's."""
    return flags.where(~F.col("user_name").eqNullSafe(name))


def forget_contributor(
    spark: SparkSession, dumps: list[str], feed: DataFrame, flags: DataFrame, name: str, target: str
) -> DataFrame:
    """Hide account ``name`` in all files of the folders ``dumps``, the change feed and the account labels.

    What changes is written to the new folder ``target``: dump files under ``dumps/<number of the
    folder>``, tables as ``revision_feed`` and ``account_flags``; whatever doesn't name the person is
    not written. Returns ``source, hidden``: contributor elements replaced in each dump file, and
    rows changed or removed in each table.
    """
    found = []
    for k, folder in enumerate(dumps):
        found.append(forget_in_dumps(spark, folder, name, f"{target}/dumps/{k}").withColumnRenamed("file", "source"))
    for table, rows, forget in (("revision_feed", feed, forget_in_feed), ("account_flags", flags, forget_in_labels)):
        hidden = rows.where(F.col("user_name") == name).count()
        if hidden:
            forget(rows, name).write.parquet(f"{target}/{table}")
        found.append(spark.createDataFrame([(table, hidden)], "source string, hidden bigint"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
