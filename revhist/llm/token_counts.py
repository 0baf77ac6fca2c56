"""Token counts of documents with a cache of counts that lives between runs.

The cache is a Parquet table of ``content, tokenizer, n_tokens``: the SHA-256 digest
of a text, the digest of the tokenizer's file and the count. A run looks up every
text by both digests, encodes each text that the cache lacks once, however often it
occurs, appends the new counts, and reads all counts from the cache. The library's
own model decides what content means: this one encodes text exactly as written, so
the only normalisation is that a null text is an empty one.

Texts cross the network once, reduced to one copy per task before. Tokenizers of
the ``sentencepiece`` (``.model``) and ``tokenizers`` (``.json``) libraries work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revhist.functions.lineage import stage

CACHE = "content binary, tokenizer string, n_tokens bigint"

#: Texts encoded in one call; a call's tokens are the memory a task needs.
CALL_CHARS = 1 << 20


def tokenizer_version(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def load_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function giving each text's number of tokens, without added special tokens."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def calls(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in lists of about :data:`CALL_CHARS` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CALL_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def _encode(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = None
        for batch in batches:
            count = count or load_counter(path)
            sizes = [n for group in calls(batch.column(1).to_pylist()) for n in count(group)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["content", "n_tokens"])

    return encode


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` without its text and with ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a file that every executor can read, ``cache`` a folder that all
    share; it need not exist yet. ``over_limit`` says whether a text has more than
    ``limit`` tokens. Null and empty texts have no bytes and no tokens. Other columns
    stay; columns with the names of the new ones are replaced.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    content = F.coalesce(docs[text], F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    distinct = docs.select(digest.alias("content"), content.alias("_text")).dropDuplicates(["content"])
    misses = distinct.join(known(), "content", "left_anti")
    counted = misses.mapInArrow(_encode(tokenizer), "content binary, n_tokens bigint")
    counted.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    added = ("n_bytes", "n_tokens", "over_limit")
    kept = [docs[c] for c in docs.columns if c != text and c not in added]
    sized = docs.select(F.struct(*kept, F.octet_length(content).cast("bigint").alias("n_bytes")).alias("_row"), digest.alias("content"))
    rows = sized.join(stage(known(), "known-counts"), "content")  # stored, so a text with many copies can be split
    return rows.select("_row.*", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
