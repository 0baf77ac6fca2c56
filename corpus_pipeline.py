"""A training corpus in five stages, from raw documents to tokens.

Each stage takes the session, the documents that the stage before it left, and the folder
that holds the ``labels`` and ``benchmark`` tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.lineage import stage
from revhist.llm import bpe, decontaminate, jaccard_join, line_dedup, quality, queries


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.7."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_texts(docs, model, score="_score").where("_score >= 0.7").select(*docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds; documents that had nothing else go."""
    found = line_dedup.delete_repeated_lines(docs, count="_deleted")
    kept = found.where((F.col("_deleted") == 0) | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares most shingles of five words."""
    return jaccard_join.keep_first_of_groups(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document, packed as little-endian 32-bit numbers in ``ids``."""
    encoded = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), queries.tokenizer_file("byte_bpe_50k.json"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", delete_repeated_passages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, work in STAGES:
        docs = stage(work(spark, docs, sf_dir), name)
    return docs
