"""The operators of this package applied to whole tables of a folder.

Each function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revhist.functions.lineage import shared_folder
from revhist.llm import bpe, decontaminate, edit_fingerprints, html_text, jaccard_join, language, line_dedup, pseudonyms, quality, token_counts, url_trust

URL_RULES = (
    url_trust.Rule("allow", "com", "/"),
    url_trust.Rule("block", "example.com", "/en/"),
    url_trust.Rule("allow", "www.example.com", "/en/"),
    url_trust.Rule("block", "net", "/es/"),
    url_trust.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every page."""
    found = html_text.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document. The cache is this run's own, so every count is new."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cache = f"{shared_folder(spark)}/token-counts-{uuid.uuid4().hex}"
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), cache)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, folder, "labels"))
    scored = quality.score_texts(docs, model, keep_text=False)
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal values replaced.

    The environment variable ``PSEUDONYM_KEY`` holds the secret key that links values across
    runs and undoes them. Without it each call takes a new key that nobody keeps.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonyms.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one holds."""
    return line_dedup.delete_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return url_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), path)
    n_tokens = (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens")
    sized = encoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode_texts(sized, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all their shingles of four words."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return jaccard_join.similar_groups(docs, width=4, percent=85)


def edit_fingerprints_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a version of it whose last quarter is another text's start."""
    return edit_fingerprints.compare_with_next(_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a network trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    found = language.predict(docs.select("doc_id", "text"), language.train(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
