"""Language of texts: accuracy on texts kept back, and texts out of the ordinary."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from revhist.llm import language
from small_dumps import table_dir


def test_languages_of_texts_kept_back(spark):
    docs = spark.read.parquet(f"{table_dir()}/documents.parquet").select("doc_id", "text", "lang")
    net = language.train(docs)
    found = language.predict(docs, net)
    kept_back = found.where(language.held_out(F.col("doc_id")))
    assert kept_back.where("lang_pred = lang").count() >= 0.97 * kept_back.count() > 100

    odd = [(1, None, "x"), (2, "", "x"), (3, " 12 + 3 = 15!", "x"), (4, "le chat de la maison est dans " * 20_000, "x"), (4, "é", None)]
    rows = language.predict(spark.createDataFrame(odd, "doc_id int, text string, score string"), net).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and [r.score for r in rows[:3]] == [0.0] * 3
    assert all(r.lang_pred in net.languages and 0 < r.score <= 1 for r in rows[3:]) and len(rows) == 5


def test_chances_are_means_over_all_windows():
    rng = np.random.default_rng(0)
    windows = rng.integers(1, 255, (40, language.WINDOW)).astype(np.uint8)
    net = language.fit(windows, np.arange(40) % 3, ["a", "b", "c"], passes=1)
    texts = [windows[:7].tobytes(), windows[7:].tobytes() + b"tail", b""]
    tail = np.zeros((1, language.WINDOW), np.uint8)
    rest = tail.copy()
    rest[0, :4] = list(b"tail")
    expected = [net.chances(x).mean(0) for x in (windows[:7], np.concatenate([windows[7:], rest]), tail)]
    assert np.allclose(language._text_chances(net, texts), expected, atol=1e-6)


def test_without_labels_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id int, text string, lang string")
    assert language.train(docs) is None and language.train(docs.limit(0)) is None
    assert language.predict(docs, None).first()["lang_pred"] == "und"
    assert language.predict(docs.limit(0), None).columns == ["doc_id", "lang", "lang_pred", "score"]
