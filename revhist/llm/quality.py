"""Text quality from a generalised additive model with pairwise interactions.

A text is described by shares and averages over all of it: kinds of characters,
word and line lengths, repetition. Each feature is cut into bins. Boosting visits the
features in turn and adds a shallow tree over the bins of one feature at a time to that
feature's lookup table, a small step each; afterwards it does the same with tables
over two features for the pairs that explain most of what is left. A score is then
the sum of one table entry per feature and pair, turned into a probability, so whole
batches are scored with array additions and every part of a score can be read off.

The model is fitted on at most :data:`SAMPLE_ROWS` labelled texts, chosen by a hash of
their id; scoring reads each text once, where it lies, and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revhist.llm import words

#: Most labelled texts that a model is fitted on.
SAMPLE_ROWS = 20_000

FEATURES = (
    "letters", "capitals", "digits", "spaces", "marks", "symbols", "word_length", "long_words",
    "distinct_words", "top_word", "symbol_words", "line_words", "distinct_lines", "log_words",
)

_CAPITAL, _DIGIT, _SPACE, _MARK, _SYMBOL, _LETTER = range(6)
_KIND = np.full(256, _LETTER, dtype=np.uint8)
_KIND[:128] = _SYMBOL
_KIND[np.r_[97:123]] = _LETTER
_KIND[np.r_[65:91]] = _CAPITAL
_KIND[np.r_[48:58]] = _DIGIT
_KIND[words.SPACE] = _SPACE
_KIND[[ord(c) for c in ".,;:'\"-()"]] = _MARK
#: Second bytes of the two-byte capitals À to Þ; they follow the byte 0xC3.
_ACCENTED = (0x80, 0x9E)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; null and empty texts give zeros."""
    rows = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for members, data, starts in words.runs(words.strings(texts)):
        kind = _KIND[data]
        capital = (data[1:] >= _ACCENTED[0]) & (data[1:] <= _ACCENTED[1]) & (data[:-1] == 0xC3)
        kind[1:][capital] = _CAPITAL
        word_at, word_hash = words.words(data)
        word_end = np.append(np.flatnonzero(words.SPACE[data]), len(data))
        length = word_end[np.searchsorted(word_end, word_at)] - word_at
        marked = np.concatenate(([0], np.cumsum(kind == _SYMBOL)))
        with_symbol = marked[word_at + length] > marked[word_at]
        line_at, line_hash, _ = words.lines(data)
        of_word, of_line = np.searchsorted(word_at, starts), np.searchsorted(line_at, starts)
        for k, row in enumerate(members):
            part = kind[starts[k] : starts[k + 1] - 1]
            a, b = of_word[k], of_word[k + 1]
            if a == b:
                continue
            share = np.bincount(part, minlength=6) / len(part)
            _, times = np.unique(word_hash[a:b], return_counts=True)
            own_lines = line_hash[of_line[k] : of_line[k + 1]]
            n = b - a
            rows[row] = (
                share[_LETTER], share[_CAPITAL], share[_DIGIT], share[_SPACE], share[_MARK], share[_SYMBOL],
                length[a:b].mean(), (length[a:b] > 20).mean(), len(times) / n**0.8, times.max() / n,
                with_symbol[a:b].mean(), n / len(own_lines), len(np.unique(own_lines)) / len(own_lines), np.log1p(n),
            )
    return rows


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: ``edges`` cut each feature into bins."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray  # feature, bin
    pairs: list[tuple[int, int]]
    double: np.ndarray  # pair, bin of the first feature, bin of the second

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, rows[:, j], side="right") for j, cut in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        at = self.bins(rows)
        total = np.full(len(rows), self.base)
        for j, table in enumerate(self.single):
            total += table[at[j]]
        for (i, j), table in zip(self.pairs, self.double):
            total += table[at[i], at[j]]
        return 1 / (1 + np.exp(-total))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best gain and place of one cut through a row of bins."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    gain = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w) - _gain(gradient.sum(), weight.sum())
    best = int(np.argmax(gain))
    return float(gain[best]), best + 1


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of every bin for a tree of ``depth`` cuts over one feature's bins."""
    if depth and len(gradient) > 1:
        gain, at = _split(gradient, weight)
        if gain > 1e-9:
            return np.concatenate([_tree(gradient[:at], weight[:at], depth - 1), _tree(gradient[at:], weight[at:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _tree_of_two(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts one feature and then the other."""
    best = (0.0, np.zeros_like(gradient))
    for flip in (False, True):
        g, w = (gradient.T, weight.T) if flip else (gradient, weight)
        for at in range(1, len(g)):
            gain, values = 0.0, np.empty_like(g)
            for part in (slice(None, at), slice(at, None)):
                across, down = g[part].sum(0), w[part].sum(0)
                more, cut = _split(across, down)
                gain += more + _gain(across.sum(), down.sum())
                values[part, :cut] = _leaf(across[:cut].sum(), down[:cut].sum())
                values[part, cut:] = _leaf(across[cut:].sum(), down[cut:].sum())
            if gain > best[0]:
                best = gain, values.T if flip else values
    return best


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 20, pairs: int = 5, rate: float = 0.1, bins: int = 16) -> AdditiveModel:
    """A model of ``labels`` (0 or 1). Without rows, or with one label only, every score is alike."""
    edges = [np.unique(np.quantile(rows[:, j], np.arange(1, bins) / bins)) if len(rows) else np.zeros(0) for j in range(rows.shape[1])]
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(rate_of_ones / (1 - rate_of_ones))), np.zeros((rows.shape[1], bins)), [], np.zeros((0, bins, bins)))
    if not len(rows) or labels.min() == labels.max():
        return model
    at = model.bins(rows)
    total = np.full(len(rows), model.base)

    def left() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for j in range(len(at)):
            gradient, weight = left()
            step = rate * _tree(np.bincount(at[j], gradient, bins), np.bincount(at[j], weight, bins))
            model.single[j] += step
            total += step[at[j]]

    def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        cell = at[i] * bins + at[j]
        return tuple(np.bincount(cell, x, bins * bins).reshape(bins, bins) for x in left())

    found = {pair: _tree_of_two(*sums(*pair))[0] for pair in combinations(range(len(at)), 2)}
    model.pairs = sorted(found, key=lambda pair: -found[pair])[:pairs]
    model.double = np.zeros((len(model.pairs), bins, bins))
    for _ in range(pair_rounds):
        for k, (i, j) in enumerate(model.pairs):
            step = rate * _tree_of_two(*sums(i, j))[1]
            model.double[k] += step
            total += step[at[i], at[j]]
    return model


def held_out(key: Column) -> Column:
    """True for the quarter of rows that is kept for judging the model."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample`` labelled texts outside the held-out quarter.

    Rows with a null id or label are not used; repeated ids count as often as they occur.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    known = known.where(F.col("_key").isNotNull() & F.col("_label").isin(0, 1) & ~held_out(F.col("_key")))
    chosen = known.orderBy(F.xxhash64("_key"), "_key", "_label").limit(sample)
    texts = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))
    # The sample is bounded, so its ids can go to every task.
    joined = texts.join(F.broadcast(chosen), "_key").select("_label", "_text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(rows), pa.list_(pa.float32()))], names=["label", "row"])

    found = joined.mapInArrow(describe, "label int, row array<float>").toPandas()
    found = found.assign(order=[tuple(row) for row in found["row"]]).sort_values(["order", "label"])
    rows = np.array(found["row"].tolist(), dtype=np.float32).reshape(len(found), len(FEATURES))
    return fit(rows, found["label"].to_numpy(dtype=float))


def score_texts(docs: DataFrame, model: AdditiveModel, text: str = "text", score: str = "score", keep_text: bool = True) -> DataFrame:
    """``docs`` with the probability of label 1 in ``score``, which replaces a column of that name.

    Null and empty texts are scored like any other text without words. The text itself
    is left out unless ``keep_text``.
    """
    others = [c for c in docs.columns if c not in (score, text)]
    kept = [*others, text] if keep_text else others

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column(len(others))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(scores, pa.float64())], names=[*kept, score])

    source = docs.select(*[docs[c] for c in others], docs[text])
    return source.mapInArrow(rate, docs.select(*kept).schema.add(score, "double"))
