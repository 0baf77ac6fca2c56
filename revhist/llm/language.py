"""Language of texts by a small convolutional network over their bytes.

A text is cut into windows of :data:`WINDOW` bytes, the last one filled up with zeros. Each
byte becomes a short vector; filters of several widths run over the vectors, the greatest
response of each filter in a window is kept, and a softmax over those gives the chance of
each language. A text's chances are the mean over all its windows, so the whole text
counts, however long it is.

The network is trained with numpy on at most :data:`TEXTS_PER_LANGUAGE` labelled texts of
each language and :data:`WINDOWS_PER_TEXT` windows of each. Windows are scored in batches
of a fixed number, with one matrix product for all filters; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 192
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
UNKNOWN = "und"

_WIDTHS = (2, 3, 4)
_FILTERS = 12  # of each width
_DEPTH = 8  # numbers for each byte
_PARTS = 64  # of each language, thinned out side by side
_BATCH = 64  # windows scored at once


@dataclass
class ByteNetwork:
    """Weights of a trained network; ``languages`` names its outputs."""

    languages: list[str]
    bytes: np.ndarray  # byte, number
    filters: np.ndarray  # place in the widest filter and number, filter
    bias: np.ndarray  # filter
    out: np.ndarray  # filter, language
    out_bias: np.ndarray  # language

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Response of each filter at each place of each window, and the inputs there."""
        n, width = len(windows), _WIDTHS[-1]
        embedded = np.take(self.bytes, np.pad(windows, ((0, 0), (0, width - 1))), axis=0)
        across, along, single = embedded.strides
        # The numbers of neighbouring bytes lie side by side, so each place's inputs are one stretch.
        places = np.lib.stride_tricks.as_strided(embedded, (n, WINDOW, width * _DEPTH), (across, along, single))
        inputs = np.ascontiguousarray(places).reshape(n * WINDOW, -1)
        return (inputs @ self.filters).reshape(n, WINDOW, -1), inputs

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Chance of each language for each window."""
        found, _ = self.responses(windows)
        while found.shape[1] % 2 == 0:  # halves are compared as whole arrays
            half = found.shape[1] // 2
            found = np.maximum(found[:, :half], found[:, half:])
        return _softmax(np.maximum(found.max(1) + self.bias, 0) @ self.out + self.out_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """1 where a filter may have a weight: narrow filters only see the first bytes of a place."""
    mask = np.zeros((_WIDTHS[-1], _DEPTH, len(_WIDTHS), _FILTERS), dtype=np.float32)
    for k, width in enumerate(_WIDTHS):
        mask[:width, :, k] = 1
    return mask.reshape(_WIDTHS[-1] * _DEPTH, -1)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], passes: int = 8, rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Train on ``windows`` (bytes, one row each) whose language is ``languages[label]``, by Adam.

    Languages weigh alike, however many windows each has.
    """
    rng, mask = np.random.default_rng(seed), _filter_mask()
    count = mask.shape[1]
    draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    net = ByteNetwork(languages, draw(256, _DEPTH) * 0.5, draw(*mask.shape) * mask * 0.3, np.zeros(count, np.float32), draw(count, len(languages)) * 0.2, np.zeros(len(languages), np.float32))
    net.bytes[0] = 0
    weights = [net.bytes, net.filters, net.bias, net.out, net.out_bias]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    of_language = np.bincount(labels, minlength=len(languages))
    weight = (len(labels) / np.maximum(of_language, 1) / max(1, np.count_nonzero(of_language)))[labels].astype(np.float32)
    size, steps = 64, passes * -(-len(windows) // 64)
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), size):
            own = order[start : start + size]
            rows = np.arange(len(own))
            found, inputs = net.responses(windows[own])
            at = found.argmax(1)
            greatest = np.take_along_axis(found, at[:, None], 1)[:, 0] + net.bias
            hidden = np.maximum(greatest, 0)
            wrong = _softmax(hidden @ net.out + net.out_bias)
            wrong[rows, labels[own]] -= 1
            wrong *= weight[own, None] / len(own)
            back = (wrong @ net.out.T) * (greatest > 0)
            # Only the place of the greatest response of each filter learns.
            seen = inputs.reshape(len(own), WINDOW, -1)[rows[:, None], at]
            to_bytes = (back[:, :, None] * net.filters.T).reshape(len(own), count, _WIDTHS[-1], _DEPTH)
            places = np.minimum(at[:, :, None] + np.arange(_WIDTHS[-1]), WINDOW - 1)
            by_byte = np.zeros_like(net.bytes)
            np.add.at(by_byte, windows[own][rows[:, None, None], places], to_bytes)
            by_byte[0] = 0
            slopes = [by_byte, np.einsum("nfi,nf->if", seen, back) * mask, back.sum(0), hidden.T @ wrong, wrong.sum(0)]
            step += 1
            speed = rate * (1 - step / (steps + 1))
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def _windows(data: np.ndarray) -> np.ndarray:
    """All windows of a text's bytes, at least one."""
    short = -len(data) % WINDOW or (0 if len(data) else WINDOW)
    return np.pad(data, (0, short)).reshape(-1, WINDOW)


def held_out(key: Column) -> Column:
    """True for the fifth of rows that is kept for judging the network."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> ByteNetwork | None:
    """Fit on labelled texts outside the held-out fifth; null without any.

    Rows with a null id or language, and texts without a letter, are not used.
    """
    known = docs.select(docs[key].alias("_key"), docs[text].alias("_text"), docs[language].cast("string").alias("_language"))
    known = known.where(F.col("_key").isNotNull() & F.col("_language").isNotNull() & ~held_out(F.col("_key")) & has_letter(F.col("_text")))
    keys = known.select("_language", "_key", F.xxhash64("_key").alias("_order"))
    chosen = keys
    # A language may hold most rows, so it is first thinned out in parts.
    for part in (["_language", F.pmod("_order", F.lit(_PARTS))], ["_language"]):
        first = Window.partitionBy(*part).orderBy("_order", "_key")
        chosen = chosen.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= TEXTS_PER_LANGUAGE)
    # Bounded by the number of languages, so its ids can go to every task.
    ids = F.broadcast(chosen.select("_key", "_language").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = [], []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                all_of_it = _windows(np.frombuffer(value.encode("utf-8", "surrogatepass"), np.uint8))
                spread = np.unique(np.linspace(0, len(all_of_it) - 1, WINDOWS_PER_TEXT).astype(int))
                found += [w.tobytes() for w in all_of_it[spread]]
                names += [name] * len(spread)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.binary())], names=["language", "bytes"])

    # Repeated ids must not lift the bound.
    sample = known.join(ids, ["_key", "_language"]).select("_language", "_text")
    sample = sample.withColumn("_order", F.xxhash64("_text")).withColumn("_rank", F.row_number().over(Window.partitionBy("_language").orderBy("_order")))
    sample = sample.where(F.col("_rank") <= TEXTS_PER_LANGUAGE).select("_language", "_text")
    rows = sorted((r["language"], bytes(r["bytes"])) for r in sample.mapInArrow(cut, "language string, bytes binary").collect())
    if not rows:
        return None
    languages = sorted({name for name, _ in rows})
    number = {name: k for k, name in enumerate(languages)}
    windows = np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW)
    return fit(windows, np.array([number[name] for name, _ in rows]), languages)


def has_letter(text: Column) -> Column:
    """False for null texts."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _text_chances(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean chances over the windows of each text, worked off in batches of windows."""
    total = np.zeros((len(texts), len(net.languages)))
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    waiting, owners, held = [], [], 0

    def score() -> None:
        windows, owner = np.concatenate(waiting), np.concatenate(owners)
        for start in range(0, len(windows), _BATCH):
            np.add.at(total, owner[start : start + _BATCH], net.chances(windows[start : start + _BATCH]))

    for k, text in enumerate(texts):
        waiting.append(_windows(np.frombuffer(text, np.uint8)))
        owners.append(np.full(len(waiting[-1]), k))
        held += len(waiting[-1])
        if held >= 16 * _BATCH:
            score()
            waiting, owners, held = [], [], 0
    if waiting:
        score()
    return total / counts[:, None]


def predict(docs: DataFrame, net: ByteNetwork | None, text: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` without their text, with the likeliest language and its chance.

    Null texts and texts without a letter get ``"und"`` and 0, as does every text if there
    is no network. Columns named ``language`` or ``score`` are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, language, score)]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            known = np.array([t is not None and net is not None for t in texts], dtype=bool)
            names, chances = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if known.any():
                found = _text_chances(net, [t.encode("utf-8", "surrogatepass") for t in texts if t is not None])
                names[known] = np.array(net.languages, dtype=object)[found.argmax(1)]
                chances[known] = found.max(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(names, pa.string()), pa.array(chances, pa.float64())], names=[*kept, language, score])

    worded = F.when(has_letter(docs[text]), docs[text])
    source = docs.select(*[docs[c] for c in kept], worded.alias("_text"))
    return source.mapInArrow(rate, docs.select(*kept).schema.add(language, "string").add(score, "double"))
