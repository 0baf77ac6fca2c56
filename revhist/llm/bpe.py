"""Byte-pair encoding of texts of any length by tree concatenation, and decoding.

A long text is cut in halves until the pieces are short, the pieces are encoded on
their own, and neighbours are joined again pair by pair. Tokens near a cut may be
wrong, since merges could have crossed it. So a window of text around the join is
encoded afresh and grown until its first and its last tokens agree with those that
the two sides have at the same places; what lies between them replaces the old
tokens. Byte-pair encoding is local: a sequence in which every two neighbouring
tokens are what encoding the two gives is the encoding of the whole, so agreement at
both ends makes the joined tokens exactly those of the whole text.

Words are split by a pattern before any merging, and a window's first and last words
may be cut differently from the text's. So the tokens to agree on are sought near the
middle of each half of the window; what lies outside is only context. Special
tokens written out in a text are cut out first and never fall into a window.

Texts above :data:`SPREAD_CHARS` characters have their pieces encoded by different
tasks and then joined; shorter ones are encoded where they are, by the same method.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces are at most this long; longer ones are cut in halves.
PIECE_CHARS = 1 << 14

#: Texts longer than this are encoded by several tasks.
SPREAD_CHARS = 1 << 22

#: How byte-level vocabularies of this kind split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairEncoder:
    """Encodes and decodes as the ``tokenizers`` library does with a byte-level file."""

    def __init__(self, path: str, piece_chars: int = PIECE_CHARS, window_chars: int = 64) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        places = _byte_of_character()
        vocabulary = {token: i for token, i in parts["model"]["vocab"].items() if token not in self.special}
        ranks = {bytes(places[c] for c in token): i for token, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.sizes = np.zeros(max([*ranks.values(), *self.special.values()]) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.piece_chars, self.window_chars = piece_chars, window_chars

    def plain(self, text: str) -> np.ndarray:
        """Tokens of a text without special tokens, encoded in one go."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        parts = self.cut.split(text) if self.cut and any(x in text for x in self.special) else [text]
        ids = [
            np.array([self.special[part]], np.uint32) if k % 2 else self.join(part, self.pieces(len(part)))
            for k, part in enumerate(parts)
        ]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)

    def pieces(self, length: int) -> list[int]:
        """Ends of the pieces that cutting in halves leaves."""
        parts = 1
        while length > parts * self.piece_chars:
            parts *= 2
        return [length * (k + 1) // parts for k in range(parts)]

    def join(self, text: str, ends: list[int], tokens: list[np.ndarray] | None = None) -> np.ndarray:
        """Tokens of ``text`` from those of its pieces, joined pair by pair."""
        starts = [0, *ends[:-1]]
        nodes = tokens or [self.plain(text[a:b]) for a, b in zip(starts, ends)]
        spans = list(zip(starts, ends))
        while len(nodes) > 1:
            nodes = [self._pair(text, spans[k][0], spans[k][1], spans[k + 1][1], nodes[k], nodes[k + 1]) for k in range(0, len(nodes), 2)]
            spans = [(spans[k][0], spans[k + 1][1]) for k in range(0, len(spans), 2)]
        return nodes[0]

    def _pair(self, text: str, start: int, cut: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = self.window_chars
        while True:
            a, b = max(start, cut - reach), min(end, cut + reach)
            window = self.plain(text[a:b])
            before = len(text[a:cut].encode())
            stops = np.cumsum(self.sizes[window]) - before  # where tokens end, seen from the cut
            after = int(stops[-1]) if len(stops) else 0
            lead, trail = (0, 0), (len(window), len(right))
            if a > start:
                near = left[-before:]
                at = np.cumsum(self.sizes[near][::-1])[::-1]
                lead = _agreed(window, stops, near, self.sizes[near] - at, -before / 2)
                lead = lead and (lead[0] + 1, len(left) - len(near) + lead[1] + 1)
            if b < end:
                near = right[:after]
                trail = _agreed(window, stops, near, np.cumsum(self.sizes[near]), after / 2)
            if lead and trail and lead[0] <= trail[0]:
                return np.concatenate([left[: lead[1]], window[lead[0] : trail[0]], right[trail[1] :]])
            reach *= 2

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids).decode("utf-8", errors="replace")


def _agreed(window: np.ndarray, stops: np.ndarray, side: np.ndarray, side_stops: np.ndarray, aim: float) -> tuple[int, int] | None:
    """Places in ``window`` and ``side`` of the same token at the same place, nearest to ``aim``."""
    _, k, m = np.intersect1d(stops, side_stops, assume_unique=True, return_indices=True)
    same = window[k] == side[m]
    k, m = k[same], m[same]
    inner = np.sign(stops[k]) == np.sign(aim)
    k, m = k[inner], m[inner]
    if not len(k):
        return None
    best = int(np.argmin(np.abs(stops[k] - aim)))
    return int(k[best]), int(m[best])


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a visible character: printable ones of
    Latin-1 as themselves, the others as the characters from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    places = {chr(b): b for b in visible}
    hidden = [b for b in range(256) if b not in places.values()]
    return places | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def _encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with its last column replaced."""
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names=[*batch.schema.names[:-1], name])


def _encode_rows(path: str, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            packed = [_encoder(path).encode(x.as_py() or "").astype("<u4").tobytes() for x in texts]
            yield _with_column(batch, name, pa.array(packed, pa.binary()))

    return encode


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids", spread_chars: int = SPREAD_CHARS) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids``: its tokens as little-endian 32-bit numbers.

    ``tokenizer`` is the file of a byte-level byte-pair tokenizer that every executor
    can read. Special tokens written in a text become those tokens; none are added.
    Null and empty texts have no tokens (an empty value, not null). Other columns stay;
    one called ``ids`` is replaced.
    """
    kept = [docs[c] for c in docs.columns if c not in (text, ids)]
    content = F.coalesce(docs[text], F.lit("")).alias("_text")
    is_long = F.length(docs[text]) > spread_chars
    schema = docs.select(*kept).schema.add(ids, "binary")
    short = docs.where(~F.coalesce(is_long, F.lit(False))).select(*kept, content)
    short = short.mapInArrow(_encode_rows(tokenizer, ids), schema)

    long = docs.where(is_long).select(F.struct(*kept, F.lit(0).alias("_")).alias("_row"), F.sha2(docs[text], 256).alias("_key"), content)
    tokens = _encode_spread(long.select("_key", "_text").dropDuplicates(["_key"]), tokenizer)
    joined = long.drop("_text").join(tokens, "_key").select("_row.*", F.col("_ids").alias(ids)).drop("_")
    return short.unionByName(joined)


_PIECE = pa.schema([("_key", pa.string()), ("_part", pa.int32()), ("_piece", pa.int32()), ("_text", pa.string())])


def _encode_spread(texts: DataFrame, tokenizer: str) -> DataFrame:
    """``_key, _ids`` of very long texts whose pieces are encoded by different tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                encoder, number = _encoder(tokenizer), 0
                for k, part in enumerate(encoder.cut.split(text) if encoder.cut else [text]):
                    ends = encoder.pieces(len(part))
                    for a, b in zip([0, *ends[:-1]], ends):
                        yield pa.RecordBatch.from_pylist([{"_key": key, "_part": k, "_piece": number, "_text": part[a:b]}], schema=_PIECE)
                        number += 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoder = _encoder(tokenizer)
            ids = [
                np.array([encoder.special[text]], "<u4").tobytes() if part % 2 else encoder.plain(text).astype("<u4").tobytes()
                for part, text in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=[*batch.schema.names, "_ids"])

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by("_piece")
        encoder = _encoder(tokenizer)
        parts: dict[int, list[tuple[str, np.ndarray]]] = {}
        for part, text, ids in zip(*(group.column(c).to_pylist() for c in ("_part", "_text", "_ids"))):
            parts.setdefault(part, []).append((text, np.frombuffer(ids, "<u4").astype(np.uint32)))
        done = []
        for part, pieces in parts.items():
            text = "".join(t for t, _ in pieces)
            ends = np.cumsum([len(t) for t, _ in pieces]).tolist()
            tokens = [ids for _, ids in pieces]
            done.append(tokens[0] if part % 2 else encoder.join(text, ends, tokens))
        ids = np.concatenate(done).astype("<u4").tobytes()
        return pa.table({"_key": [group.column("_key")[0].as_py()], "_ids": pa.array([ids], pa.binary())})

    pieces = texts.mapInArrow(cut, "_key string, _part int, _piece int, _text string")
    encoded = pieces.repartition("_key", "_piece").mapInArrow(encode, "_key string, _part int, _piece int, _text string, _ids binary")
    return encoded.groupBy("_key").applyInArrow(merge, "_key string, _ids binary")


def decode_texts(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the packed tokens in ``ids`` replaced by the ``text`` they stand for.

    Special tokens are written out. Null or no tokens give an empty text, and bytes
    that are no valid UTF-8 become replacement characters.
    """
    kept = [docs[c] for c in docs.columns if c not in (ids, text)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(batch.num_columns - 1)
            texts = [_encoder(tokenizer).decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in packed]
            yield _with_column(batch, text, pa.array(texts, pa.string()))

    return docs.select(*kept, docs[ids].alias("_ids")).mapInArrow(decode, docs.select(*kept).schema.add(text, "string"))
