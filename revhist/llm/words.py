"""Words, lines and their 64-bit hashes, found in whole batches of text with numpy.

Texts are joined into one run of bytes and cut into spans (words or lines). A
span's hash is a sum of one random number per byte value times a power that
depends on the byte's place in the run; dividing by the power at the span's start
makes the hash independent of where the span stands. So all spans of a run are
hashed with a few array operations and equal spans have equal hashes in every
task. Runs are worked off in blocks, so that long texts need little memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15
_POWER = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64

#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _POWER), ("down", pow(_POWER, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _tables[name] = np.cumprod(steps, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def _blocks(data: np.ndarray, cut: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about :data:`BLOCK_BYTES` that end with a byte of ``cut`` or the data."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data):
            at = np.flatnonzero(cut[data[end - 1 : end - 1 + BLOCK_BYTES]])
            if len(at):
                end += int(at[0])
                break
            end = min(end + BLOCK_BYTES, len(data))
        yield start, end
        start = end


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of bytes other than white space."""
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for lo, hi in _blocks(data, SPACE):
        part = data[lo:hi]
        gaps = np.concatenate(([True], SPACE[part], [True]))
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        starts.append(edges[0::2] + lo)
        hashes.append(_hashes(part, edges[0::2], edges[1::2]))
    return np.concatenate(starts), np.concatenate(hashes)


def lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and number of words of every line; a line's end is not part of it.

    White space at both ends of a line doesn't count towards its hash.
    """
    starts, hashes, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(data, NEWLINE):
        part = data[lo:hi]
        breaks = np.flatnonzero(NEWLINE[part])
        if not len(breaks) or breaks[-1] != len(part) - 1:
            breaks = np.append(breaks, len(part))
        begin = np.concatenate(([0], breaks[:-1] + 1))
        gaps = np.concatenate(([True], SPACE[part], [True]))
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        word, end = edges[0::2], np.append(edges[1::2], 0)
        first, last = np.searchsorted(word, begin), np.searchsorted(word, breaks)
        filled = last > first
        a = np.where(filled, np.append(word, 0)[first], begin)
        b = np.where(filled, end[last - 1], begin)
        starts.append(begin + lo)
        hashes.append(_hashes(part, a, b))
        sizes.append(last - first)
    return np.concatenate(starts), np.concatenate(hashes), np.concatenate(sizes)


def strings(column: pa.Array, at_once: int = 500) -> Iterator[str | None]:
    """The values of an Arrow column, of which only a few at a time become Python strings."""
    for start in range(0, len(column), at_once):
        yield from column.slice(start, at_once).to_pylist()


def runs(texts: Iterable[str | None], lower: bool = False) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Rows, bytes and each row's start in the bytes, for groups of about one block.

    Every text ends with a line break of its own; a null text counts as empty.
    """
    group, size, first, row = [], 0, 0, -1
    for row, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        group.append(raw)
        size += len(raw) + 1
        if size >= BLOCK_BYTES:
            yield _run(group, first, lower)
            group, size, first = [], 0, row + 1
    if group:
        yield _run(group, first, lower)


def _run(group: list[bytes], first: int, lower: bool) -> tuple[range, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8)
    starts = np.concatenate(([0], np.cumsum([len(x) + 1 for x in group])))
    return range(first, first + len(group)), LOWER[data] if lower else data, starts


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words; of all of them if there are fewer."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        total = total * np.uint64(_POWER) + hashes[k : k + len(total)]
    return mix(total)


def long_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Like :func:`shingles`, in the same time for any ``width``; none if there are fewer words.

    The values differ from those of :func:`shingles`.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    up, down = _powers(len(hashes))
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[width:] - total[:n]) * down[:n])


def spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words of each span; spans of equal words have equal ones."""
    up, down = _powers(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
