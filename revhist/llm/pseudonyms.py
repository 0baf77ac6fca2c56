"""Format-preserving pseudonyms for personal data in texts.

Personal values are found by pattern and checked (calendar dates, octets of network
addresses, check digits of cards and account numbers). A checked value is read as a
number among all valid values of its format and moved to another one by a keyed
Feistel network, which permutes them: a card number stays a valid card number, a date
a date, and equal values get equal pseudonyms in every document, so records stay
linked. Whoever has the key can undo it; nobody else can tell the old values.

Texts are worked off where they lie; nothing is shuffled.
"""

from __future__ import annotations

import bisect
import datetime as dt
import functools
import hashlib
import ipaddress
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8

_FIRST_DAY, _END = dt.date(1900, 1, 1).toordinal(), dt.date(2100, 1, 1).toordinal()

#: What each kind of value looks like; the first kind that fits at a place counts.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)[^\s\"']{6,}|\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\b(?:sk|ghp|xox[bp])[-_][A-Za-z0-9_-]{16,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "address": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "network": r"(?<![\w:.])[23fF][0-9a-fA-F]{3}:(?:[0-9a-fA-F]{0,4}:){1,6}[0-9a-fA-F]{0,4}(?![\w:])",
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])|(?<![\w./])\d{1,2}(?P<sep>[./])\d{1,2}(?P=sep)\d{4}(?![\w/])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w(+])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    "number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
_WORTHWHILE = re.compile(r"[0-9@=:]|AKIA|ASIA|(?:sk|ghp|xox[bp])[-_]")

_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_CLASS_OF = {c: letters for letters in _CLASSES for c in letters}


class Pseudonymiser:
    """Keyed pseudonyms; ``undo`` takes them back."""

    def __init__(self, key: bytes, undo: bool = False) -> None:
        self.key, self.undo = hashlib.sha256(key).digest(), undo

    def _add(self, kind: str, turn: int, half: int) -> int:
        said = f"{kind}/{turn}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(said, key=self.key, digest_size=32).digest(), "big")

    def permute(self, kind: str, value: int, size: int) -> int:
        """Move ``value`` within ``range(size)``; different values stay different."""
        a = math.isqrt(size - 1) + 1 if size > 1 else 1
        b = -(-size // a)
        sign = -1 if self.undo else 1
        while True:  # numbers beyond the range are moved on until they fall into it
            left, right = divmod(value, b)
            for turn in reversed(range(ROUNDS)) if self.undo else range(ROUNDS):
                if turn % 2:
                    left = (left + sign * self._add(kind, turn, right)) % a
                else:
                    right = (right + sign * self._add(kind, turn, left)) % b
            value = left * b + right
            if value < size:
                return value

    def characters(self, kind: str, text: str) -> str:
        """Digits to digits, small letters to small letters, capitals to capitals."""
        size, value = 1, 0
        for c in text:
            if letters := _CLASS_OF.get(c):
                size *= len(letters)
                value = value * len(letters) + letters.index(c)
        shape = "".join("0aA"[_CLASSES.index(_CLASS_OF[c])] if c in _CLASS_OF else c for c in text)
        value, out = self.permute(f"{kind}:{shape}", value, size), []
        for c in reversed(text):
            if letters := _CLASS_OF.get(c):
                value, at = divmod(value, len(letters))
                c = letters[at]
            out.append(c)
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        name, _, host = text.partition("@")
        return f"{self.characters('email', name)}@{host}"

    def secret(self, text: str) -> str:
        head = re.match(r"(?:AKIA|ASIA)|[a-z]+[-_]|.*?[=:]\s*[\"']?", text, re.I | re.S)[0]
        return head + self.characters("secret", text[len(head) :])

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if _remainder(plain[4:] + plain[:4]) != 1:
            return None
        rest = self.characters(f"iban {plain[:2]}", plain[4:])
        moved = iter(f"{plain[:2]}{98 - _remainder(rest + plain[:2] + '00'):02d}{rest}")
        return "".join(c if c == " " else next(moved) for c in text)

    def address(self, text: str) -> str | None:
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        moved = self.permute("address", int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, moved.to_bytes(4, "big")))

    def network(self, text: str) -> str | None:
        """An address of version 6, whose notation becomes the usual short one."""
        try:
            value = int(ipaddress.IPv6Address(text))
        except ValueError:
            return None
        if not any(c.isdigit() for c in text):
            return None
        first, bits = (2, 125) if value >> 125 == 1 else (15, 124)  # public, or for use within a network
        start = first << 124
        return str(ipaddress.IPv6Address(start + self.permute(f"network {first}", value - start, 1 << bits)))

    def date(self, text: str) -> str | None:
        """Day first where both readings are dates.

        Days up to the 12th move among themselves, as do the others: so a date that can only
        be read month first stays one, and equal dates are linked in all notations.
        """
        sep = "-" if "-" in text else text[-5]
        parts = [int(x) for x in text.split(sep)]
        month_first = sep != "-" and parts[1] > 12
        year, month, day = parts if sep == "-" else (parts[2], *(parts[:2] if month_first else parts[1::-1]))
        try:
            found = dt.date(year, month, day)
        except ValueError:
            return None
        days = _days(day > 12)
        at = bisect.bisect_left(days, found.toordinal())
        if at == len(days) or days[at] != found.toordinal():
            return None
        moved = dt.date.fromordinal(days[self.permute(f"date {day > 12}", at, len(days))])
        return moved.isoformat() if sep == "-" else moved.strftime(f"%m{sep}%d{sep}%Y" if month_first else f"%d{sep}%m{sep}%Y")

    def card(self, text: str) -> str:
        digits = [int(c) for c in text if c.isdigit()]
        valid = _luhn(digits) == 0
        moved = self.characters("card" if valid else "account", "".join(map(str, digits[: len(digits) - valid])))
        if valid:
            moved += str(-_luhn([*map(int, moved), 0]) % 10)
        rest = iter(moved)
        return "".join(next(rest) if c.isdigit() else c for c in text)

    def phone(self, text: str) -> str:
        """The digits after the country code move; brackets, dots and spaces stay, and don't matter."""
        head = re.match(r"(?:\+1(?=\d{10}$)|\+\d{1,3}(?=[ .(-]))?", text)[0]
        moved = iter(self.characters("phone", "".join(c for c in text[len(head) :] if c.isdigit())))
        return head + "".join(next(moved) if c.isdigit() else c for c in text[len(head) :])

    def number(self, text: str) -> str:
        return self.characters("number", text)

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with its personal values replaced, and how many there were."""
        if not _WORTHWHILE.search(text):
            return text, 0
        count = 0

        def swap(found: re.Match) -> str:
            nonlocal count
            new = getattr(self, next(kind for kind in PATTERNS if found[kind] is not None))(found[0])
            count += new is not None
            return found[0] if new is None else new

        return _ANY.sub(swap, text), count


@functools.cache
def _days(late: bool) -> list[int]:
    """All days of two centuries after the 12th of their month, or all others."""
    return [day for day in range(_FIRST_DAY, _END) if (dt.date.fromordinal(day).day > 12) == late]


def _remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _luhn(digits: list[int]) -> int:
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))) % 10


def _replace_rows(key: bytes, names: list[str], undo: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = Pseudonymiser(key, undo)
        for batch in batches:
            done = [(None, 0) if x is None else work.replace(x) for x in batch.column(batch.num_columns - 1).to_pylist()]
            new = [pa.array([x for x, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=names)

    return replace


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", count: str = "n_replaced", undo: bool = False) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced and their number in ``count``.

    Null texts stay null with a count of 0. Other columns stay; a column that is
    already called ``count`` is replaced. ``undo`` restores what the same key replaced.
    """
    kept = [c for c in docs.columns if c not in (text, count)]
    source = docs.select(*[docs[c] for c in kept], docs[text])
    schema = docs.select(*source.columns).schema.add(count, "long")
    return source.mapInArrow(_replace_rows(key, [*kept, text, count], undo), schema)
