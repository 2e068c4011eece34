"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their own checks (card numbers with a valid check
digit, phone numbers, network addresses, calendar dates), e-mail addresses
and access keys are replaced by others of the same format. The replacement
is a keyed permutation of all values of that format, a Feistel network, so
equal values get equal pseudonyms in every document, different ones differ,
and without the key nobody can tell which value stood there.
"""

from __future__ import annotations

import datetime
import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from storepulse.llm.tables import map_batches

ROUNDS = 8
FORMATS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": r"\bpassword\s?[=:]\s?[^\s\"']{4,128}|\bAKIA[0-9A-Z]{16}\b|(?<![0-9A-Za-z])(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,64}(?![0-9A-Za-z])",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\d/-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "card": r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]?\d{4}(?!\d)|(?<![\w+.-])[2-9]\d\d[2-9]\d{6}(?![\w.-])|(?<![\w+])\+\d{1,3}(?:[ .-]?\d){7,12}(?!\d)",
    "insurance": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
}
_ANY = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in FORMATS.items()))
_LAND = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")  # country codes: those of one and two digits; all others have three
_MARK = re.compile("[0-9@=:]|AKIA")  # all formats hold one of these; most lines don't
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # to the end of 2099


def permuted(value: int, size: int, key: bytes) -> int:
    """Another number below ``size``: a keyed permutation of all of them."""
    if size < 2:
        return value
    half = (max(2, (size - 1).bit_length()) + 1) // 2
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            mark = blake2b(right.to_bytes(width, "big"), key=key, digest_size=min(64, width + 8), salt=bytes([i]))
            left, right = right, left ^ int.from_bytes(mark.digest(), "big") & mask
        value = left << half | right
        if value < size:
            return value


def _respelled(text: str, key: bytes, hexadecimal: bool = False) -> str:
    """``text`` with other digits, small and capital letters in the places of its own; other characters stay."""
    sets = ["0123456789abcdef"] if hexadecimal else ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    letters = [next((s for s in sets if c in s), c) for c in text]
    value, size = 0, 1
    for c, allowed in zip(text, letters):
        value, size = value * len(allowed) + allowed.index(c), size * len(allowed)
    value = permuted(value, size, key + len(text).to_bytes(2, "big"))
    out = []
    for allowed in reversed(letters):
        value, i = divmod(value, len(allowed))
        out.append(allowed[i])
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The digit that makes ``digits`` plus it a valid card number."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _in_place(text: str, digits: str) -> str:
    """``text`` with its digits replaced by ``digits`` in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in text)


def _day(text: str, order: str) -> int | None:
    """The number of the day that the digits of ``text`` name in this order, if there is one in the range of dates."""
    try:
        day = datetime.datetime.strptime(re.sub(r"\D", "", text), order).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    return day if 0 <= day < _DAYS else None


def pseudonym(kind: str, found: str, key: bytes) -> str:
    """What stands for ``found`` of format ``kind``; a value that fails the format's checks stays."""
    key = kind.encode()[:8] + key
    if kind == "email":
        name, _, host = found.rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{_respelled(name.lower(), key)}@{_respelled(host.lower(), key)}.{top}"
    if kind == "secret":
        start = re.match(r"password\s?[=:]\s?|AKIA|", found).end()
        return found[:start] + _respelled(found[start:], key, bool(re.fullmatch("[0-9a-f]+", found[start:])))
    if kind == "date":
        order = "%Y%m%d" if found[:4].isdigit() else "%d%m%Y"
        day = _day(found, order)
        if day is None and "/" in found:  # the month may come first, if the day can't be a month
            order = "%m%d%Y"
            day = _day(found, order)
        if day is None:
            return found
        while True:
            day = permuted(day, _DAYS, key)
            date = datetime.date.fromordinal(day + _FIRST_DAY)
            if order != "%m%d%Y" or date.day > 12:
                return _in_place(found, date.strftime(order))
    if kind == "address":
        parts = [int(x) for x in found.split(".")]
        if max(parts) > 255:
            return found
        return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 2**32, key).to_bytes(4, "big")))
    digits = re.sub(r"\D", "", found)
    if kind == "card":
        if _check_digit(digits[:-1]) != digits[-1]:
            return found
        digits = _respelled(digits[:-1], key)
        return _in_place(found, digits + _check_digit(digits))
    land = _LAND.match(digits).end() if found.startswith("+") else 0
    return _in_place(found, digits[:land] + _respelled(digits[land:], key))


def disguised(text: str, key: bytes) -> str:
    """``text`` with pseudonyms in the places of all personal data."""

    def line(text: str) -> str:
        return _ANY.sub(lambda m: pseudonym(m.lastgroup, m[0], key), text) if _MARK.search(text) else text

    return "\n".join(map(line, text.split("\n")))


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """The rows of ``docs`` with their columns; personal data in ``text`` is replaced.

    ``key`` is secret, up to 48 bytes; the same key links values across runs.
    Null and empty texts stay as they are, and so does everything else:
    other columns, repeated rows, and the texts around what is replaced.
    """

    def replace(batch: pa.RecordBatch):
        texts = [text and disguised(text, key) for text in batch["text"].to_pylist()]
        columns = dict(zip(batch.schema.names, batch.columns))
        yield columns | {"text": pa.array(texts, batch["text"].type)}

    return map_batches(docs, replace, docs.schema)
