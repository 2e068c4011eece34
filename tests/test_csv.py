"""CSV export scans against a plain Python CSV reader, on the sample and on odd lines."""

from __future__ import annotations

import collections
import csv
import json
import math
import random
import re

import pyarrow.parquet as pq
import pytest
from storepulse.operators.messages import typed_payload
from storepulse.schemas import EVENT_COLUMNS

INTS = {"product_id", "category_id", "user_id"}


def _parse(text: str) -> list[str]:
    return next(csv.reader([text])) if text != "" else [""]


def _int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def _price(s):
    if s == "NaN":
        return float("nan")
    if s is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    return float(s)


def _typed(name, s):
    return _int(s) if name in INTS else _price(s) if name == "price" else s


def brute_force(lines: list[tuple[str, int, str]]):
    """Typed, text and round-trip rows of an export, computed line by line in Python."""
    files = collections.defaultdict(list)
    for file_name, n, line in lines:
        files[file_name].append((n, line))
    typed, text, round_trip = [], [], []
    for rows in files.values():
        rows.sort()
        header = _parse(re.sub("^\ufeff", "", re.sub("\r$", "", rows[0][1])))
        for _, line in rows[1:]:
            s = re.sub("\r$", "", line)
            if s == "":
                continue
            f = _parse(s)
            typed.append(tuple(_typed(c, f[i] if i < len(f) and f[i] != "" else None) for i, c in enumerate(EVENT_COLUMNS)))
            row = tuple(
                (f[header.index(c)] if header.index(c) < len(f) else "") if c in header else None for c in EVENT_COLUMNS
            )
            text.append(row)
            round_trip.append(tuple(_typed(c, v) for c, v in zip(EVENT_COLUMNS, row)))
    return typed, text, round_trip


def _bag(rows):
    return collections.Counter(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in rows)


HEADER = ",".join(EVENT_COLUMNS)
# Made-up export lines with the odd forms exports carry: a byte-order mark,
# carriage returns, a renamed header, quoted fields with commas and doubled
# quotes, bad numbers, short and long lines, blank lines and a repeated line.
ODD_LINES = [
    ("a.csv", 1, "\ufeff" + HEADER + "\r"),
    ("a.csv", 2, '2026-09-01 00:00:00 UTC,view,1,2,audio.speaker,"acme, inc.",12.5,7,s1\r'),
    ("a.csv", 3, '"2026-09-01 00:00:01 UTC",cart,1x,2,,"say ""hi""",n/a,7,s1\r'),
    ("a.csv", 4, "\r"),
    ("a.csv", 5, "2026-09-01 00:00:02 UTC,purchase,3,4,x,y,1e3,8\r"),
    ("a.csv", 6, "2026-09-01 00:00:02 UTC,purchase,3,4,x,y,1e3,8\r"),
    ("b.csv", 1, HEADER.replace("product_id", "productId").replace("user_session", "session")),
    ("b.csv", 2, "t,view,5,6,c, b ,NaN,9,s,extra,extra2"),
    ("b.csv", 3, 't,VIEW,99999999999999999999,6,c,b,"12,5",9,s'),
    ("b.csv", 4, "t,cart "),
    ("b.csv", 5, ""),
    ("b.csv", 6, "t,view,+5,-6,c,b,1.2.3,9,s"),
]


@pytest.fixture(scope="module")
def odd_lines(spark):
    return spark.createDataFrame(ODD_LINES, "file_name string, line_number long, line string")


def test_replay_producer_sends_one_message_per_line(spark, sf001):
    import json

    from storepulse.plans import jobs

    lines = [(r["file_name"], r["line_number"], r["line"]) for r in pq.read_table(f"{sf001}/csv_exports.parquet").to_pylist()]
    files = collections.defaultdict(list)
    for file_name, n, line in lines:
        files[file_name].append((n, line))
    want = []
    for rows in files.values():
        rows.sort()
        header = _parse(re.sub("^\ufeff", "", re.sub("\r$", "", rows[0][1])))
        for _, line in rows[1:]:
            s = re.sub("\r$", "", line)
            if s:
                f = _parse(s)
                want.append(tuple(sorted({h: (f[i] if i < len(f) else "") for i, h in enumerate(header)}.items())))
    got = [tuple(sorted(json.loads(r.value).items())) for r in jobs.run_event_replay_producer_job(spark, sf001).collect()]
    assert collections.Counter(got) == collections.Counter(want)
