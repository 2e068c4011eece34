"""Properties that hold for any input: sums, partitioning, round trips, merges."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.functions.payloads import counts_to_json, parse_counts
from storepulse.operators import activity, brands
from storepulse.schemas import EVENT_SCHEMA
from tests.conftest import bag

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

types = st.sampled_from(["view", "cart", "purchase", "VIEW", "cart ", "", "wishlist", None])
brands_st = st.sampled_from(["acme", "Acme", "acme ", "zeta", "é-brand", None])
seconds = st.integers(min_value=0, max_value=40)
events = st.lists(st.tuples(seconds, types, brands_st), min_size=0, max_size=40)


def frame(spark, rows):
    data = [
        (f"2024-01-01 00:00:{s:02d} UTC", t, 1, 1, "a.b", b, 1.0, 1, "s") for s, t, b in rows
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA)


@SETTINGS
@given(rows=events, parts=st.integers(min_value=1, max_value=5))
def test_interval_counts_sum_to_rows_and_ignore_partitioning(spark, rows, parts):
    df = frame(spark, rows)
    counts = activity.event_type_counts(df)
    total = counts.agg(F.sum("event_count")).first()[0] or 0
    assert total == sum(1 for _, t, _ in rows if t is not None)
    assert bag(activity.event_type_counts(df.repartition(parts)).collect()) == bag(counts.collect())


@SETTINGS
@given(rows=events)
def test_report_equals_three_upserts(spark, rows):
    df = frame(spark, rows)
    report = brands.brand_report(df)
    empty = spark.createDataFrame([], "brand string, view_count bigint, cart_count bigint, purchase_count bigint")
    merged = empty
    for t in ("view", "cart", "purchase"):
        merged = brands.report_upsert(merged, brands.brand_counts(df, t).where("brand IS NOT NULL"), f"{t}_count")
    assert bag(merged.collect()) == bag(report.collect())


@SETTINGS
@given(counts=st.dictionaries(st.text(max_size=6), st.integers(min_value=1, max_value=2**40), max_size=6))
def test_count_json_round_trip(spark, counts):
    df = spark.createDataFrame([(counts,)], "counts map<string,bigint>")
    text = df.select(counts_to_json(F.col("counts")).alias("v")).first().v
    assert json.loads(text) == counts and list(json.loads(text)) == sorted(counts)
    back = spark.createDataFrame([(text,)], "v string").select(parse_counts(F.col("v")).alias("c")).first().c
    assert back == counts


field_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"), max_size=8)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.text(max_size=3)), max_size=60, unique_by=lambda r: r[1]),
    parts=st.integers(min_value=1, max_value=6),
)
def test_distributed_ranking_matches_a_sort(spark, rows, parts):
    from storepulse.operators.ranking import global_row_number

    df = spark.createDataFrame(rows, "n int, brand string").repartition(parts)
    ranked = global_row_number(df, [F.col("n").desc(), F.col("brand").asc_nulls_last()])
    got = sorted((r["rank"], r.n, r.brand) for r in ranked.collect())
    want = sorted(rows, key=lambda r: (-r[0], r[1].encode("utf-8")))
    assert got == [(i + 1, n, b) for i, (n, b) in enumerate(want)]
