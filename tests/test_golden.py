"""The twelve-row golden fixture: brand counts, report, panel and per-interval counts."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from storepulse.functions.times import row_key
from storepulse.operators import activity, brands
from storepulse.schemas import EVENT_SCHEMA

# Made-up shopper events: a null brand, an empty category, a one-segment
# category, tied counts, an unknown event type and an id a double cannot hold.
GOLDEN = [
    ("2024-01-01 00:00:00 UTC", "view", 1, 9007199254740993, "electronics.phone", "samsung", 199.99, 101, "s1"),
    ("2024-01-01 00:00:00 UTC", "view", 2, 20, "computers.notebook", "apple", 999.00, 102, "s2"),
    ("2024-01-01 00:00:01 UTC", "cart", 1, 9007199254740993, "electronics.phone", "samsung", 199.99, 101, "s1"),
    ("2024-01-01 00:00:01 UTC", "view", 3, 30, None, "asus", 49.50, 103, "s3"),
    ("2024-01-01 00:00:02 UTC", "purchase", 1, 9007199254740993, "electronics.phone", "samsung", 199.99, 101, "s1"),
    ("2024-01-01 00:00:02 UTC", "view", 4, 40, "computers.parts.cpu", None, 120.00, 104, "s4"),
    ("2024-01-01 00:00:03 UTC", "view", 5, 50, "computers.monitor", "samsung", 150.00, 104, "s4"),
    ("2024-01-01 00:00:03 UTC", "cart", 2, 20, "computers.notebook", "apple", 999.00, 102, "s2"),
    ("2024-01-01 00:00:06 UTC", "view", 6, 60, "accessories", "samsung", 9.99, 105, "s5"),
    ("2024-01-01 00:00:06 UTC", "view", 2, 20, "computers.notebook", "apple", 999.00, 105, "s5"),
    ("2024-01-01 00:00:07 UTC", "purchase", 7, 70, "electronics.audio", "sony", 79.00, 106, "s6"),
    ("2024-01-01 00:00:08 UTC", "wishlist", 8, 80, "computers.desktop", "dell", 650.00, 107, "s7"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, EVENT_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_brand_counts(golden):
    assert as_dict(brands.views_per_brand(golden), "brand", "view_count") == {"samsung": 3, "apple": 2, "asus": 1, None: 1}
    assert as_dict(brands.carts_per_brand(golden), "brand", "cart_count") == {"apple": 1, "samsung": 1}
    assert as_dict(brands.purchases_per_brand(golden), "brand", "purchase_count") == {"samsung": 1, "sony": 1}


def test_brand_ranking_breaks_ties_by_brand_with_null_last(golden):
    ranked = [tuple(r) for r in brands.brands_by_count(golden).orderBy("rank").collect()]
    assert ranked == [(1, "samsung", 3), (2, "apple", 2), (3, "asus", 1), (4, None, 1)]


def test_brand_report_leaves_absent_metrics_empty(golden):
    got = {tuple(r) for r in brands.brand_report(golden).collect()}
    assert got == {
        ("apple", 2, 1, None),
        ("asus", 1, None, None),
        ("samsung", 3, 1, 1),
        ("sony", None, None, 1),
    }


def test_watchlist_fills_zero_and_keeps_order(spark, golden):
    watch = spark.createDataFrame([(1, "samsung"), (2, "apple"), (3, "dell")], "position int, brand string")
    got = [tuple(r) for r in brands.watchlist_lookup(watch, golden).orderBy("position").collect()]
    assert got == [(1, "samsung", 3, 1, 1), (2, "apple", 2, 1, 0), (3, "dell", 0, 0, 0)]
    series = brands.brand_metric_series(brands.watchlist_lookup(watch, golden))
    assert series.count() == 9 and series.agg(F.sum("value")).first()[0] == 8


def test_strict_watchlist_raises_on_missing_metric(spark, golden):
    watch = spark.createDataFrame([(1, "samsung"), (2, "apple"), (3, "dell")], "position int, brand string")
    with pytest.raises(ValueError):
        brands.watchlist_lookup(watch, golden, strict=True)
    only = spark.createDataFrame([(1, "samsung")], "position int, brand string")
    assert brands.watchlist_lookup(only, golden, strict=True).count() == 1


def test_interval_counts_and_row_keys(golden):
    packed = activity.pack_counts(activity.event_type_counts(golden)).select(
        row_key(F.col("batch_time")).alias("k"), "counts"
    )
    got = {r.k: dict(r.counts) for r in packed.collect()}
    assert got == {
        "1704067202000 ms": {"cart": 1, "view": 3},
        "1704067204000 ms": {"cart": 1, "purchase": 1, "view": 2},
        "1704067208000 ms": {"purchase": 1, "view": 2},
        "1704067210000 ms": {"wishlist": 1},
    }


def t(second: int) -> datetime.datetime:
    return datetime.datetime(2024, 1, 1, 0, 0, second)


def test_category_views_per_interval(golden):
    rows = activity.category_view_counts(golden).collect()
    got = {(r.batch_time, r.category): r.view_count for r in rows}
    assert got == {
        (t(2), "computers"): 1,
        (t(2), "electronics"): 1,
        (t(4), "computers"): 2,
        (t(8), "accessories"): 1,
        (t(8), "computers"): 1,
    }


def test_upsert_sequence(spark):
    empty = spark.createDataFrame([], "brand string, view_count bigint, cart_count bigint, purchase_count bigint")
    step1 = brands.report_upsert(empty, spark.createDataFrame([("a", 1), ("b", 2)], "brand string, view_count bigint"), "view_count")
    step2 = brands.report_upsert(step1, spark.createDataFrame([("b", 5), ("c", 6)], "brand string, cart_count bigint"), "cart_count")
    step3 = brands.report_upsert(step2, spark.createDataFrame([("a", 9)], "brand string, view_count bigint"), "view_count")
    got = {r.brand: (r.view_count, r.cart_count) for r in step3.collect()}
    assert got == {"a": (9, None), "b": (2, 5), "c": (None, 6)}
