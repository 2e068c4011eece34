"""Event counts per interval of event time, per type and per top-level category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.payloads import counts_to_json
from storepulse.functions.text import is_not_blank, top_level_category
from storepulse.functions.times import interval_end, parse_event_time
from storepulse.operators.filters import filter_event_type
from storepulse.schemas import BATCH_SECONDS

HOUR_SECONDS = 3600


def with_batch_time(events: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add batch_time, the end of the interval holding event_time.

    Rows whose event_time is NULL or in neither export layout are dropped.
    """
    ts = parse_event_time(F.col("event_time"))
    # Computed inside a generator so that the NULL filter below is not
    # rewritten into a second evaluation of the parse.
    batch_time = F.explode(F.array(interval_end(ts, seconds)))
    return events.select("*", batch_time.alias("batch_time")).where(F.col("batch_time").isNotNull())


def event_type_counts(events: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_time, event_type, event_count) for every type present in an interval."""
    return (
        with_batch_time(events.select("event_time", "event_type"), seconds)
        .where(F.col("event_type").isNotNull())
        .groupBy("batch_time", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def category_views(events: DataFrame) -> DataFrame:
    """View events with a non-blank code, with their top-level category."""
    views = filter_nonblank_views(events)
    return views.withColumn("category", top_level_category(F.col("category_code")))


def filter_nonblank_views(events: DataFrame) -> DataFrame:
    return filter_event_type(events, "view").where(is_not_blank(F.col("category_code")))


def category_view_counts(events: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_time, category, view_count) per interval and top-level category."""
    timed = with_batch_time(events.select("event_time", "event_type", "category_code"), seconds)
    return (
        category_views(timed)
        .groupBy("batch_time", "category")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def pack_counts(type_counts: DataFrame, key: str = "batch_time") -> DataFrame:
    """Fold (key, event_type, event_count) rows into one map per key.

    The map holds only the types seen, sorted by type, so no value is 0 and
    no map is empty. A group is one interval's handful of types.
    """
    entries = F.array_sort(F.collect_list(F.struct("event_type", "event_count")))
    return type_counts.groupBy(key).agg(F.map_from_entries(entries).alias("counts"))


def counts_json(type_counts: DataFrame) -> DataFrame:
    """(batch_time, value): each interval's counts as a JSON object."""
    return pack_counts(type_counts).select("batch_time", counts_to_json(F.col("counts")).alias("value"))


def event_type_totals(events: DataFrame) -> DataFrame:
    """(event_type, event_count) over all rows; NULL is a type of its own."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def category_view_totals(events: DataFrame) -> DataFrame:
    """(category, view_count) over all view rows with a non-blank code."""
    return (
        category_views(events.select("event_type", "category_code"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def top_level_categories(events: DataFrame) -> DataFrame:
    """(category_code, category) for every distinct non-blank code."""
    codes = events.select("category_code").where(is_not_blank(F.col("category_code"))).distinct()
    return codes.withColumn("category", top_level_category(F.col("category_code")))
