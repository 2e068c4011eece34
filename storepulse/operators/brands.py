"""Per-brand counts, the merged brand report and the dashboard's brand panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.filters import filter_event_type
from storepulse.operators.ranking import global_row_number, top_n_per_group
from storepulse.operators.sizing import small_values
from storepulse.schemas import DEFAULT_WATCHLIST, REPORT_EVENT_TYPES, REPORT_METRICS, TOP_BRANDS


def brand_counts(events: DataFrame, event_type: str, metric: str | None = None) -> DataFrame:
    """Rows of one event type per brand; a NULL brand is one group of its own."""
    metric = metric or f"{event_type}_count"
    return (
        filter_event_type(events, event_type)
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias(metric))
    )


def views_per_brand(events: DataFrame) -> DataFrame:
    return brand_counts(events, "view")


def carts_per_brand(events: DataFrame) -> DataFrame:
    return brand_counts(events, "cart")


def purchases_per_brand(events: DataFrame) -> DataFrame:
    return brand_counts(events, "purchase")


def show_ranked(counts: DataFrame, metric: str, n: int = TOP_BRANDS) -> None:
    """Print the first ``n`` brands by ``metric``, most first; ties by brand, NULL last.

    Spark keeps the top ``n`` per task and merges them, so only n rows per
    task reach the driver.
    """
    counts.orderBy(F.col(metric).desc(), F.col("brand").asc_nulls_last()).show(n, truncate=False)


def brand_report(events: DataFrame, types: tuple = REPORT_EVENT_TYPES) -> DataFrame:
    """One row per non-NULL brand with its view, cart and purchase counts.

    A single scan and a single aggregation stand in for a full outer merge of
    the three per-type counts: a metric with no rows is NULL, not 0, and a
    brand with none of the types has no row.
    """
    et = F.col("event_type")
    counts = [F.nullif(F.count(F.when(et == t, F.lit(1))), F.lit(0)).alias(f"{t}_count") for t in types]
    return (
        events.where(F.col("brand").isNotNull() & et.isin(*types))
        .groupBy("brand")
        .agg(*counts)
    )


def rank_brands(counts: DataFrame, metric: str) -> DataFrame:
    """Every brand ranked by ``metric``, most first; ties by brand, NULL last."""
    order = [F.col(metric).desc(), F.col("brand").asc_nulls_last()]
    return global_row_number(counts, order, "rank").select("rank", "brand", metric)


def brands_by_count(events: DataFrame) -> DataFrame:
    return rank_brands(views_per_brand(events), "view_count")


def top_brands(events: DataFrame, n: int = TOP_BRANDS, types: tuple = REPORT_EVENT_TYPES) -> DataFrame:
    """The ``n`` brands with most rows of each type, as (metric, rank, brand, event_count)."""
    counts = (
        events.where(F.col("event_type").isin(*types))
        .groupBy("event_type", "brand")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .withColumn("metric", F.concat(F.col("event_type"), F.lit("_count")))
    )
    order = [F.col("event_count").desc(), F.col("brand").asc_nulls_last()]
    return top_n_per_group(counts, "metric", order, n).select("metric", "rank", "brand", "event_count")


def default_watchlist(spark: SparkSession, names: tuple = DEFAULT_WATCHLIST) -> DataFrame:
    """The dashboard's watchlist as (position, brand), positions from 1."""
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, brand string")


def watched_report(
    watchlist: DataFrame,
    report: DataFrame,
    strict: bool = False,
    max_watched: int = 10_000,
) -> DataFrame:
    """Report rows of the watched brands, in list order, missing values as 0.

    ``watchlist`` holds (position, brand); ``report`` holds the brand and the
    three metrics, NULL where missing. Brands match exactly. With ``strict``
    a watched brand without a row, or with a missing metric, raises.
    """
    names = small_values(watchlist, "brand", max_watched)
    if names is not None:
        report = F.broadcast(report.where(F.col("brand").isin(names)))  # a row per watched brand at most
    joined = watchlist.join(report, "brand", "left")
    if strict:
        missing = joined.where(" OR ".join(f"{m} IS NULL" for m in REPORT_METRICS)).select("brand")
        gaps = [r.brand for r in missing.limit(20).collect()]
        if gaps:
            raise ValueError(f"watched brands with missing metrics: {gaps}")
    return joined.select(
        "position", "brand", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in REPORT_METRICS]
    )


def watchlist_lookup(watchlist: DataFrame, events: DataFrame, strict: bool = False) -> DataFrame:
    """The brand panel computed from events: counts per watched brand, 0 when absent.

    The watched brands are pushed into the event scan as an IN filter, so only
    their rows are aggregated.
    """
    names = small_values(watchlist, "brand", 10_000)
    scoped = events.where(F.col("brand").isin(names)) if names is not None else events
    return watched_report(watchlist, brand_report(scoped), strict=strict)


def brand_metric_series(panel: DataFrame) -> DataFrame:
    """Melt the brand panel into (brand, metric, value) rows for a grouped bar chart.

    Repeated watchlist entries of one brand become one set of bars.
    """
    melted = panel.select("brand", *REPORT_METRICS).dropDuplicates(["brand"]).unpivot(
        "brand", list(REPORT_METRICS), "metric", "value"
    )
    return melted.select("brand", "metric", F.col("value").cast("bigint").alias("value"))


def report_upsert(old: DataFrame, new: DataFrame, metric: str) -> DataFrame:
    """Set ``metric`` per brand: new brands are inserted, the metric replaced,
    other brands and metrics left as they were.

    ``old`` is a report (brand + metrics); ``new`` holds (brand, metric).
    Both are unioned and folded per brand in one aggregation, which behaves
    like a full outer merge but shuffles each brand once.
    """
    metrics = list(REPORT_METRICS)
    old_rows = old.select(
        "brand", *[F.col(m) for m in metrics], F.lit(None).cast("bigint").alias("_new"), F.lit(False).alias("_has_new")
    )
    new_rows = new.select(
        "brand", *[F.lit(None).cast("bigint").alias(m) for m in metrics], F.col(metric).alias("_new"), F.lit(True).alias("_has_new")
    )
    merged = old_rows.unionByName(new_rows).groupBy("brand").agg(
        *[F.max(m).alias(m) for m in metrics], F.max("_new").alias("_new"), F.max("_has_new").alias("_has_new")
    )
    return merged.select(
        "brand",
        *[
            (F.when(F.col("_has_new"), F.col("_new")).otherwise(F.col(m)) if m == metric else F.col(m)).alias(m)
            for m in metrics
        ],
    )


def purchase_revenue(events: DataFrame) -> DataFrame:
    """(brand, purchase_count, revenue): purchases and their summed price per brand.

    A NULL brand is one group of its own. Prices that are NULL or NaN are
    left out of the sum; a brand whose purchases all lack a price has a NULL
    revenue.
    """
    price = F.col("price")
    valid = F.when(~F.isnan(price), price)
    return (
        filter_event_type(events, "purchase")
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("purchase_count"), F.sum(valid).alias("revenue"))
    )
