"""Queries over the typed event export (shop_events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.payloads import event_to_json
from storepulse.operators import activity, brands, cells, filters
from storepulse.schemas import EVENT_COLUMNS, TOP_BRANDS
from storepulse.session import fresh_dir
from storepulse.sources.tables import read_table

EVENTS = "shop_events"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)


# --- per-brand counts -------------------------------------------------------

def views_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per brand; NULL brand is its own group. The top brands are printed, most first."""
    path = fresh_dir(spark, "views_per_brand")  # one scan for printing and returning
    brands.views_per_brand(_events(spark, data_dir)).write.parquet(path)
    counts = spark.read.parquet(path)
    brands.show_ranked(counts, "view_count")
    return counts


def carts_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts per brand; NULL brand is its own group."""
    return brands.carts_per_brand(_events(spark, data_dir))


def purchases_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per brand; NULL brand is its own group."""
    return brands.purchases_per_brand(_events(spark, data_dir))


BRAND_COUNT_SQL = """
SELECT brand, count(*) AS {metric}
FROM shop_events WHERE event_type = '{event_type}'
GROUP BY brand
"""
VIEWS_PER_BRAND_SQL = BRAND_COUNT_SQL.format(metric="view_count", event_type="view")
CARTS_PER_BRAND_SQL = BRAND_COUNT_SQL.format(metric="cart_count", event_type="cart")
PURCHASES_PER_BRAND_SQL = BRAND_COUNT_SQL.format(metric="purchase_count", event_type="purchase")


def brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts and purchases per non-NULL brand; absent metrics are NULL."""
    return brands.brand_report(_events(spark, data_dir))


BRAND_REPORT_SQL = """
WITH v AS (SELECT brand, count(*) AS view_count FROM shop_events WHERE event_type = 'view' GROUP BY brand),
     c AS (SELECT brand, count(*) AS cart_count FROM shop_events WHERE event_type = 'cart' GROUP BY brand),
     p AS (SELECT brand, count(*) AS purchase_count FROM shop_events WHERE event_type = 'purchase' GROUP BY brand)
SELECT coalesce(v.brand, c.brand, p.brand) AS brand, view_count, cart_count, purchase_count
FROM v FULL OUTER JOIN c ON v.brand = c.brand
       FULL OUTER JOIN p ON coalesce(v.brand, c.brand) = p.brand
WHERE coalesce(v.brand, c.brand, p.brand) IS NOT NULL
"""


def brands_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand with views, ranked by views; ties by brand, NULL last."""
    return brands.brands_by_count(_events(spark, data_dir))


BRANDS_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, brand ASC NULLS LAST) AS INTEGER) AS rank,
       brand, view_count
FROM (SELECT brand, count(*) AS view_count FROM shop_events WHERE event_type = 'view' GROUP BY brand)
"""


def top_brands(spark: SparkSession, data_dir: str, n: int = TOP_BRANDS) -> DataFrame:
    """The first ``n`` brands of each sorted per-type count."""
    return brands.top_brands(_events(spark, data_dir), n)


TOP_BRANDS_SQL = """
SELECT metric, rank, brand, event_count FROM (
  SELECT event_type || '_count' AS metric, brand, count(*) AS event_count,
         CAST(row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, brand ASC NULLS LAST) AS INTEGER) AS rank
  FROM shop_events WHERE event_type IN ('view', 'cart', 'purchase')
  GROUP BY event_type, brand)
WHERE rank <= 20
"""


def purchase_revenue_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases and their total price per brand; NULL brand is its own group."""
    return brands.purchase_revenue(_events(spark, data_dir))


PURCHASE_REVENUE_PER_BRAND_SQL = """
SELECT brand, count(*) AS purchase_count, sum(price) FILTER (WHERE NOT isnan(price)) AS revenue
FROM shop_events WHERE event_type = 'purchase'
GROUP BY brand
"""


def table_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand report as wide-column cells, without empty metrics."""
    return cells.report_to_cells(brands.brand_report(_events(spark, data_dir)))


TABLE_TO_CELLS_SQL = """
SELECT brand AS row_key, 'report' AS family, event_type || '_count' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM shop_events WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
GROUP BY brand, event_type
"""


# --- filters and column transforms -----------------------------------------

def filter_event_type(spark: SparkSession, data_dir: str, event_type: str = "view") -> DataFrame:
    """Rows of exactly one event type, all columns unchanged."""
    return filters.filter_event_type(_events(spark, data_dir), event_type)


FILTER_EVENT_TYPE_SQL = "SELECT * FROM shop_events WHERE event_type = 'view'"


def filter_nonblank_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose category code is not blank, all columns unchanged."""
    return filters.filter_nonblank_category(_events(spark, data_dir))


# White space for blank category codes, as a regular expression class.
BLANK_CLASS_SQL = (
    r"[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)
FILTER_NONBLANK_CATEGORY_SQL = f"""
SELECT * FROM shop_events WHERE regexp_matches(category_code, '{BLANK_CLASS_SQL}')
"""


def top_level_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-blank category code with its top-level category."""
    return activity.top_level_categories(_events(spark, data_dir))


TOP_LEVEL_CATEGORY_SQL = f"""
SELECT DISTINCT category_code, split_part(category_code, '.', 1) AS category
FROM shop_events WHERE regexp_matches(category_code, '{BLANK_CLASS_SQL}')
"""


def sql_view(spark: SparkSession, data_dir: str, name: str = "electronics") -> DataFrame:
    """Register the events for SQL under ``name`` and answer SELECT * over it."""
    events = _events(spark, data_dir)
    events.createOrReplaceTempView(name)
    events.printSchema()
    return spark.sql(f"SELECT * FROM `{name}`")


SQL_VIEW_SQL = "SELECT * FROM shop_events"


def events_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event as the producer's JSON object of text fields."""
    return _events(spark, data_dir).select(
        event_to_json(EVENT_COLUMNS).alias("value")
    )


# --- counts per interval and totals ----------------------------------------

def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type in each 2-second interval of event time."""
    return activity.event_type_counts(_events(spark, data_dir))


def category_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per top-level category in each 2-second interval of event time."""
    return activity.category_view_counts(_events(spark, data_dir))


def pack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interval's per-type counts folded into one map."""
    return activity.pack_counts(activity.event_type_counts(_events(spark, data_dir)))


def counts_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each interval's per-type counts as a JSON object."""
    return activity.counts_json(activity.event_type_counts(_events(spark, data_dir)))


def hourly_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type in each hour of event time."""
    return activity.event_type_counts(_events(spark, data_dir), activity.HOUR_SECONDS)


def hourly_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per top-level category in each hour of event time."""
    return activity.category_view_counts(_events(spark, data_dir), activity.HOUR_SECONDS)


def event_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per type over the whole export; NULL is a group."""
    return activity.event_type_totals(_events(spark, data_dir))


def category_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per top-level category over the whole export."""
    return activity.category_view_totals(_events(spark, data_dir))


# Event time as a UTC timestamp, and the end of its interval of {width} seconds.
EVENT_TS_SQL = r"""
CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
          THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')
     WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
          THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END
"""
INTERVAL_END_SQL = "timezone('UTC', make_timestamp((epoch_us({ts}) // {us} + 1) * {us}))"

TIMED_EVENTS_SQL = f"""
SELECT *, {INTERVAL_END_SQL.format(ts='ts', us='{us}')} AS batch_time
FROM (SELECT *, {EVENT_TS_SQL} AS ts FROM shop_events) WHERE ts IS NOT NULL
"""

EVENT_TYPE_COUNTS_SQL = (
    "SELECT batch_time, event_type, count(*) AS event_count FROM ("
    + TIMED_EVENTS_SQL.replace("{us}", "2000000")
    + ") WHERE event_type IS NOT NULL GROUP BY batch_time, event_type"
)
HOURLY_EVENT_TYPE_COUNTS_SQL = EVENT_TYPE_COUNTS_SQL.replace("2000000", "3600000000")

CATEGORY_VIEW_COUNTS_SQL = (
    "SELECT batch_time, split_part(category_code, '.', 1) AS category, count(*) AS view_count FROM ("
    + TIMED_EVENTS_SQL.replace("{us}", "2000000")
    + f") WHERE event_type = 'view' AND regexp_matches(category_code, '{BLANK_CLASS_SQL}') GROUP BY ALL"
)
HOURLY_CATEGORY_VIEWS_SQL = CATEGORY_VIEW_COUNTS_SQL.replace("2000000", "3600000000")

PACK_COUNTS_SQL = f"""
SELECT batch_time, map_from_entries(list((event_type, event_count))) AS counts
FROM ({EVENT_TYPE_COUNTS_SQL}) GROUP BY batch_time
"""

EVENT_TYPE_TOTALS_SQL = "SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY event_type"

CATEGORY_VIEW_TOTALS_SQL = f"""
SELECT split_part(category_code, '.', 1) AS category, count(*) AS view_count
FROM shop_events WHERE event_type = 'view' AND regexp_matches(category_code, '{BLANK_CLASS_SQL}')
GROUP BY ALL
"""
