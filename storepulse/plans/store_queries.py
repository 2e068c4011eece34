"""Queries over the wide-column store export (store_cells) and the watchlist.

The store holds two tables: the brand report ('brand-metrics', family
'report', one row per brand, one cell per metric) and the count history
('activity', family 'events', one row per 2-second batch, one cell per event
type). Of each cell only its newest version counts, and a value that is not
an integer counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators import brands, cells, series
from storepulse.schemas import SERIES_LENGTH
from storepulse.sinks.tables import read_report, replace_table
from storepulse.session import fresh_dir
from storepulse.sources.tables import read_table

CELLS = "store_cells"
WATCHLIST = "watchlist"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CELLS)


def cells_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored brand report as typed rows: three integer metrics per brand."""
    return cells.cells_to_report(_cells(spark, data_dir))


def brand_panel(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The watched brands' stored report rows, in list order, missing values as 0."""
    watchlist = read_table(spark, data_dir, WATCHLIST)
    return brands.watched_report(watchlist, cells.cells_to_report(_cells(spark, data_dir)), strict=strict)


def brand_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched brands' stored report melted into (brand, metric, value) rows."""
    return brands.brand_metric_series(brand_panel(spark, data_dir))


def watchlist_lookup(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The watched brands' counts computed from the events, in list order."""
    watchlist = read_table(spark, data_dir, WATCHLIST)
    return brands.watchlist_lookup(watchlist, read_table(spark, data_dir, "shop_events"), strict=strict)


def history_from_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count history as (batch_time, event_type, event_count) rows."""
    return cells.history_from_cells(_cells(spark, data_dir))


def live_series_from_history(spark: SparkSession, data_dir: str, n: int = SERIES_LENGTH) -> DataFrame:
    """The dashboard's newest ``n`` points rebuilt from the stored count history."""
    return series.latest_points(series.history_points(cells.history_from_cells(_cells(spark, data_dir))), n)


def report_upsert(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Set view_count in the stored report from the events, keeping everything else.

    The merged report is written as a new stored report at ``report_path``
    (a fresh folder by default, since a Parquet table cannot be rewritten
    while it is being read) and read back.
    """
    old = cells.cells_to_report(_cells(spark, data_dir))
    new = brands.views_per_brand(read_table(spark, data_dir, "shop_events")).where(F.col("brand").isNotNull())
    merged = brands.report_upsert(old, new, "view_count")
    path = report_path or fresh_dir(spark, "brand_report")
    replace_table(merged, path)
    return read_report(spark, path)


LATEST_REPORT_CELLS_SQL = r"""
WITH c AS (
  SELECT row_key, qualifier, arg_max(value, ts_millis) AS value
  FROM store_cells WHERE table_name = 'brand-metrics' AND family = 'report'
  GROUP BY row_key, qualifier)
SELECT row_key, qualifier,
       CASE WHEN regexp_full_match(value, '[ \t\n\r\f\x0B]*[+-]?[0-9]+[ \t\n\r\f\x0B]*')
            THEN TRY_CAST(trim(value, E' \t\n\r\f\x0B') AS BIGINT) END AS n
FROM c
"""
CELLS_TO_TABLE_SQL = f"""
SELECT row_key AS brand,
       max(n) FILTER (WHERE qualifier = 'view_count') AS view_count,
       max(n) FILTER (WHERE qualifier = 'cart_count') AS cart_count,
       max(n) FILTER (WHERE qualifier = 'purchase_count') AS purchase_count
FROM ({LATEST_REPORT_CELLS_SQL}) WHERE qualifier IN ('view_count', 'cart_count', 'purchase_count')
GROUP BY row_key HAVING count(n) > 0
"""
BRAND_PANEL_SQL = f"""
SELECT w.position, w.brand, coalesce(r.view_count, 0) AS view_count, coalesce(r.cart_count, 0) AS cart_count,
       coalesce(r.purchase_count, 0) AS purchase_count
FROM watchlist w LEFT JOIN ({CELLS_TO_TABLE_SQL}) r ON r.brand = w.brand
"""
BRAND_METRIC_SERIES_SQL = f"""
SELECT DISTINCT brand, metric, value FROM (
  UNPIVOT ({BRAND_PANEL_SQL}) ON view_count, cart_count, purchase_count INTO NAME metric VALUE value)
"""
WATCHLIST_LOOKUP_SQL = """
SELECT w.position, w.brand,
       (SELECT count(*) FROM shop_events e WHERE e.brand = w.brand AND e.event_type = 'view') AS view_count,
       (SELECT count(*) FROM shop_events e WHERE e.brand = w.brand AND e.event_type = 'cart') AS cart_count,
       (SELECT count(*) FROM shop_events e WHERE e.brand = w.brand AND e.event_type = 'purchase') AS purchase_count
FROM watchlist w
"""
HISTORY_FROM_CELLS_SQL = r"""
WITH c AS (
  SELECT row_key, qualifier, arg_max(value, ts_millis) AS value
  FROM store_cells WHERE table_name = 'activity' AND family = 'events'
  GROUP BY row_key, qualifier)
SELECT timezone('UTC', make_timestamp(TRY_CAST(regexp_extract(row_key, '^([0-9]+) ms$', 1) AS BIGINT) * 1000)) AS batch_time,
       qualifier AS event_type,
       TRY_CAST(trim(value, E' \t\n\r\f\x0B') AS BIGINT) AS event_count
FROM c
WHERE regexp_full_match(row_key, '[0-9]+ ms')
  AND regexp_full_match(value, '[ \t\n\r\f\x0B]*[+-]?[0-9]+[ \t\n\r\f\x0B]*')
  AND TRY_CAST(trim(value, E' \t\n\r\f\x0B') AS BIGINT) IS NOT NULL
"""
LIVE_SERIES_FROM_HISTORY_SQL = f"""
WITH p AS (
  SELECT batch_time AS date,
         coalesce(sum(event_count) FILTER (WHERE event_type = 'view'), 0) AS view,
         coalesce(sum(event_count) FILTER (WHERE event_type = 'purchase'), 0) AS purchase,
         coalesce(sum(event_count) FILTER (WHERE event_type = 'cart'), 0) AS cart
  FROM ({HISTORY_FROM_CELLS_SQL}) GROUP BY batch_time)
SELECT CAST(row_number() OVER (ORDER BY date, view, purchase, cart) AS INTEGER) AS position,
       date, CAST(view AS BIGINT) AS view, CAST(purchase AS BIGINT) AS purchase, CAST(cart AS BIGINT) AS cart
FROM (SELECT * FROM p ORDER BY date DESC, view DESC, purchase DESC, cart DESC LIMIT 15)
"""
REPORT_UPSERT_SQL = f"""
WITH old AS ({CELLS_TO_TABLE_SQL}),
new AS (SELECT brand, count(*) AS view_count FROM shop_events WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY brand)
SELECT coalesce(new.brand, old.brand) AS brand, coalesce(new.view_count, old.view_count) AS view_count,
       old.cart_count, old.purchase_count
FROM old FULL OUTER JOIN new ON old.brand = new.brand
"""
