"""Queries over the two message topics, read as landed records.

The event topic carries one JSON object of text fields per shopper event;
the analytics topic carries one JSON object of counts per 2-second batch.
Identical copies of a record (same topic, partition and offset) count once;
a payload resent at a new offset counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.payloads import parse_counts as parse_counts_col
from storepulse.functions.times import row_key
from storepulse.operators import brands, cells, filters, messages, series
from storepulse.schemas import SERIES_LENGTH
from storepulse.sources.tables import read_table
from storepulse.sources.topics import distinct_records

EVENT_MESSAGES = "event_messages"
AGG_MESSAGES = "agg_messages"


def _records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- analytics topic --------------------------------------------------------

def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_messages(distinct_records(_records(spark, data_dir, AGG_MESSAGES)))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics records with UTF-8 key and value; a missing key is ''."""
    return _decoded(spark, data_dir)


def filter_message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics records keyed event_type_agg."""
    return filters.filter_message_key(_decoded(spark, data_dir))


def filter_empty_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics records whose value is a JSON object with at least one entry."""
    return filters.filter_empty_aggregates(_decoded(spark, data_dir))


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each analytics record's payload as a map of event type to count."""
    return _decoded(spark, data_dir).select("partition", "offset", parse_counts_col(F.col("value")).alias("counts"))


def zero_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count message as view, purchase and cart counts, 0 when absent."""
    points = series.series_points(_records(spark, data_dir, AGG_MESSAGES))
    return points.select("partition", "offset", "view", "purchase", "cart")


def stamp_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each count message's point, dated by the message's own timestamp."""
    return series.series_points(_records(spark, data_dir, AGG_MESSAGES)).select("partition", "offset", "date")


def latest_points(spark: SparkSession, data_dir: str, n: int = SERIES_LENGTH) -> DataFrame:
    """The newest ``n`` points of the count series, oldest first."""
    return series.latest_points(series.series_points(_records(spark, data_dir, AGG_MESSAGES)), n)


AGG_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       coalesce(decode(key), '') AS key, decode(value) AS value, "partition", "offset", "timestamp"
FROM agg_messages
"""
DECODE_MESSAGES_SQL = AGG_RECORDS_SQL
FILTER_MESSAGE_KEY_SQL = f"SELECT * FROM ({AGG_RECORDS_SQL}) WHERE key = 'event_type_agg'"
NONEMPTY_OBJECT_SQL = """
CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN len(json_keys(value)) > 0 ELSE false END
"""
FILTER_EMPTY_AGGREGATES_SQL = f"SELECT * FROM ({AGG_RECORDS_SQL}) WHERE {NONEMPTY_OBJECT_SQL}"
POINTS_SQL = f"""
SELECT "partition", "offset", "timestamp" AS date,
       coalesce(TRY_CAST(json_extract(value, '$.view') AS BIGINT), 0) AS view,
       coalesce(TRY_CAST(json_extract(value, '$.purchase') AS BIGINT), 0) AS purchase,
       coalesce(TRY_CAST(json_extract(value, '$.cart') AS BIGINT), 0) AS cart
FROM ({AGG_RECORDS_SQL}) WHERE key = 'event_type_agg' AND {NONEMPTY_OBJECT_SQL}
"""
ZERO_FILLED_SERIES_SQL = f'SELECT "partition", "offset", view, purchase, cart FROM ({POINTS_SQL})'
STAMP_POINTS_SQL = f'SELECT "partition", "offset", date FROM ({POINTS_SQL})'
LATEST_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date, view, purchase, cart) AS INTEGER) AS position, date, view, purchase, cart
FROM (SELECT date, view, purchase, cart FROM ({POINTS_SQL}) ORDER BY date DESC, view DESC, purchase DESC, cart DESC LIMIT 15)
"""


# --- event topic ------------------------------------------------------------

def message_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand report built from the event topic; '' brands count as missing."""
    return brands.brand_report(messages.message_events(_records(spark, data_dir, EVENT_MESSAGES)))


def batch_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2-second batch with accepted records, labelled '<epoch ms> ms'."""
    counts = messages.record_type_counts(_records(spark, data_dir, EVENT_MESSAGES))
    return counts.select("batch_time").distinct().withColumn("row_key", row_key(F.col("batch_time")))


def history_cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch event-type counts of the event topic as history cells."""
    return cells.history_to_cells(messages.record_type_counts(_records(spark, data_dir, EVENT_MESSAGES)))


# Accepted event records: the payload is a JSON object with a non-null
# event_type; a non-string type keeps its compact JSON text.
EVENT_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode(value) AS v
  FROM event_messages),
o AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS is_obj FROM r),
t AS (
  SELECT *, CASE WHEN is_obj THEN
      CASE json_type(v, '$.event_type') WHEN 'VARCHAR' THEN json_extract_string(v, '$.event_type')
                                        WHEN 'NULL' THEN NULL
                                        ELSE CAST(json_extract(v, '$.event_type') AS VARCHAR) END END AS event_type
  FROM o)
SELECT * FROM t
"""
EVENT_MESSAGE_REJECTS_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN NOT is_obj THEN 'unparsable' ELSE 'no_event_type' END AS reason, v AS value
FROM ({EVENT_RECORDS_SQL}) WHERE event_type IS NULL
"""
RECORD_TYPE_COUNTS_SQL = f"""
SELECT timezone('UTC', make_timestamp((epoch_us("timestamp") // 2000000 + 1) * 2000000)) AS batch_time, event_type, count(*) AS event_count
FROM ({EVENT_RECORDS_SQL}) WHERE event_type IS NOT NULL GROUP BY ALL
"""
BATCH_ROW_KEY_SQL = f"""
SELECT DISTINCT batch_time, CAST(epoch_ms(batch_time) AS VARCHAR) || ' ms' AS row_key FROM ({RECORD_TYPE_COUNTS_SQL})
"""
HISTORY_CELLS_EXPORT_SQL = f"""
SELECT CAST(epoch_ms(batch_time) AS VARCHAR) || ' ms' AS row_key, 'events' AS family, event_type AS qualifier,
       CAST(event_count AS VARCHAR) AS value
FROM ({RECORD_TYPE_COUNTS_SQL})
"""
MESSAGE_BRAND_REPORT_SQL = f"""
WITH e AS (
  SELECT event_type, nullif(CASE json_type(v, '$.brand') WHEN 'VARCHAR' THEN json_extract_string(v, '$.brand')
                                 WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.brand') AS VARCHAR) END, '') AS brand
  FROM ({EVENT_RECORDS_SQL}) WHERE event_type IS NOT NULL)
SELECT brand,
       nullif(count(*) FILTER (WHERE event_type = 'view'), 0) AS view_count,
       nullif(count(*) FILTER (WHERE event_type = 'cart'), 0) AS cart_count,
       nullif(count(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase_count
FROM e WHERE brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY brand
"""
