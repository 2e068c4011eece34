"""Streaming queries run to completion over a landed copy of a topic.

Each query starts its Structured Streaming job with an available-now
trigger over the data folder's landed topic, waits for it to drain what is
retained, and returns the job's output table. State and outputs go to a
fresh folder under the session's checkpoint directory. In production the
same jobs run on a processing-time trigger against Kafka.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.activity import pack_counts
from storepulse.plans.export_queries import BLANK_CLASS_SQL
from storepulse.plans.topic_queries import (
    EVENT_RECORDS_SQL,
    LATEST_POINTS_SQL,
    POINTS_SQL,
    RECORD_TYPE_COUNTS_SQL,
)
from storepulse.session import fresh_dir
from storepulse.sources.topics import landed_topic, stored_topic
from storepulse.streaming import archive, landing, live_series as live, windows
from storepulse.streaming.event_counts import (
    CATEGORY,
    TYPE,
    EventCountsJob,
    preview,
    published_batches,
)

AVAILABLE_NOW = {"availableNow": True}


def cores(spark: SparkSession) -> int:
    """State partitions for a stream: one per core the session can use."""
    return spark.sparkContext.defaultParallelism


def event_topic(data_dir: str):
    return stored_topic(data_dir, "event_messages")


def analytics_topic(data_dir: str):
    return stored_topic(data_dir, "agg_messages")


def run_event_counts(spark: SparkSession, data_dir: str, console: bool = False, publish: bool = False) -> EventCountsJob:
    """Run the streaming count job over everything retained in the event topic."""
    root = fresh_dir(spark, "event_counts")
    analytics = landed_topic(f"{root}/analytics") if publish else None
    job = EventCountsJob(
        spark, event_topic(data_dir), root, analytics=analytics, console=console
    )
    job.run_available()
    return job


def micro_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2-second batch of arrival, the number of accepted records of each type."""
    return run_event_counts(spark, data_dir).history()


def count_history_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored count history: one sparse map of type counts per batch."""
    return pack_counts(run_event_counts(spark, data_dir).history())


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches with accepted records and their totals; empty batches leave gaps."""
    history = run_event_counts(spark, data_dir).history()
    return history.groupBy("batch_time").agg(F.sum("event_count").cast("bigint").alias("event_count"))


def publish_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count messages published to the analytics topic, one per batch."""
    job = run_event_counts(spark, data_dir, publish=True)
    return published_batches(spark, job.analytics)


def console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten event-type counts per batch, as the job prints them."""
    return preview(run_event_counts(spark, data_dir, console=True).history())


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both aggregates of one parse: counts per type and views per top-level category."""
    job = run_event_counts(spark, data_dir, console=True, publish=True)
    return job.counts(TYPE).withColumn("kind", F.lit(TYPE)).unionByName(
        job.counts(CATEGORY).withColumn("kind", F.lit(CATEGORY))
    ).select("batch_time", "kind", "name", "event_count")


def stream_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full streaming job: quarantine, console, analytics topic and history."""
    return run_event_counts(spark, data_dir, console=True, publish=True).history_rows()


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, reset it, and replay the retained topic from the start."""
    job = run_event_counts(spark, data_dir)
    job.reset()
    job.run_available()
    return job.history()


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job between publishing and storing its first counts, and start it again; it resumes where it left off."""
    root = fresh_dir(spark, "event_counts")
    analytics = landed_topic(f"{root}/analytics")

    def stop(sink: str, epoch: int) -> None:
        if sink == "publish":
            raise InterruptedError("stopped before the counts were stored")

    stopped = EventCountsJob(spark, event_topic(data_dir), root, analytics=analytics, console=False, on_sink=stop)
    try:
        stopped.run_available()
    except StreamingQueryException as error:
        if "stopped before the counts were stored" not in str(error):
            raise
    job = EventCountsJob(spark, event_topic(data_dir), root, analytics=analytics, console=False)
    job.run_available()
    return pack_counts(job.history())


def _land(spark: SparkSession, source) -> DataFrame:
    root = fresh_dir(spark, "landed_topic")
    landing.keep_landing(spark, source, root, AVAILABLE_NOW)
    return landing.read_landed(spark, f"{root}/table")


def event_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of the event topic, unparsed."""
    return _land(spark, event_topic(data_dir))


def aggregate_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of the analytics topic, unparsed."""
    return _land(spark, analytics_topic(data_dir))


def event_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event topic as a typed event table in which repeated sends of an event count once."""
    root = fresh_dir(spark, "event_archive")
    archive.start_archive(spark, event_topic(data_dir), root, AVAILABLE_NOW).awaitTermination()
    return archive.archived_events(spark, root)


def traffic_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hours in which views, carts or purchases were far from usual: outages and surges."""
    root = fresh_dir(spark, "traffic_alerts")
    archive.start_hourly_traffic(spark, event_topic(data_dir), root, AVAILABLE_NOW).awaitTermination()
    return archive.traffic_alerts(spark, root)


def _series(spark: SparkSession, data_dir: str) -> str:
    root = fresh_dir(spark, "live_series")
    live.start_live_series(
        spark, analytics_topic(data_dir), f"{root}/series", f"{root}/checkpoint", AVAILABLE_NOW
    ).awaitTermination()
    return f"{root}/series"


def live_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the dashboard's count series."""
    return live.read_series(spark, _series(spark, data_dir))


def live_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard feed: the newest 15 points, oldest first."""
    return live.newest_points(spark, _series(spark, data_dir))


def tumbling_window_counts(spark: SparkSession, data_dir: str, seconds: int = 2) -> DataFrame:
    """Per event-time window of the payload, the number of records of each type."""
    root = fresh_dir(spark, "tumbling_counts")
    windows.start_tumbling_counts(
        spark, event_topic(data_dir), f"{root}/counts", f"{root}/checkpoint", seconds, AVAILABLE_NOW
    ).awaitTermination()
    return windows.read_tumbling_counts(spark, f"{root}/counts")


def watermarked_window_counts(spark: SparkSession, data_dir: str, seconds: int = 2) -> DataFrame:
    """Final per-window type counts of event time, emitted once the watermark closes a window."""
    root = fresh_dir(spark, "watermarked_counts")
    windows.start_watermarked_counts(
        spark, event_topic(data_dir), f"{root}/counts", f"{root}/checkpoint", seconds, trigger=AVAILABLE_NOW,
        partitions=cores(spark),
    ).awaitTermination()
    return windows.read_window_counts(spark, f"{root}/counts")



# The job's results equal batch computations over the same topics: accepted
# event records counted per 2-second batch of arrival, and so on.
MICRO_BATCH_COUNTS_SQL = RECORD_TYPE_COUNTS_SQL
STREAM_REPLAY_SQL = RECORD_TYPE_COUNTS_SQL
COUNT_HISTORY_SINK_SQL = f"""
SELECT batch_time, map_from_entries(list((event_type, event_count))) AS counts
FROM ({RECORD_TYPE_COUNTS_SQL}) GROUP BY batch_time
"""
STREAM_RESUME_AFTER_STOP_SQL = COUNT_HISTORY_SINK_SQL
STREAM_EVENT_COUNTS_JOB_SQL = f"""
SELECT batch_time, CAST(epoch_ms(batch_time) AS VARCHAR) || ' ms' AS row_key, counts
FROM ({COUNT_HISTORY_SINK_SQL})
"""
SKIP_EMPTY_BATCHES_SQL = f"""
SELECT batch_time, CAST(sum(event_count) AS BIGINT) AS event_count FROM ({RECORD_TYPE_COUNTS_SQL}) GROUP BY batch_time
"""
CONSOLE_PREVIEW_SQL = f"""
SELECT batch_time, event_type, event_count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_time ORDER BY event_type) AS n FROM ({RECORD_TYPE_COUNTS_SQL}))
WHERE n <= 10
"""
STREAM_FAN_OUT_SQL = f"""
WITH a AS (
  SELECT "timestamp", event_type,
         CASE json_type(v, '$.category_code') WHEN 'VARCHAR' THEN json_extract_string(v, '$.category_code')
              WHEN 'NULL' THEN NULL ELSE CAST(json_extract(v, '$.category_code') AS VARCHAR) END AS code
  FROM ({EVENT_RECORDS_SQL}) WHERE event_type IS NOT NULL),
b AS (
  SELECT timezone('UTC', make_timestamp((epoch_us("timestamp") // 2000000 + 1) * 2000000)) AS batch_time, event_type, code FROM a)
SELECT batch_time, 'type' AS kind, event_type AS name, count(*) AS event_count FROM b GROUP BY ALL
UNION ALL
SELECT batch_time, 'category', split_part(code, '.', 1), count(*) FROM b
WHERE event_type = 'view' AND regexp_matches(code, '{BLANK_CLASS_SQL}') GROUP BY ALL
"""
LANDED_EVENTS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM event_messages
"""
EVENT_STREAM_SOURCE_SQL = LANDED_EVENTS_SQL
AGGREGATE_STREAM_SOURCE_SQL = LANDED_EVENTS_SQL.replace("event_messages", "agg_messages")
TRAFFIC_ALERTS_SQL = f"""
WITH span AS (SELECT min(epoch_us("timestamp")) AS low, max(epoch_us("timestamp")) AS high FROM event_messages),
hours AS (SELECT unnest(generate_series(low // 3600000000, high // 3600000000)) AS h, low, high FROM span),
counts AS (
  SELECT epoch_us("timestamp") // 3600000000 AS h, event_type, count(*) AS n FROM ({EVENT_RECORDS_SQL})
  WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY ALL),
grid AS (
  SELECT h, low, high, t.event_type, coalesce(n, 0) AS n
  FROM hours CROSS JOIN (VALUES ('view'), ('cart'), ('purchase')) t(event_type) LEFT JOIN counts USING (h, event_type)),
judged AS (
  SELECT a.h, a.event_type, a.n, sum(b.n) / 7 AS usual FROM grid a JOIN grid b ON a.event_type = b.event_type AND (a.h - b.h) % 24 = 0 AND a.h - b.h BETWEEN 24 AND 168
  WHERE a.h * 3600000000 >= a.low + 7 * 86400000000 AND (a.h + 1) * 3600000000 <= a.high GROUP BY ALL)
SELECT timezone('UTC', make_timestamp((h + 1) * 3600000000)) AS hour_end, event_type, n AS event_count, usual AS usual_count
FROM judged WHERE n > 2 * usual OR n < usual / 2
"""
LIVE_SERIES_SQL = POINTS_SQL
LIVE_SERIES_JOB_SQL = LATEST_POINTS_SQL
TUMBLING_WINDOW_COUNTS_SQL = rf"""
WITH a AS (
  SELECT event_type, json_extract_string(v, '$.event_time') AS event_time
  FROM ({EVENT_RECORDS_SQL}) WHERE event_type IS NOT NULL AND json_type(v, '$.event_time') = 'VARCHAR'),
t AS (
  SELECT event_type,
         CASE WHEN regexp_full_match(event_time, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}} UTC')
                   THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')
              WHEN regexp_full_match(event_time, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}Z')
                   THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
  FROM a)
SELECT timezone('UTC', make_timestamp((epoch_us(ts) // 2000000 + 1) * 2000000)) AS window_end, event_type, count(*) AS event_count
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""
