"""The event topic as a typed event table, and alerts on its hourly traffic.

Both streams append what each micro-batch adds, and readers fold the rows.
Repeated and late records, retries and restarts therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.payloads import ACCEPTED
from storepulse.functions.times import interval_end, parse_event_time
from storepulse.operators.messages import parsed_records, typed_payload
from storepulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA, RECORD_KEY, REPORT_EVENT_TYPES
from storepulse.sources.tables import read_or_empty
from storepulse.sources.topics import Topic, read_topic_stream
from storepulse.streaming import state
from storepulse.streaming.positions import first_seen

HOUR, USUAL_DAYS = 3600, 7
TIMES = "low timestamp, high timestamp"
ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        *[EVENT_SCHEMA[c] for c in EVENT_COLUMNS if c != "event_time"],
        T.StructField("first_arrival", T.TimestampType()),
    ]
)


def start_archive(spark: SparkSession, source: Topic, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start a query appending the topic's events to ``root``/events and records that can't be read to ``root``/rejects."""

    def sink(records: DataFrame, epoch: int) -> None:
        parsed = parsed_records(records).persist()
        try:
            accepted = F.col("status") == ACCEPTED
            filled = parsed.where(accepted).select("timestamp", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in EVENT_COLUMNS])
            events = typed_payload(filled).withColumn("event_time", parse_event_time(F.col("event_time")))
            _folded(events.withColumnRenamed("timestamp", "first_arrival")).write.mode("append").parquet(f"{root}/events")
            rejected = parsed.where(~accepted).select(*RECORD_KEY, F.col("status").alias("reason"), F.col("value_text").alias("value"))
            rejected.write.mode("append").parquet(f"{root}/rejects")
        finally:
            parsed.unpersist()

    stream = read_topic_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return stream.trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(sink).start()


def _folded(events: DataFrame) -> DataFrame:
    """One row for each event, however often it was sent, with its earliest arrival."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.min("first_arrival").alias("first_arrival"))


def archived_events(spark: SparkSession, root: str) -> DataFrame:
    """The archive's events, each once, with ``first_arrival``; none before the first record has come."""
    return _folded(read_or_empty(spark, f"{root}/events", ARCHIVE_SCHEMA))


def start_hourly_traffic(spark: SparkSession, source: Topic, root: str, trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start a query counting views, carts and purchases by hour of arrival, and noting the times between which records arrived."""

    def sink(records: DataFrame, epoch: int) -> None:
        parsed = parsed_records(records).select(*RECORD_KEY, "timestamp", "status", "event_type").distinct().persist()
        try:
            parsed.agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high")).write.mode("append").parquet(f"{root}/times")
            counted = first_seen(parsed, f"{root}/positions", epoch).where((F.col("status") == ACCEPTED) & F.col("event_type").isin(*REPORT_EVENT_TYPES))
            items = counted.select(F.lit("hour").alias("kind"), interval_end(F.col("timestamp"), HOUR).alias("batch_time"), F.col("event_type").alias("name"))
            state.append_counts(state.count_items(items), f"{root}/counts", epoch)
        finally:
            parsed.unpersist()

    stream = read_topic_stream(spark, source, max_files_per_trigger).writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return stream.trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(sink).start()


def traffic_alerts(spark: SparkSession, root: str) -> DataFrame:
    """(hour_end, event_type, event_count, usual_count) of hours with over twice or under half the usual traffic.

    Usual is the mean of the same hour on the seven days before, silent ones
    included. Hours are judged if the stream covers them and those days whole,
    so there are none before the first record has come.
    """
    low, high = read_or_empty(spark, f"{root}/times", TIMES).agg(F.unix_micros(F.min("low")), F.unix_micros(F.max("high"))).first()
    first, last = -(-(low or 0) // (HOUR * 10**6)) + 1, (high or 0) // (HOUR * 10**6)  # numbers of the first and last whole hour, by their ends
    hours = spark.range(first, last + 1).select(F.timestamp_seconds(F.col("id") * HOUR).alias("hour_end"), F.col("id").alias("hour"))
    grid = hours.withColumn("event_type", F.explode(F.array(*map(F.lit, REPORT_EVENT_TYPES))))
    counts = state.latest_counts(spark, f"{root}/counts", "hour").withColumnsRenamed({"batch_time": "hour_end", "name": "event_type"})
    grid = grid.join(counts, ["hour_end", "event_type"], "left").withColumn("event_count", F.coalesce("event_count", F.lit(0)))
    days = Window.partitionBy("event_type", F.col("hour") % 24).orderBy("hour").rowsBetween(-USUAL_DAYS, -1)
    judged = grid.withColumns({"usual_count": F.avg("event_count").over(days), "known": F.count("*").over(days)}).where(F.col("known") == USUAL_DAYS)
    unusual = (F.col("event_count") > 2 * F.col("usual_count")) | (2 * F.col("event_count") < F.col("usual_count"))
    return judged.where(unusual).select("hour_end", "event_type", "event_count", "usual_count")
