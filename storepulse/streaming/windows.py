"""Event-time window counts on the event stream.

Two flavours over the payload's event_time:

* tumbling counts take a record into its own window however late it arrives,
  so a replay or backfill gives the same result; each micro-batch appends what
  its own new records add to the windows' counts;
* watermarked counts finalise a window once the watermark passes its end,
  emit it once, and drop records that arrive after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.payloads import ACCEPTED
from storepulse.functions.times import interval_end, parse_event_time
from storepulse.operators.messages import parsed_records
from storepulse.schemas import BATCH_SECONDS, RECORD_KEY
from storepulse.session import state_partitions
from storepulse.sources.topics import Topic, distinct_records, may_hold_copies, read_topic_stream
from storepulse.streaming import state
from storepulse.streaming.positions import first_seen

WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_end", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_count", T.LongType()),
    ]
)


def timed_records(records: DataFrame, copies: bool = True) -> DataFrame:
    """Accepted records with event_ts, the payload's event_time as a timestamp, one per record position."""
    parsed = parsed_records(records).where(F.col("status") == ACCEPTED)
    timed = parsed.select(*RECORD_KEY, "event_type", parse_event_time(F.col("event_time")).alias("event_ts"))
    return distinct_records(timed.where(F.col("event_ts").isNotNull()), copies)


def window_counts(timed: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """(window_end, event_type, event_count) per event-time window of ``seconds``."""
    counts = timed.groupBy(F.window("event_ts", f"{int(seconds)} seconds"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return counts.select(F.col("window.end").alias("window_end"), "event_type", "event_count")


def start_tumbling_counts(
    spark: SparkSession,
    source: Topic,
    counts_path: str,
    checkpoint: str,
    seconds: int = BATCH_SECONDS,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a query keeping per-window counts as a history at ``counts_path``."""

    copies = may_hold_copies(source)

    def sink(records: DataFrame, epoch: int) -> None:
        timed = timed_records(records, copies).persist()
        try:
            fresh = first_seen(timed, f"{counts_path}/positions", epoch) if copies else timed
            end = interval_end(F.col("event_ts"), seconds).alias("batch_time")
            items = fresh.select(F.lit("window").alias("kind"), end, F.col("event_type").alias("name"))
            state.append_counts(state.count_items(items), counts_path, epoch)
        finally:
            timed.unpersist()

    return (
        read_topic_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{int(seconds)} seconds"}))
        .foreachBatch(sink)
        .start()
    )


def read_tumbling_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    latest = state.latest_counts(spark, counts_path, "window")
    return latest.select(F.col("batch_time").alias("window_end"), F.col("name").alias("event_type"), "event_count")


def start_watermarked_counts(
    spark: SparkSession,
    source: Topic,
    counts_path: str,
    checkpoint: str,
    seconds: int = BATCH_SECONDS,
    lateness: str = "1 minute",
    trigger: dict | None = None,
    partitions: int | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start a query appending each window's final counts once the watermark passes it.

    Records whose event time is more than ``lateness`` behind the newest one
    seen are dropped; the window state is released as windows close. Copies
    of a record share its event time, so they are matched within the same
    watermark. Because copy matching runs before the count, Spark judges
    lateness against the watermark of the previous micro-batch: a record is
    dropped once the watermark has passed it for a whole micro-batch.
    """
    parsed = parsed_records(read_topic_stream(spark, source, max_files_per_trigger))
    timed = (
        parsed.where(F.col("status") == ACCEPTED)
        .select(*RECORD_KEY, "event_type", parse_event_time(F.col("event_time")).alias("event_ts"))
        .where(F.col("event_ts").isNotNull())
        .withWatermark("event_ts", lateness)
    )
    if may_hold_copies(source):
        timed = timed.dropDuplicatesWithinWatermark(list(RECORD_KEY))
    with state_partitions(spark, partitions):
        return (
            window_counts(timed, seconds)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", counts_path)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": f"{int(seconds)} seconds"}))
            .start()
        )


def read_window_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(counts_path)
