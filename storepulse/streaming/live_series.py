"""The dashboard feed: analytics topic -> series table -> newest points.

Each count message (key event_type_agg, a non-empty JSON object) becomes one
point dated by the message's own timestamp, with its view, purchase and
cart counts (0 when absent). Points are appended to a series table, however
late their messages come; readers drop the points of copied messages. Each
micro-batch also merges its points into the newest ones and stores those by
themselves, so the dashboard is served without looking at the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators.series import POINT_KEYS, latest_points, series_points
from storepulse.schemas import AGGREGATE_KEY, SERIES_LENGTH
from storepulse.sinks.files import exists, numbers_in
from storepulse.sources.tables import read_or_empty
from storepulse.sources.topics import Topic, read_topic_stream

FOLDER_SIZE = 1000
POINT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("view", T.LongType()),
        T.StructField("purchase", T.LongType()),
        T.StructField("cart", T.LongType()),
    ]
)


def start_live_series(
    spark: SparkSession,
    source: Topic,
    series_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    key: str = AGGREGATE_KEY,
):
    """Start a query appending one point per count message to ``series_path``."""

    def sink(points: DataFrame, epoch: int) -> None:
        points = points.persist()
        try:
            points.write.mode("append").parquet(series_path)
            earlier = _points(spark, _newest_path(series_path, epoch - 1)) if epoch else points.limit(0)
            newest = earlier.unionByName(points).distinct().orderBy(*[F.desc(c) for c in (*POINT_KEYS, "partition", "offset")])
            newest.limit(SERIES_LENGTH).write.mode("append").parquet(_newest_path(series_path, epoch))
        finally:
            points.unpersist()

    return (
        series_points(read_topic_stream(spark, source), key, copies=False)
        .writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .foreachBatch(sink)
        .start()
    )


def _newest_path(series_path: str, epoch: int) -> str:
    """Where the newest points after a micro-batch lie; folders hold a limited number, so that the last is found quickly."""
    return f"{series_path}/_newest/{epoch // FOLDER_SIZE}/{epoch}"


def _points(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINT_SCHEMA).parquet(path).distinct()


def read_series(spark: SparkSession, series_path: str) -> DataFrame:
    """Every point of the series table, one for each message position; none before the first message has come."""
    return read_or_empty(spark, series_path, POINT_SCHEMA).distinct()


def newest_points(spark: SparkSession, series_path: str, n: int = SERIES_LENGTH) -> DataFrame:
    """The ``n`` newest points, oldest first; up to ``SERIES_LENGTH`` are at hand, more are taken from the series."""
    folders = numbers_in(spark, f"{series_path}/_newest")
    epochs = [e for f in folders[-2:] for e in numbers_in(spark, f"{series_path}/_newest/{f}")]
    finished = next((e for e in reversed(epochs) if exists(spark, f"{_newest_path(series_path, e)}/_SUCCESS")), None)
    at_hand = n <= SERIES_LENGTH and finished is not None
    return latest_points(_points(spark, _newest_path(series_path, finished)) if at_hand else read_series(spark, series_path), n)
