"""Landing a topic: subscribe from the earliest record and keep every record as is.

Nothing is parsed or filtered, so NULL, empty and malformed values are kept,
and so is every record however late it comes. The stream appends without
state; readers drop identical copies of a record. The file sink commits each
micro-batch exactly once, so the landed table does not depend on micro-batch
boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.schemas import MESSAGE_SCHEMA
from storepulse.sources.topics import Topic, read_topic_stream
from storepulse.streaming.supervisor import keep_running

LANDED_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def land_topic(
    spark: SparkSession,
    source: Topic,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    skipped: list[str] | None = None,
):
    """Start a query appending the topic's records to ``table_path``; files in ``skipped`` are left out."""
    return (
        read_topic_stream(spark, source, max_files_per_trigger, skipped)
        .select(*LANDED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def keep_landing(spark: SparkSession, source: Topic, root: str, trigger: dict | None = None, **settings) -> None:
    """Land a topic under ``root`` until the stream ends, going on after read errors.

    The records lie in ``table``, the list of damaged files in ``skipped``;
    ``settings`` are those of :func:`keep_running`.
    """

    def start(skipped: list[str]):
        return land_topic(spark, source, f"{root}/table", f"{root}/checkpoint", trigger, skipped=skipped)

    keep_running(spark, source, start, f"{root}/skipped", **settings)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed records, one for each position."""
    schema = MESSAGE_SCHEMA.fieldNames()
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path).select(*[c for c in schema if c in LANDED_COLUMNS]).distinct()
