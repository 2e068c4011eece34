"""Batch jobs with side effects: the brand report, the replay producer, the
topic parser with its quarantine, and the brand panel.

Each job takes its input and output locations as arguments. Stored tables
are Parquet folders on shared storage; topics are Kafka or landed Parquet
records (see :mod:`storepulse.sources.topics`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.payloads import ACCEPTED
from storepulse.operators import brands, cells, messages
from storepulse.operators.messages import event_messages
from storepulse.operators.ranking import top_n_per_group
from storepulse.schemas import EVENT_COLUMNS, EVENT_TOPIC, RECORD_KEY, REPORT_EVENT_TYPES, TOP_BRANDS
from storepulse.session import fresh_dir
from storepulse.sinks.tables import read_report, replace_table
from storepulse.sinks.topics import write_messages
from storepulse.sources import csv_lines
from storepulse.sources.tables import read_table, table_path
from storepulse.sources.topics import Topic, distinct_records, landed_topic, read_topic


def read_export_typed(spark: SparkSession, export_path: str) -> DataFrame:
    """Typed events of an export: a Parquet table of lines, or raw CSV files."""
    if export_path.rstrip("/").endswith(".parquet"):
        return csv_lines.typed_events(spark.read.parquet(export_path))
    return csv_lines.read_csv_files_typed(spark, export_path)


def brand_report_job(spark: SparkSession, export_path: str, report_path: str, n: int = TOP_BRANDS) -> DataFrame:
    """Count views, carts and purchases per brand and replace the stored report.

    The export is scanned once: per (event_type, brand) counts are computed
    and kept, then the three top-``n`` previews and the report come from that
    small table. The stored report is cleared and rewritten, one row per brand.
    """
    events = read_export_typed(spark, export_path)
    events.printSchema()
    counts = (
        events.where(F.col("event_type").isin(*REPORT_EVENT_TYPES))
        .groupBy("event_type", "brand")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .persist()
    )
    ranked = top_n_per_group(
        counts, "event_type", [F.col("event_count").desc(), F.col("brand").asc_nulls_last()], n
    )
    for t in REPORT_EVENT_TYPES:
        ranked.where(F.col("event_type") == t).orderBy("rank").select(
            "brand", F.col("event_count").alias(f"{t}_count")
        ).show(n, truncate=False)
    report = counts.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        *[F.sum(F.when(F.col("event_type") == t, F.col("event_count"))).alias(f"{t}_count") for t in REPORT_EVENT_TYPES]
    )
    replace_table(report, report_path)
    counts.unpersist()
    return read_report(spark, report_path)


def run_brand_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand report job over the data folder's export, into a fresh report folder."""
    return brand_report_job(spark, table_path(data_dir, "csv_exports"), fresh_dir(spark, "brand_report"))


def table_reset(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Replace the stored brand report with a fresh count of the events."""
    path = report_path or fresh_dir(spark, "brand_report")
    replace_table(brands.brand_report(read_table(spark, data_dir, "shop_events")), path)
    return read_report(spark, path)


def event_replay_producer_job(spark: SparkSession, export_path: str, topic: Topic) -> None:
    """Publish one keyless JSON message per export data line, in file and line order."""
    msgs = csv_lines.producer_messages(spark.read.parquet(export_path))
    ordered = msgs.orderBy("file_name", "line_number").select("key", "value")
    write_messages(ordered, topic, EVENT_TOPIC)


def run_event_replay_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the data folder's export to a fresh landed topic and read the messages back."""
    topic = landed_topic(fresh_dir(spark, "event_topic"))
    event_replay_producer_job(spark, table_path(data_dir, "csv_exports"), topic)
    return read_topic(spark, topic).select("key", F.col("value").cast("string").alias("value"))


def publish_events_job(spark: SparkSession, events: DataFrame, topic: Topic) -> None:
    """Publish every event row as one keyless JSON message of text fields."""
    write_messages(event_messages(events), topic, EVENT_TOPIC)


def run_publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data folder's events to a fresh landed topic and read them back."""
    topic = landed_topic(fresh_dir(spark, "event_topic"))
    publish_events_job(spark, read_table(spark, data_dir, "shop_events"), topic)
    return read_topic(spark, topic).select("key", F.col("value").cast("string").alias("value"))


def parse_topic_job(spark: SparkSession, records: DataFrame, out_path: str, strict: bool = False):
    """Parse event-topic records once into typed events and a quarantine of rejects.

    Each distinct record is parsed once; accepted and rejected records are
    written as the two status partitions of one new table at ``out_path``
    (which must not exist yet), so a reject never stops the job. Returns (events, rejects) read from it. With
    ``strict`` the job raises on the first rejected record instead.
    """
    parsed = messages.parsed_records(records)
    ok = F.col("status") == ACCEPTED
    rows = parsed.select(
        *RECORD_KEY,
        "status",
        F.when(~ok, F.col("value_text")).alias("value"),
        *[F.when(ok, F.col(c)).alias(c) for c in EVENT_COLUMNS],
    )
    distinct_records(rows).write.partitionBy("status").parquet(out_path)
    table = spark.read.schema(rows.schema).parquet(out_path)
    rejects = table.where(F.col("status") != ACCEPTED).select(
        *RECORD_KEY, F.col("status").alias("reason"), "value"
    )
    if strict:
        first = rejects.limit(1).collect()
        if first:
            r = first[0]
            raise ValueError(f"rejected record {r.topic}/{r.partition}/{r.offset}: {r.reason}")
    events = messages.typed_payload(table.where(F.col("status") == ACCEPTED).select(*RECORD_KEY, *EVENT_COLUMNS))
    return events, rejects


def run_parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the data folder's event topic; rejects go to a fresh quarantine."""
    events, _ = parse_topic_job(spark, read_table(spark, data_dir, "event_messages"), fresh_dir(spark, "parsed_topic"))
    return events


def quarantine_job(spark: SparkSession, records: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Write the event-topic records that can't be counted to a new table at ``path``, with the reason.

    With ``strict`` the first such record raises instead.
    """
    if strict:
        messages.check_no_rejects(records)
    messages.rejected_records(records).write.parquet(path)
    return spark.read.parquet(path)


def run_event_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records of the data folder's event topic that can't be counted."""
    return quarantine_job(spark, read_table(spark, data_dir, "event_messages"), fresh_dir(spark, "quarantine"))


def brand_watchlist_job(
    spark: SparkSession, cells_df: DataFrame, watchlist: DataFrame | None = None, strict: bool = False
):
    """The dashboard's brand panel and its bar-chart series from the stored report.

    Only the report family of the brand-metrics table is read. Without a
    watchlist the dashboard's default ten brands are shown. Returns
    (panel, series); with ``strict`` a missing watched brand or metric raises.
    """
    if watchlist is None:
        watchlist = brands.default_watchlist(spark)
    report = cells.cells_to_report(cells_df)
    panel = brands.watched_report(watchlist, report, strict=strict)
    return panel, brands.brand_metric_series(panel)


def run_brand_watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand panel for the data folder's watchlist and stored cells."""
    panel, _ = brand_watchlist_job(
        spark, read_table(spark, data_dir, "store_cells"), read_table(spark, data_dir, "watchlist")
    )
    return panel
