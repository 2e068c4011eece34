"""Every registered streaming query against a static computation of the same result."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from storepulse.functions.times import row_key
from storepulse.operators import activity, messages, series
from storepulse.plans import stream_queries as Q
from storepulse.sources.topics import distinct_records
from storepulse.streaming import landing, windows
from storepulse.streaming.event_counts import preview, static_fan_out
from tests.conftest import bag


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/event_messages.parquet")


@pytest.fixture(scope="module")
def aggregates(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/agg_messages.parquet")


@pytest.fixture(scope="module")
def type_counts(events):
    return messages.record_type_counts(events)


def test_history_shapes(spark, sf0001, type_counts):
    packed = activity.pack_counts(type_counts)
    assert bag(Q.count_history_sink(spark, sf0001).collect()) == bag(packed.collect())
    assert bag(Q.stream_resume_after_stop(spark, sf0001).collect()) == bag(packed.collect())
    assert bag(Q.stream_replay(spark, sf0001).collect()) == bag(type_counts.collect())
    totals = type_counts.groupBy("batch_time").agg(F.sum("event_count").cast("bigint").alias("event_count"))
    assert bag(Q.skip_empty_batches(spark, sf0001).collect()) == bag(totals.collect())
    rows = packed.select("batch_time", row_key(F.col("batch_time")).alias("row_key"), "counts")
    assert bag(Q.stream_event_counts_job(spark, sf0001).collect()) == bag(rows.collect())


def test_console_preview_and_fan_out(spark, sf0001, events, type_counts):
    assert bag(Q.console_preview(spark, sf0001).collect()) == bag(preview(type_counts).collect())
    fan = static_fan_out(events).select("batch_time", "kind", "name", "event_count")
    assert bag(Q.stream_fan_out(spark, sf0001).collect()) == bag(fan.collect())


def test_published_messages(spark, sf0001, type_counts):
    got = {(r.key, r.timestamp): json.loads(r.value) for r in Q.publish_aggregates(spark, sf0001).collect()}
    want = {("event_type_agg", r.batch_time): dict(r.counts) for r in activity.pack_counts(type_counts).collect()}
    assert got == want


def test_landed_sources(spark, sf0001, events, aggregates):
    cols = landing.LANDED_COLUMNS
    assert bag(Q.event_stream_source(spark, sf0001).collect()) == bag(distinct_records(events).select(*cols).collect())
    assert bag(Q.aggregate_stream_source(spark, sf0001).collect()) == bag(
        distinct_records(aggregates).select(*cols).collect()
    )


def test_live_series(spark, sf0001, aggregates):
    points = series.series_points(aggregates)
    assert bag(Q.live_series(spark, sf0001).collect()) == bag(points.collect())
    assert bag(Q.live_series_job(spark, sf0001).collect()) == bag(series.latest_points(points).collect())


def test_event_time_windows(spark, sf0001, events):
    static = windows.window_counts(windows.timed_records(events))
    assert bag(Q.tumbling_window_counts(spark, sf0001).collect()) == bag(static.collect())
    final = Q.watermarked_window_counts(spark, sf0001)
    assert final.count() > 0
    assert not bag(final.collect()) - bag(static.collect())


def _folder(spark, tmp_path, table: str, messages: list[tuple], by: tuple[str, ...] = ()) -> str:
    """A data folder whose table of (key, value, offset, time) messages, made up for the test, is a folder of two files, or of folders ``by`` columns."""
    records = spark.createDataFrame(messages, "key string, value string, offset long, timestamp timestamp").selectExpr(
        "cast(key AS binary) AS key", "cast(value AS binary) AS value", "'t' AS topic", "0 AS partition", "offset", "timestamp", "0 AS timestampType"
    )
    records.repartition(2, "offset").write.partitionBy(*by).parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def _at(day: int, hour: int, minute: int = 0) -> datetime.datetime:
    return datetime.datetime(2026, 9, day, hour, minute, tzinfo=datetime.timezone.utc)


def test_archive_reads_a_topic_stored_as_a_folder(spark, tmp_path):
    sent = [(None, json.dumps({"event_type": "view", "brand": brand}), i, _at(1, 10, i)) for i, brand in enumerate(["a", "b", "a"])]
    got = Q.event_archive_job(spark, _folder(spark, tmp_path, "event_messages", sent))
    assert {(r.brand, r.minute) for r in got.selectExpr("brand", "minute(first_arrival) AS minute").collect()} == {("a", 0), ("b", 1)}


COUNT_MESSAGES = [("event_type_agg", json.dumps({"view": i, "cart": 1}), i, _at(1, 10, i)) for i in range(1, 21)]


def test_series_reads_a_topic_stored_as_a_folder(spark, tmp_path):
    got = Q.live_series(spark, _folder(spark, tmp_path, "agg_messages", COUNT_MESSAGES)).collect()
    assert sorted((r.offset, r.view, r.purchase, r.cart) for r in got) == [(i, i, 0, 1) for i in range(1, 21)]


def test_newest_points_of_a_topic_stored_as_a_folder(spark, tmp_path):
    got = Q.live_series_job(spark, _folder(spark, tmp_path, "agg_messages", COUNT_MESSAGES)).collect()
    assert sorted((r.position, r.view) for r in got) == [(i, i + 5) for i in range(1, 16)]


def test_newest_points_of_a_topic_stored_in_a_folder_for_each_partition(spark, tmp_path):
    got = Q.live_series_job(spark, _folder(spark, tmp_path, "agg_messages", COUNT_MESSAGES, by=("topic", "partition"))).collect()
    assert sorted((r.position, r.view) for r in got) == [(i, i + 5) for i in range(1, 16)]


def test_no_newest_points_before_the_first_message(spark, tmp_path):
    (tmp_path / "agg_messages.parquet").mkdir()
    assert Q.live_series_job(spark, str(tmp_path)).collect() == []
    assert Q.live_series(spark, str(tmp_path)).collect() == []


def test_counts_are_published_from_a_topic_stored_as_a_folder(spark, tmp_path):
    sent = [(None, json.dumps({"event_type": kind}), i, _at(1, 10, i // 2)) for i, kind in enumerate(["view", "view", "cart", "view"])]
    got = Q.publish_aggregates(spark, _folder(spark, tmp_path, "event_messages", sent)).orderBy("timestamp").collect()
    assert [(r.key, json.loads(r.value)) for r in got] == [("event_type_agg", {"view": 2}), ("event_type_agg", {"cart": 1, "view": 1})]


def test_nothing_is_published_without_a_record_that_counts(spark, tmp_path):
    sent = [(None, "not JSON", 0, _at(1, 10)), (None, "{}", 1, _at(1, 11))]
    assert Q.publish_aggregates(spark, _folder(spark, tmp_path / "rejects", "event_messages", sent)).collect() == []
    (tmp_path / "event_messages.parquet").mkdir()
    assert Q.publish_aggregates(spark, str(tmp_path)).collect() == []


def test_alerts_on_a_topic_stored_as_a_folder(spark, tmp_path):
    times = [*(_at(day, 10) for day in range(1, 8)), *(_at(8, 10, minute) for minute in (1, 2, 3)), _at(8, 11)]
    sent = [(None, json.dumps({"event_type": "view"}), i, time) for i, time in enumerate(times)]
    got = Q.traffic_alerts_job(spark, _folder(spark, tmp_path, "event_messages", sent))
    got = got.selectExpr("date_format(hour_end, 'd HH:mm') AS hour_end", "event_type", "event_count", "usual_count")
    assert [tuple(r) for r in got.collect()] == [("8 11:00", "view", 3, 1.0)]


def test_no_alerts_and_no_archive_before_the_first_record(spark, tmp_path):
    (tmp_path / "event_messages.parquet").mkdir()
    assert Q.traffic_alerts_job(spark, str(tmp_path)).collect() == []
    assert Q.event_archive_job(spark, str(tmp_path)).collect() == []
