"""Streaming jobs against static computations of the same result.

The event topic sample is staged as several files fed one per micro-batch,
so batches and copies of records straddle micro-batch boundaries.
"""

from __future__ import annotations

import json
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from storepulse.operators import activity, messages
from storepulse.plans import stream_queries
from storepulse.schemas import MESSAGE_SCHEMA
from storepulse.sources.topics import distinct_records, landed_topic, read_topic, read_topic_stream
from storepulse.streaming import landing, live_series, positions, state, supervisor, windows
from storepulse.streaming.event_counts import EventCountsJob, published_batches, static_fan_out
from tests.conftest import bag


def stage(table_path: str, parts: int) -> str:
    """Copy a topic table into ``parts`` files with rising modification times."""
    folder = tempfile.mkdtemp(prefix="storepulse-topic-")
    table = pq.read_table(table_path)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


@pytest.fixture(scope="module")
def topic_dir(sf0001):
    return stage(f"{sf0001}/event_messages.parquet", 3)


@pytest.fixture(scope="module")
def static_records(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/event_messages.parquet")


def new_job(spark, topic_dir, **kw):
    root = tempfile.mkdtemp(prefix="storepulse-job-")
    return EventCountsJob(
        spark, landed_topic(topic_dir), root, analytics=landed_topic(f"{root}/analytics"),
        console=False, max_files_per_trigger=1, **kw,
    )


def test_counts_do_not_depend_on_micro_batches(spark, topic_dir, static_records):
    job = new_job(spark, topic_dir)
    job.run_available()
    want = messages.record_type_counts(static_records)
    assert bag(job.history().collect()) == bag(want.collect())
    fan = static_fan_out(static_records)
    assert bag(job.counts("category").collect()) == bag(
        fan.where("kind = 'category'").select("batch_time", "name", "event_count").collect()
    )
    sent = {r.timestamp: json.loads(r.value) for r in published_batches(spark, job.analytics).collect()}
    packed = {r.batch_time: dict(r.counts) for r in activity.pack_counts(want).collect()}
    assert sent == packed
    rejects = messages.rejected_records(static_records)
    assert bag(job.rejects().collect()) == bag(rejects.collect())


def test_resume_after_failure_between_sinks(spark, topic_dir, static_records):
    def fail_once(sink, epoch):
        if sink == "publish" and epoch == 1 and not failed:
            failed.append(epoch)
            raise RuntimeError("stopped between the topic and the history write")

    failed: list[int] = []
    job = new_job(spark, topic_dir, on_sink=fail_once)
    with pytest.raises(Exception):
        job.run_available()
    assert failed == [1]
    again = EventCountsJob(
        spark, job.source, job.root, analytics=job.analytics, console=False, max_files_per_trigger=1
    )
    again.run_available()
    want = messages.record_type_counts(static_records)
    assert bag(again.history().collect()) == bag(want.collect())
    total = again.history().agg(F.sum("event_count")).first()[0]
    assert total == messages.accepted_records(static_records, ["event_type"]).count()


def test_replay_after_reset_equals_a_first_run(spark, topic_dir, static_records):
    job = new_job(spark, topic_dir)
    job.run_available()
    first = bag(job.history().collect())
    job.reset()
    assert job.history().count() == 0
    job.run_available()
    assert bag(job.history().collect()) == first


def test_live_series_keeps_the_newest_fifteen(spark):
    folder = tempfile.mkdtemp(prefix="storepulse-analytics-")
    # Twenty count messages made up for the test, one view count each.
    rows = [
        (b"event_type_agg", json.dumps({"view": i}).encode(), "shop-analytics", 0, i, None, 0) for i in range(1, 21)
    ]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 1_700_000_000))
    df.write.parquet(f"{folder}/topic")
    out = tempfile.mkdtemp(prefix="storepulse-series-")
    live_series.start_live_series(
        spark, landed_topic(f"{folder}/topic"), f"{out}/series", f"{out}/ck", {"availableNow": True}
    ).awaitTermination()
    got = [r.view for r in live_series.newest_points(spark, f"{out}/series").orderBy("position").collect()]
    assert got == list(range(6, 21))


def test_tumbling_windows_match_static_event_time_counts(spark, topic_dir, static_records):
    out = tempfile.mkdtemp(prefix="storepulse-windows-")
    windows.start_tumbling_counts(
        spark, landed_topic(topic_dir), f"{out}/counts", f"{out}/ck", 2, {"availableNow": True}
    ).awaitTermination()
    got = windows.read_tumbling_counts(spark, f"{out}/counts")
    want = windows.window_counts(windows.timed_records(static_records))
    assert bag(got.collect()) == bag(want.collect())


def test_landing_keeps_every_distinct_record(spark, topic_dir, static_records):
    out = tempfile.mkdtemp(prefix="storepulse-landed-")
    landing.land_topic(
        spark, landed_topic(topic_dir), f"{out}/t", f"{out}/ck", {"availableNow": True}, max_files_per_trigger=1
    ).awaitTermination()
    got = landing.read_landed(spark, f"{out}/t")
    want = distinct_records(static_records).select(*landing.LANDED_COLUMNS)
    assert bag(got.collect()) == bag(want.collect())


def test_registered_stream_query_equals_batch_count(spark, sf0001, static_records):
    got = stream_queries.micro_batch_counts(spark, sf0001)
    assert bag(got.collect()) == bag(messages.record_type_counts(static_records).collect())


def test_resume_picks_up_records_that_arrived_after_a_stop(spark, sf0001, static_records):
    folder = tempfile.mkdtemp(prefix="storepulse-topic-")
    staged = stage(f"{sf0001}/event_messages.parquet", 3)
    parts = sorted(os.listdir(staged))
    for name in parts[:2]:
        os.link(os.path.join(staged, name), os.path.join(folder, name))
    first = new_job(spark, folder)
    first.run_available()
    partial = first.history().agg(F.sum("event_count")).first()[0]
    os.link(os.path.join(staged, parts[2]), os.path.join(folder, parts[2]))
    resumed = EventCountsJob(
        spark, first.source, first.root, analytics=first.analytics, console=False, max_files_per_trigger=1
    )
    resumed.run_available()
    want = messages.record_type_counts(static_records)
    assert bag(resumed.history().collect()) == bag(want.collect())
    assert resumed.history().agg(F.sum("event_count")).first()[0] > partial


def test_live_series_over_the_jobs_own_analytics_topic(spark, topic_dir):
    job = new_job(spark, topic_dir)
    job.run_available()
    sent = job.spark.read.parquet(job.analytics.path)
    distinct_offsets = sent.select("partition", "offset").distinct().count()
    assert distinct_offsets == sent.count()
    out = tempfile.mkdtemp(prefix="storepulse-series-")
    live_series.start_live_series(
        spark, job.analytics, f"{out}/series", f"{out}/ck", {"availableNow": True}
    ).awaitTermination()
    assert live_series.read_series(spark, f"{out}/series").count() == distinct_offsets


def test_watermark_finalises_windows_and_drops_late_records(spark):
    folder = tempfile.mkdtemp(prefix="storepulse-late-")

    def batch(name, seconds, mtime):
        # Made-up view events at the given second offsets, one record each.
        rows = [
            (None, json.dumps({"event_type": "view", "event_time": f"2026-09-01 00:{s // 60:02d}:{s % 60:02d} UTC"}).encode(),
             "shop-events", 0, 1000 * mtime + i, None, 0)
            for i, s in enumerate(seconds)
        ]
        df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())
        path = os.path.join(folder, name)
        df.toPandas().to_parquet(path)
        os.utime(path, (mtime, mtime))

    batch("a.parquet", [0, 1, 2, 3, 100], 1_000_000)
    batch("b.parquet", [150], 1_000_001)
    batch("c.parquet", [5, 200], 1_000_002)
    out = tempfile.mkdtemp(prefix="storepulse-wm-")
    windows.start_watermarked_counts(
        spark, landed_topic(folder), f"{out}/counts", f"{out}/ck", 2, "10 seconds",
        {"availableNow": True}, max_files_per_trigger=1,
    ).awaitTermination()
    got = {(r.window_end.second + 60 * r.window_end.minute, r.event_count) for r in windows.read_window_counts(spark, f"{out}/counts").collect()}
    # Windows ending by 190 s are final and emitted once; [200, 202) is still
    # open. The record at 5 s arrived after the watermark had passed 90 s, so
    # it is dropped and [4, 6) never appears.
    assert got == {(2, 2), (4, 2), (102, 1), (152, 1)}


def newest_first(topic_dir: str) -> str:
    """The same topic files, to be read in the opposite order."""
    folder = tempfile.mkdtemp(prefix="storepulse-topic-")
    for i, name in enumerate(sorted(os.listdir(topic_dir), reverse=True)):
        path = os.path.join(folder, name)
        pq.write_table(pq.read_table(os.path.join(topic_dir, name)), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def test_late_records_are_never_lost(spark, topic_dir, static_records):
    folder, out = newest_first(topic_dir), tempfile.mkdtemp(prefix="storepulse-late-")
    topic, now = landed_topic(folder), {"availableNow": True}
    job = new_job(spark, folder)
    job.run_available()
    assert bag(job.history().collect()) == bag(messages.record_type_counts(static_records).collect())
    landing.land_topic(spark, topic, f"{out}/t", f"{out}/t-ck", now, max_files_per_trigger=1).awaitTermination()
    want = distinct_records(static_records).select(*landing.LANDED_COLUMNS)
    assert bag(landing.read_landed(spark, f"{out}/t").collect()) == bag(want.collect())
    windows.start_tumbling_counts(spark, topic, f"{out}/w", f"{out}/w-ck", 2, now, max_files_per_trigger=1).awaitTermination()
    want = windows.window_counts(windows.timed_records(static_records))
    assert bag(windows.read_tumbling_counts(spark, f"{out}/w").collect()) == bag(want.collect())


def test_a_damaged_topic_file_is_an_error(spark, topic_dir):
    folder = newest_first(topic_dir)
    with open(os.path.join(folder, "part-001.parquet"), "r+b") as file:
        file.truncate(100)  # damaged on purpose
    with pytest.raises(Exception, match="part-001|Parquet|parquet"):
        read_topic(spark, landed_topic(folder)).collect()


def test_a_batch_split_over_micro_batches_is_sent_and_stored_once(spark, capsys):
    folder = tempfile.mkdtemp(prefix="storepulse-split-")
    # Made-up view events, given as (offset, arrival second); the batch of second 2 comes in two files.
    for i, records in enumerate([[(0, 0), (1, 2)], [(2, 3), (3, 4)]]):
        rows = [(None, b'{"event_type":"view"}', "shop-events", 0, at, None, 0) for at, _ in records]
        df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
        seconds = F.create_map(*[F.lit(x) for pair in records for x in pair])
        path = os.path.join(folder, f"{i}.parquet")
        pq.write_table(df.withColumn("timestamp", F.timestamp_seconds(seconds[F.col("offset").cast("int")])).toArrow(), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    job = new_job(spark, folder)
    job.console = True
    job.run_available()
    sent = spark.read.parquet(job.analytics.path)
    assert sorted((r.timestamp.second, json.loads(r.value)["view"]) for r in sent.collect()) == [(2, 1), (4, 2), (6, 1)]
    printed = [line for line in capsys.readouterr().out.splitlines() if "\tview\t" in line]
    assert {line.split("\t")[0][-2:] for line in printed} == {"02", "04", "06"}
    assert job.history_rows().count() == 3


def test_retry_after_the_history_write_changes_nothing(spark, topic_dir, static_records):
    failed: list[int] = []

    def fail_once(sink, epoch):
        if sink == "history" and epoch == 1 and not failed:
            failed.append(epoch)
            raise RuntimeError("stopped after the history write, before the batch was committed")

    job = new_job(spark, topic_dir, on_sink=fail_once)
    with pytest.raises(Exception):
        job.run_available()
    again = EventCountsJob(spark, job.source, job.root, analytics=job.analytics, console=False, max_files_per_trigger=1)
    again.run_available()
    assert bag(again.history().collect()) == bag(messages.record_type_counts(static_records).collect())


def made_up_records(folder: str, number: int, records: list[tuple[int, int]]) -> None:
    """Land view events made up for the test, given as (offset, arrival second), as one topic file."""
    rows = [(None, b'{"event_type":"view","category_code":"audio.speaker"}', "shop-events", 0, at, second) for at, second in records]
    keys = pa.array([r[0] for r in rows], pa.binary())
    times = pa.array([r[5] * 1_000_000 for r in rows], pa.timestamp("us", tz="UTC"))
    columns = [keys, [r[1] for r in rows], [r[2] for r in rows], pa.array([0] * len(rows), pa.int32()), [r[4] for r in rows], times, pa.array([0] * len(rows), pa.int32())]
    path = os.path.join(folder, f"{number:03d}.parquet")
    pq.write_table(pa.table(columns, MESSAGE_SCHEMA.fieldNames()), path)
    os.utime(path, (1_000_000 + number, 1_000_000 + number))


def test_a_resumed_job_sends_only_what_changed(spark):
    folder = tempfile.mkdtemp(prefix="storepulse-ledger-")
    made_up_records(folder, 0, [(0, 10), (1, 12)])
    made_up_records(folder, 1, [(2, 13), (3, 1000)])
    job = new_job(spark, folder)
    messages_of = lambda: sorted((r.timestamp.timestamp(), json.loads(r.value)["view"]) for r in spark.read.parquet(job.analytics.path).collect())
    job.run_available()
    sent = [(12, 1), (14, 2), (1002, 1)]
    assert messages_of() == sent
    again = EventCountsJob(spark, job.source, job.root, analytics=job.analytics, console=False)
    again.run_available()
    assert messages_of() == sent
    made_up_records(folder, 2, [(1, 12), (3, 1000)])  # copies only
    again.run_available()
    assert messages_of() == sent
    made_up_records(folder, 3, [(4, 11), (5, 1004)])  # one very late record, one new batch
    again.run_available()
    assert messages_of() == sorted([*sent, (12, 2), (1006, 1)])
    assert {r.batch_time.timestamp(): r.event_count for r in again.history().collect()} == {12: 2, 14: 2, 1002: 1, 1006: 1}


def test_a_running_jobs_history_can_be_compacted(spark):
    folder = tempfile.mkdtemp(prefix="storepulse-compact-")
    job = new_job(spark, folder)
    want = {}
    for number in range(4):
        made_up_records(folder, number, [(10 * number, 1), (10 * number + 1, 100 * number + 1)])
        job.run_available()
        want = {2: number + 1, **{100 * n + 2: 1 for n in range(1, number + 1)}}
        want[2] += 1  # the first file's second record arrives in the first batch too
        if number in (1, 2):
            assert state.compact_counts(spark, job.counts_path) == number - 1
        assert {r.batch_time.timestamp(): r.event_count for r in job.history().collect()} == want
    made_up_records(folder, 4, [(99, 1)])  # later than the counts at hand reach, so the snapshot is read
    job.run_available()
    assert {r.batch_time.timestamp(): r.event_count for r in job.history().collect()} == want | {2: want[2] + 1}


def test_positions_of_a_long_stream_stay_a_few_ranges(spark):
    folder = tempfile.mkdtemp(prefix="storepulse-ranges-")
    path, seen = f"{folder}/positions", set()
    chance = random.Random(6)
    for epoch in range(5):
        offsets = {chance.randrange(70_000 * epoch, 70_000 * (epoch + 1)) for _ in range(300)} | set(range(70_000 * epoch, 70_000 * epoch + 3000))
        offsets |= set(chance.sample(sorted(seen), min(len(seen), 200)))  # copies of earlier records
        records = spark.createDataFrame([("t", i % 2, i // 2) for i in offsets], "topic string, partition int, offset bigint")
        fresh = {2 * r.offset + r.partition for r in positions.first_seen(records, path, epoch).collect()}
        assert fresh == offsets - seen
        seen |= offsets
    ranges = spark.read.schema(positions.RANGES).parquet(f"{path}/epoch=4").collect()
    held = {2 * i + r.partition for r in ranges for i in range(r.first, r.last + 1)}
    assert held == seen and len(ranges) < 2000


def test_the_job_runs_on_its_two_second_trigger_and_prints(spark, capsys):
    folder = tempfile.mkdtemp(prefix="storepulse-trigger-")
    made_up_records(folder, 0, [(0, 1), (1, 3)])
    job = new_job(spark, folder)
    job.console = True
    query = job.start()
    try:
        query.processAllAvailable()
        made_up_records(folder, 1, [(2, 5)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.batch_time.timestamp(): r.event_count for r in job.history().collect()} == {2: 1, 4: 1, 6: 1}
    printed = capsys.readouterr().out
    assert printed.count(" |-- category_code: string") == 1
    assert [line.split("\t")[1:] for line in printed.splitlines() if "\t" in line][:4] == [["category", "audio", "1"]] * 2 + [["type", "view", "1"]] * 2


def test_a_damaged_file_is_listed_and_everything_else_lands(spark, topic_dir):
    folder, out = newest_first(topic_dir), tempfile.mkdtemp(prefix="storepulse-damaged-")
    whole = [os.path.join(folder, name) for name in ("part-000.parquet", "part-002.parquet")]
    with open(os.path.join(folder, "part-001.parquet"), "r+b") as file:
        file.truncate(100)  # damaged on purpose
    landing.keep_landing(spark, landed_topic(folder), out, {"availableNow": True})
    want = distinct_records(spark.read.schema(MESSAGE_SCHEMA).parquet(*whole)).select(*landing.LANDED_COLUMNS)
    assert bag(landing.read_landed(spark, f"{out}/table").collect()) == bag(want.collect())
    assert [r.path.rsplit("/", 1)[1] for r in supervisor.skipped_files(spark, f"{out}/skipped").collect()] == ["part-001.parquet"]


def test_a_stream_is_started_again_after_other_errors(spark, topic_dir):
    out, starts = tempfile.mkdtemp(prefix="storepulse-restart-"), []

    def start(skipped):
        starts.append(skipped)

        def sink(records, epoch):
            if len(starts) < 3:
                raise ConnectionError("storage is away, made up for the test")
            records.write.mode("append").parquet(f"{out}/t")

        stream = read_topic_stream(spark, landed_topic(topic_dir)).writeStream.option("checkpointLocation", f"{out}/ck")
        return stream.trigger(availableNow=True).foreachBatch(sink).start()

    settings = {"skipped_path": f"{out}/skipped", "pause": 0.01}
    with pytest.raises(Exception, match="storage is away"):
        supervisor.keep_running(spark, landed_topic(topic_dir), start, attempts=2, **settings)
    supervisor.keep_running(spark, landed_topic(topic_dir), start, attempts=2, **settings)
    assert len(starts) == 3 and spark.read.parquet(f"{out}/t").count() == read_topic(spark, landed_topic(topic_dir)).count()


def test_newest_points_come_from_their_own_small_table(spark):
    folder, out = tempfile.mkdtemp(prefix="storepulse-analytics-"), tempfile.mkdtemp(prefix="storepulse-series-")
    count = lambda i: json.dumps({"view": i, "cart": "7"}).encode()  # made up for the test; the quoted number is no count
    for number, ids in enumerate([range(40, 60), range(20, 45), [70, 41, 70]]):
        rows = [(b"event_type_agg", count(i), "shop-analytics", 0, i, None, 0) for i in ids]
        df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("offset")))
        df.coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        now = {"availableNow": True}
        live_series.start_live_series(spark, landed_topic(f"{folder}/topic"), f"{out}/s", f"{out}/ck", now).awaitTermination()
    newest = live_series.newest_points(spark, f"{out}/s")
    assert [(r.view, r.cart) for r in newest.orderBy("position").collect()] == [(i, 0) for i in [*range(46, 60), 70]]
    assert all("_newest/0/2" in path for path in newest.inputFiles())
    assert live_series.newest_points(spark, f"{out}/s", 30).count() == 30
