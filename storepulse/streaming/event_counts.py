"""The streaming count job: event topic -> per-batch counts -> console, topic, history.

Every record is parsed once. An accepted record counts for its event type and,
if it is a view with a non-blank category, for its top-level category. A
record's batch is the 2-second window of its arrival timestamp, so a batch's
counts do not depend on how the stream is cut into micro-batches, on where it
is restarted, or on how late a record comes. Counts start from zero in every
batch and are never running totals.

Each micro-batch counts only the records that it reads for the first time, so
its cost doesn't grow with the stream. It adds these counts to those of the
same batches before and hands the sums, in order, to the console, to the
analytics topic (one JSON message per batch, keyed event_type_agg, stamped
with the batch time) and, as increments, to the count history. Rejected
records go to a quarantine table. A batch is published once a later one has
been seen, or when a finite run ends; a batch gets another message, with a
larger offset, only if later records change its counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.payloads import ACCEPTED, counts_to_json
from storepulse.functions.text import is_not_blank, top_level_category
from storepulse.functions.times import interval_end, row_key
from storepulse.operators.activity import pack_counts
from storepulse.operators.messages import parsed_records
from storepulse.operators.ranking import top_n_per_group
from storepulse.schemas import AGGREGATE_KEY, ANALYTICS_TOPIC, BATCH_SECONDS, PREVIEW_ROWS, RECORD_KEY
from storepulse.sinks.files import create_once, exists
from storepulse.sinks.generations import current_generation, start_new_generation
from storepulse.sinks.topics import write_messages
from storepulse.sources.tables import read_or_empty
from storepulse.sources.topics import Topic, may_hold_copies, read_topic, read_topic_stream
from storepulse.streaming import state
from storepulse.streaming.positions import first_seen

TYPE = "type"
CATEGORY = "category"
KEPT_MICROS = 600_000_000  # how long after a batch its counts are kept at hand for records that still come
REJECTS_SCHEMA = "topic string, partition int, offset bigint, reason string, value string"


def counted_items(parsed: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Record position, batch_time, kind and name of everything accepted records count for."""
    accepted = parsed.where(F.col("status") == ACCEPTED)
    is_category_view = (F.col("event_type") == "view") & is_not_blank(F.col("category_code"))
    entries = F.array(
        F.struct(F.lit(TYPE).alias("kind"), F.col("event_type").alias("name")),
        F.when(
            is_category_view,
            F.struct(F.lit(CATEGORY).alias("kind"), top_level_category(F.col("category_code")).alias("name")),
        ),
    )
    rows = accepted.select(*RECORD_KEY, "timestamp", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
    return rows.select(*RECORD_KEY, interval_end(F.col("timestamp"), seconds).alias("batch_time"), "e.kind", "e.name")


def type_rows(counts: DataFrame) -> DataFrame:
    """Event-type rows of fanned-out counts, as (batch_time, event_type, event_count)."""
    return counts.where(F.col("kind") == TYPE).select(
        "batch_time", F.col("name").alias("event_type"), "event_count"
    )


def preview(type_counts: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` event-type counts per batch: the smallest types in code-point order."""
    ranked = top_n_per_group(type_counts, "batch_time", [F.col("event_type").asc()], rows, "_n")
    return ranked.drop("_n")


def category_rows(counts: DataFrame) -> DataFrame:
    """Category rows of fanned-out counts, as (batch_time, event_type, event_count) for :func:`preview`."""
    return counts.where(F.col("kind") == CATEGORY).select("batch_time", F.col("name").alias("event_type"), "event_count")


def landed_offset(batch_time, epoch: int):
    """Offset of a count message on a landed topic: batch time, then micro-batch.

    Offsets rise with batch time; a later message of the same batch gets a
    larger offset than the one before, and a retried micro-batch writes the
    very same offsets again, so its messages are copies that readers drop.
    """
    return (F.unix_seconds(batch_time) * F.lit(1 << 32) + F.lit(int(epoch))).alias("offset")


def aggregate_messages(type_counts: DataFrame) -> DataFrame:
    """One analytics message per batch: key event_type_agg, sorted JSON counts, batch time."""
    packed = pack_counts(type_counts)
    return packed.select(
        F.lit(AGGREGATE_KEY).alias("key"),
        counts_to_json(F.col("counts")).alias("value"),
        F.col("batch_time").alias("timestamp"),
    )


def _micros(time: Column) -> Column:
    return F.unix_micros(time)


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


class EventCountsJob:
    """The streaming count job, with its state under ``root`` on shared storage.

    ``source`` is the event topic; ``analytics`` the topic count messages go
    to (None to skip publishing). ``on_sink`` is called with (sink name,
    micro-batch id) after each sink, for monitoring. ``seconds`` is the batch
    width and the default trigger interval; ``console`` prints the schema and
    each batch's counts; ``strict`` stops the job on the first rejected
    record instead of quarantining it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topic,
        root: str,
        analytics: Topic | None = None,
        seconds: int = BATCH_SECONDS,
        console: bool = True,
        preview_rows: int = PREVIEW_ROWS,
        strict: bool = False,
        max_files_per_trigger: int | None = None,
        on_sink: Callable[[str, int], None] | None = None,
    ):
        self.spark = spark
        self.source = source
        self.root = root.rstrip("/")
        self.analytics = analytics
        self.seconds = seconds
        self.console = console
        self.preview_rows = preview_rows
        self.strict = strict
        self.max_files_per_trigger = max_files_per_trigger
        self.on_sink = on_sink
        self.generation = current_generation(spark, self.root)

    # --- layout ---------------------------------------------------------
    @property
    def generation_dir(self) -> str:
        return f"{self.root}/generation={self.generation}"

    @property
    def counts_path(self) -> str:
        return f"{self.generation_dir}/counts"

    @property
    def rejects_path(self) -> str:
        return f"{self.generation_dir}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.generation_dir}/checkpoints/counts"

    def _kept_path(self, epoch: int) -> str:
        return f"{self.generation_dir}/kept/epoch={epoch}"

    def _sent_mark(self, epoch: int) -> str:
        return f"{self.generation_dir}/sent/{epoch}"

    def reset(self) -> int:
        """Clear history and stream position: the next start rereads the topic from its start."""
        self.generation = start_new_generation(self.spark, self.root)
        return self.generation

    # --- the stream -------------------------------------------------------
    def start(self, trigger: dict | None = None):
        """Start the job; returns the query's handle.

        ``trigger`` defaults to one micro-batch every 2 seconds; pass
        ``{"availableNow": True}`` to process what is retained and stop.
        """
        records = read_topic_stream(self.spark, self.source, self.max_files_per_trigger)
        if self.console:
            parsed_records(records).printSchema()
        return (
            records.writeStream.option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": f"{self.seconds} seconds"}))
            .foreachBatch(self._sink)
            .start()
        )

    def run_available(self) -> None:
        """Process every retained record, publish the newest batch too, then stop."""
        self.start({"availableNow": True}).awaitTermination()
        self.publish_newest()

    def publish_newest(self) -> None:
        """Publish the batch that was held back because no later one had been seen, unless that has been done."""
        epoch = state.last_micro_batch(self.spark, self.checkpoint)
        if self.analytics is None or epoch is None or exists(self.spark, self._sent_mark(epoch)):
            return
        kept = self._kept(epoch)
        newest = kept.agg(_micros(F.max("batch_time"))).first()[0]
        if newest is not None:
            self._publish(type_rows(kept).where(F.col("batch_time") == _instant(newest)), epoch)
        create_once(self.spark, self._sent_mark(epoch))

    # --- per micro-batch --------------------------------------------------
    def _sink(self, records: DataFrame, epoch: int) -> None:
        fields = ["status", "event_type", "category_code", "timestamp", *RECORD_KEY]
        rejected = F.when(F.col("status") != ACCEPTED, F.col("value_text")).alias("value")
        parsed = parsed_records(records).select(*fields, rejected)
        copies = may_hold_copies(self.source)
        parsed = (parsed.distinct() if copies else parsed).persist()
        fresh = first_seen(parsed, f"{self.generation_dir}/positions", epoch) if copies else parsed
        added = state.count_items(counted_items(fresh, self.seconds)).persist()
        sums = None
        try:
            self._quarantine(fresh.where(F.col("status") != ACCEPTED))
            sums, newest, before = self._summed(added, epoch)
            touched = sums.where("touched")
            if self.console:
                self._print(touched)
            self._notify("console", epoch)
            if self.analytics is not None and newest is not None:
                held_back = before if epoch and not exists(self.spark, self._sent_mark(epoch - 1)) else None
                due = F.col("touched") if held_back is None else F.col("touched") | (F.col("batch_time") == _instant(held_back))
                self._publish(type_rows(sums.where(due & (F.col("batch_time") < _instant(newest)))), epoch)
                if before == newest and held_back is None and touched.where(F.col("batch_time") == _instant(newest)).isEmpty():
                    create_once(self.spark, self._sent_mark(epoch))  # sent before and not changed since
            self._notify("publish", epoch)
            state.append_counts(added, self.counts_path, epoch)
            self._notify("history", epoch)
        finally:
            for frame in (parsed, added, sums):
                if frame is not None:
                    frame.unpersist()

    def _kept(self, epoch: int) -> DataFrame:
        """The counts of the newest batches after micro-batch ``epoch``."""
        return read_or_empty(self.spark, self._kept_path(epoch), state.COUNTS_SCHEMA).distinct()

    def _summed(self, added: DataFrame, epoch: int) -> tuple[DataFrame, int | None, int | None]:
        """Whole counts of the batches in ``added`` and of recent ones, then the newest batch now and before.

        ``touched`` marks batches with new counts. Earlier counts come from the
        table that the last micro-batch kept; only for records that are later
        than that table reaches is the history read. Times are in microseconds.
        """
        low, high = added.agg(_micros(F.min("batch_time")), _micros(F.max("batch_time"))).first()
        kept = self._kept(epoch - 1) if epoch else self.spark.createDataFrame([], state.COUNTS_SCHEMA)
        before = kept.agg(_micros(F.max("batch_time"))).first()[0] if epoch else None
        newest = max((t for t in (high, before) if t is not None), default=None)
        if before is not None and low is not None and low <= before - KEPT_MICROS:
            between = _instant(low), _instant(before - KEPT_MICROS)
            older = state.stored_counts(self.spark, self.counts_path, between, before=epoch)
            kept = kept.unionByName(older.join(added.select("batch_time").distinct(), "batch_time", "left_semi"))
        new = added.select("batch_time", F.lit(True).alias("touched")).distinct()
        sums = state.added_up(kept.unionByName(added)).join(new, "batch_time", "left")
        sums = sums.withColumn("touched", F.coalesce("touched", F.lit(False))).persist()
        recent = sums.where(F.col("batch_time") > _instant((newest or 0) - KEPT_MICROS))
        recent.select(state.COUNTS_SCHEMA.fieldNames()).coalesce(1).write.mode("append").parquet(self._kept_path(epoch))
        return sums, newest, before

    def _quarantine(self, rejected: DataFrame) -> None:
        rows = rejected.select(*RECORD_KEY, F.col("status").alias("reason"), "value")
        first = rows.first() if self.strict else None
        if first:
            raise ValueError(f"rejected record {first.topic}/{first.partition}/{first.offset}: {first.reason}")
        rows.write.mode("append").parquet(self.rejects_path)

    def _print(self, counts: DataFrame) -> None:
        """Print up to ``preview_rows`` category counts and event-type counts of every batch, oldest batch first."""
        for kind, rows in ((CATEGORY, category_rows(counts)), (TYPE, type_rows(counts))):
            for row in preview(rows, self.preview_rows).orderBy("batch_time", "event_type").toLocalIterator():
                print(row.batch_time, kind, row.event_type, row.event_count, sep="\t")

    def _publish(self, types: DataFrame, epoch: int) -> None:
        msgs = aggregate_messages(types).select(
            "key", "value", "timestamp", F.lit(0).alias("partition"), landed_offset(F.col("timestamp"), epoch)
        )
        write_messages(msgs, self.analytics, ANALYTICS_TOPIC)

    def _notify(self, sink: str, epoch: int) -> None:
        if self.on_sink is not None:
            self.on_sink(sink, epoch)

    # --- results ----------------------------------------------------------
    def counts(self, kind: str = TYPE) -> DataFrame:
        """(batch_time, name, event_count) of one kind, as the history holds them now."""
        return state.latest_counts(self.spark, self.counts_path, kind)

    def history(self) -> DataFrame:
        """(batch_time, event_type, event_count): the count history."""
        return self.counts(TYPE).withColumnRenamed("name", "event_type")

    def history_rows(self) -> DataFrame:
        """(batch_time, row_key, counts): one sparse row per batch, as the history stores it."""
        packed = pack_counts(self.history())
        return packed.select("batch_time", row_key(F.col("batch_time")).alias("row_key"), "counts")

    def rejects(self) -> DataFrame:
        """(topic, partition, offset, reason, value) of every record that could not be counted."""
        return read_or_empty(self.spark, self.rejects_path, REJECTS_SCHEMA).distinct()


def published_batches(spark: SparkSession, topic: Topic) -> DataFrame:
    """(key, value, timestamp): the newest count message of each batch on a landed topic.

    A retried micro-batch repeats its messages, and records that came after
    their batch was published give it another; the one with the largest
    offset is current. Until a record has been counted there are none.
    """
    msgs = read_topic(spark, topic, may_be_new=True).where(F.col("key") == F.lit(AGGREGATE_KEY).cast("binary"))
    newest = msgs.groupBy("timestamp").agg(
        F.max_by(F.col("value").cast("string"), "offset").alias("value")
    )
    return newest.select(F.lit(AGGREGATE_KEY).alias("key"), "value", "timestamp")


def static_fan_out(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """(batch_time, kind, name, event_count) over a static copy of the topic, for checks and backfills."""
    items = counted_items(parsed_records(records), seconds).distinct()
    return items.groupBy("batch_time", "kind", "name").agg(F.count("*").alias("event_count"))
