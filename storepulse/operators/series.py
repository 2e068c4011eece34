"""The dashboard's live series: one point of view, purchase and cart counts per message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.payloads import json_entry_count, parse_counts
from storepulse.operators.filters import filter_message_key
from storepulse.operators.messages import decode_messages
from storepulse.operators.ranking import newest_n
from storepulse.schemas import AGGREGATE_KEY, SERIES_EVENT_TYPES, SERIES_LENGTH
from storepulse.sources.topics import distinct_records

POINT_KEYS = ["date", *SERIES_EVENT_TYPES]


def zero_filled(counts_col: str = "counts") -> list:
    """view, purchase and cart taken from a count map, 0 when absent."""
    return [
        F.coalesce(F.try_element_at(F.col(counts_col), F.lit(t)), F.lit(0)).cast("bigint").alias(t)
        for t in SERIES_EVENT_TYPES
    ]


def count_messages(
    records: DataFrame, key: str = AGGREGATE_KEY, copies: bool = True
) -> DataFrame:
    """Analytics records that are points: the count key and a non-empty object."""
    decoded = decode_messages(distinct_records(records.drop("timestampType"), copies))
    keyed = filter_message_key(decoded, key)
    return keyed.where(F.coalesce(json_entry_count(F.col("value")) > 0, F.lit(False)))


def series_points(
    records: DataFrame, key: str = AGGREGATE_KEY, copies: bool = True
) -> DataFrame:
    """(partition, offset, date, view, purchase, cart): one point per count message.

    date is the message's own timestamp, never the time of processing, so a
    rerun gives the same points.
    """
    msgs = count_messages(records, key, copies).withColumn("counts", parse_counts(F.col("value")))
    return msgs.select("partition", "offset", F.col("timestamp").alias("date"), *zero_filled())


def latest_points(points: DataFrame, n: int = SERIES_LENGTH) -> DataFrame:
    """The ``n`` newest points, position 1 the oldest.

    Points with the same date are ordered by view, then purchase, then cart,
    larger counting as later.
    """
    return newest_n(points.select(*POINT_KEYS), POINT_KEYS, n).select("position", *POINT_KEYS)


def history_points(type_counts: DataFrame) -> DataFrame:
    """(date, view, purchase, cart) per stored batch, 0 for types not stored."""
    et = F.col("event_type")
    return type_counts.groupBy("batch_time").agg(
        *[F.coalesce(F.sum(F.when(et == t, F.col("event_count"))), F.lit(0)).cast("bigint").alias(t) for t in SERIES_EVENT_TYPES]
    ).withColumnRenamed("batch_time", "date")
