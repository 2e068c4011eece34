"""Records of the event and analytics topics: decoding, parsing, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.numbers import to_long, to_price
from storepulse.functions.payloads import (
    ACCEPTED,
    event_to_json,
    parse_event_payload,
    payload_status,
)
from storepulse.functions.times import interval_end
from storepulse.schemas import EVENT_COLUMNS, INTEGER_COLUMNS, RECORD_KEY
from storepulse.sources.topics import distinct_records


def decode_messages(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; a missing key is ''. Position and time are kept."""
    return records.select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def parsed_records(records: DataFrame) -> DataFrame:
    """Each record with its payload parsed to text fields and its status.

    status is 'accepted' for a JSON object with a non-null event_type,
    'unparsable' for a NULL, empty or invalid payload or JSON other than an
    object, and 'no_event_type' otherwise.
    """
    text = F.col("value").cast("string")
    # The payload is parsed inside a generator: filters on its fields stay
    # above it, so each payload is parsed once instead of once per use.
    parsed = F.explode(F.array(parse_event_payload(text)))
    return records.select(
        *RECORD_KEY,
        "timestamp",
        text.alias("value_text"),
        parsed.alias("p"),
    ).select(
        *RECORD_KEY,
        "timestamp",
        "value_text",
        payload_status(F.col("p")).alias("status"),
        *[F.get("p", F.lit(0))[c].alias(c) for c in EVENT_COLUMNS],
    )


def accepted_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Accepted records, one per (topic, partition, offset), with ``columns``.

    Payloads are parsed before copies are dropped, so only the few columns a
    job needs cross the shuffle instead of the raw JSON.
    """
    keep = list(dict.fromkeys([*RECORD_KEY, *columns]))
    rows = parsed_records(records).where(F.col("status") == ACCEPTED).select(*keep)
    return distinct_records(rows)


def typed_payload(rows: DataFrame) -> DataFrame:
    """Cast the text fields of parsed payloads to the event column types."""
    out = []
    for c in EVENT_COLUMNS:
        if c in INTEGER_COLUMNS:
            out.append(to_long(F.col(c)).alias(c))
        elif c == "price":
            out.append(to_price(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*[c for c in rows.columns if c not in EVENT_COLUMNS], *out)


def parse_events(records: DataFrame) -> DataFrame:
    """Typed event rows of the accepted records, keyed by record position."""
    rows = accepted_records(records, list(EVENT_COLUMNS))
    return typed_payload(rows).select(*RECORD_KEY, *EVENT_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be counted, with the reason, one per record position."""
    rows = (
        parsed_records(records)
        .where(F.col("status") != ACCEPTED)
        .select(*RECORD_KEY, F.col("status").alias("reason"), F.col("value_text").alias("value"))
    )
    return distinct_records(rows).select(*RECORD_KEY, "reason", "value")


def check_no_rejects(records: DataFrame) -> None:
    """Strict mode: raise on the first record that cannot be counted."""
    first = rejected_records(records).limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"rejected record {r.topic}/{r.partition}/{r.offset}: {r.reason}")


def message_events(records: DataFrame) -> DataFrame:
    """Accepted event records as text events, with '' brand read as missing."""
    rows = accepted_records(records, ["event_type", "brand"])
    return rows.withColumn("brand", F.nullif(F.col("brand"), F.lit("")))


def event_messages(events: DataFrame) -> DataFrame:
    """(key, value) messages for event rows: no key, the producer's JSON object as value."""
    return events.select(F.lit(None).cast("binary").alias("key"), event_to_json(EVENT_COLUMNS).alias("value"))


def record_type_counts(records: DataFrame, seconds: int = 2) -> DataFrame:
    """(batch_time, event_type, event_count) of accepted records per interval of arrival.

    A record's batch is the interval of ``seconds`` holding its timestamp;
    batch_time is the interval end.
    """
    rows = accepted_records(records, ["timestamp", "event_type"])
    return (
        rows.withColumn("batch_time", interval_end(F.col("timestamp"), seconds))
        .groupBy("batch_time", "event_type")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )
