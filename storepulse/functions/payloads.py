"""JSON payloads of the two topics: shopper events and per-batch counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.schemas import EVENT_COLUMNS

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes and no NaN or Infinity literals. A record that
# is not valid JSON lands in the corrupt-record column instead of failing.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

# Every field is read as text: a JSON string as is, any other value as its
# compact JSON text. Numbers in event payloads arrive quoted, so typed fields
# would silently read as NULL. The payload is read as the first of two array
# entries, since Spark's parser stops after the first value: the second entry
# is found only if nothing else follows the payload.
END_MARK = "end_of_payload"
EVENT_PAYLOAD_TYPE = T.ArrayType(T.StructType([T.StructField(c, T.StringType()) for c in (*EVENT_COLUMNS, END_MARK)]))
OBJECT_CHECK_SCHEMA = T.StructType([T.StructField(CORRUPT, T.StringType())])

ACCEPTED = "accepted"
UNPARSABLE = "unparsable"
NO_EVENT_TYPE = "no_event_type"


def parse_event_payload(text: Column) -> Column:
    """The payload's nine event fields as text in entry 0, and the end mark in entry 1; see :func:`payload_status`."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"1"}}]')), EVENT_PAYLOAD_TYPE, STRICT_JSON)


def is_one_value(text: Column) -> Column:
    """True when nothing but white space follows the text's first JSON value.

    Spark's parser stops after that value, so the text is parsed once more as
    the first of two array entries; the second must still be the end mark.
    """
    entries = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(entries) == 2) & (F.get(entries, F.lit(1)) == END_MARK), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is valid JSON whose top level is one object."""
    check = F.from_json(text, OBJECT_CHECK_SCHEMA, STRICT_JSON)
    return F.coalesce(check.isNotNull() & check[CORRUPT].isNull(), F.lit(False)) & is_one_value(text)


def payload_status(parsed: Column) -> Column:
    """'accepted', 'unparsable' or 'no_event_type' for one payload, as :func:`parse_event_payload` reads it."""
    event, mark = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))[END_MARK]
    whole = (F.size(parsed) == 2) & event.isNotNull() & mark.isNotNull()
    return (
        F.when(~F.coalesce(whole, F.lit(False)), F.lit(UNPARSABLE))
        .when(event["event_type"].isNull(), F.lit(NO_EVENT_TYPE))
        .otherwise(F.lit(ACCEPTED))
    )


def event_to_json(names: list[str] | tuple[str, ...]) -> Column:
    """JSON object of the named columns as text fields, '' for NULL.

    This is how the producer sends an event: integers print in decimal and
    doubles in the shortest text that reads back as the same value.
    """
    fields = [F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) for n in names]
    return F.to_json(F.struct(*fields))


def counts_to_json(counts: Column) -> Column:
    """JSON object of integer counts, keys in ascending code-point order."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(counts))))


def parse_counts(text: Column) -> Column:
    """Map of event type to count from a count payload; NULL unless a JSON object.

    Entries whose value isn't a 64-bit integer are left out, quoted numbers
    too: a variant keeps the type that each value has in the text.
    """
    entries = F.map_filter(F.from_json(text, "map<string,variant>", STRICT_JSON), lambda _, v: F.schema_of_variant(v) == "BIGINT")
    return F.when(is_json_object(text), F.transform_values(entries, lambda _, v: F.try_variant_get(v, "$", "bigint")))


def json_entry_count(text: Column) -> Column:
    """Number of top-level entries of a JSON object, NULL for anything else."""
    return F.when(is_json_object(text), F.size(F.json_object_keys(text)))
