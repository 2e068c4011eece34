"""Row filters on events and on analytics messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.payloads import json_entry_count
from storepulse.functions.text import is_not_blank
from storepulse.schemas import AGGREGATE_KEY


def filter_event_type(events: DataFrame, event_type: str = "view") -> DataFrame:
    """Events of exactly one type: case and spaces count, NULL never matches."""
    return events.where(F.col("event_type") == F.lit(event_type))


def filter_nonblank_category(events: DataFrame) -> DataFrame:
    """Events whose category code has a character that is not white space.

    Codes are kept as they are; a leading space or no-break space stays.
    """
    return events.where(is_not_blank(F.col("category_code")))


def filter_message_key(messages: DataFrame, key: str = AGGREGATE_KEY) -> DataFrame:
    """Decoded messages whose key is exactly ``key``."""
    return messages.where(F.col("key") == F.lit(key))


def filter_empty_aggregates(messages: DataFrame) -> DataFrame:
    """Decoded messages whose value is a JSON object with at least one entry."""
    return messages.where(F.coalesce(json_entry_count(F.col("value")) > 0, F.lit(False)))
