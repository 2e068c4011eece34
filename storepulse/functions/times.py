"""Event-time parsing, interval labels and row keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two event_time layouts found in exports: '2026-09-01 00:00:47 UTC' and
# '2026-09-01T00:00:47.123Z'. Both are UTC.
SPACE_UTC_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC\z"
ISO_Z_LAYOUT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z\z"

ROW_KEY_LAYOUT = r"^([0-9]+) ms\z"


LAST_MILLIS = 253402300799999  # the end of the year 9999


def parse_event_time(text: Column) -> Column:
    """Timestamp of an event_time string, or NULL for any other text.

    Both layouts carry their zone ('UTC' is rewritten to 'Z'), so the result
    does not depend on the session time zone; impossible dates give NULL.
    The layout is checked first, then Spark's own string-to-timestamp cast
    reads the value.
    """
    space_utc = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(SPACE_UTC_LAYOUT), space_utc).when(text.rlike(ISO_Z_LAYOUT), text.try_cast("timestamp"))


def interval_end(ts: Column, seconds: int) -> Column:
    """End of the interval [k*seconds, (k+1)*seconds) of epoch time holding ts."""
    width = F.lit(int(seconds) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width) + width)


def row_key(batch_time: Column) -> Column:
    """Row key of a batch: its end in epoch milliseconds, a space and 'ms'."""
    return F.concat(F.unix_millis(batch_time).cast("string"), F.lit(" ms"))


def row_key_time(key: Column) -> Column:
    """The instant named by a '<epoch ms> ms' row key, NULL for other keys."""
    millis = F.regexp_extract(key, ROW_KEY_LAYOUT, 1).try_cast("bigint")
    return F.when(key.rlike(ROW_KEY_LAYOUT) & (millis <= LAST_MILLIS), F.timestamp_millis(millis))
