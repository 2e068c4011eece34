"""Size checks that guard broadcasts and driver-side lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, max_rows: int) -> int | None:
    """The row count of ``df`` if it is at most ``max_rows``, else None.

    Stops counting past the bound, so a large input costs one bounded pass.
    """
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unmarked and the join shuffles
    both sides, which adaptive execution can still turn into a broadcast.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df


def small_values(df: DataFrame, column: str, max_rows: int) -> list | None:
    """Distinct values of a small column as a Python list, or None past the bound.

    At most ``max_rows + 1`` values ever reach the driver. Used to push a
    short list of keys into a scan as an IN filter.
    """
    rows = df.select(column).distinct().limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else [r[0] for r in rows]
