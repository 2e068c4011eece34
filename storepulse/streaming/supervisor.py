"""Keeping a stream running: restarts after errors, and damaged files skipped on record."""

from __future__ import annotations

import re
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from storepulse.schemas import MESSAGE_SCHEMA
from storepulse.sources.tables import read_or_empty
from storepulse.sources.topics import Topic

SKIPPED = "path string, reason string, skipped_at timestamp"
UNREADABLE = re.compile(r"FAILED_READ_FILE\S* Encountered error while reading file (\S+?)\.?\s")


def skipped_files(spark: SparkSession, path: str):
    """(path, reason, skipped_at): the damaged files that a supervised stream has left out."""
    return read_or_empty(spark, path, SKIPPED)


def is_damaged(spark: SparkSession, topic: Topic, path: str) -> str | None:
    """Why the file at ``path`` can't be read, None if it can."""
    try:
        spark.read.format(topic.format).schema(MESSAGE_SCHEMA).load(path).write.format("noop").mode("append").save()
    except Exception as error:  # any failure to read counts; the reason goes on record
        return str(error).splitlines()[0]
    return None


def keep_running(
    spark: SparkSession,
    topic: Topic,
    start: Callable[[list[str]], object],
    skipped_path: str,
    attempts: int = 10,
    pause: float = 1.0,
    longest_pause: float = 300.0,
) -> None:
    """Run a stream over ``topic`` until it ends by itself, starting it again after errors.

    ``start`` takes the paths of files to leave out and returns the running
    query. A file that still can't be read when tried alone is listed at
    ``skipped_path`` and left out from then on; every other record arrives.
    After any other error the pause doubles, until a restart gets further. The
    error is raised once ``attempts`` starts in a row got nowhere.
    """
    failures = 0
    while True:
        query = start([row.path for row in skipped_files(spark, skipped_path).collect()])
        try:
            query.awaitTermination()
            return
        except StreamingQueryException as error:
            file = UNREADABLE.search(f"{error} ")
            reason = is_damaged(spark, topic, file[1]) if file else None
            if reason:
                row = spark.createDataFrame([(file[1], reason)], "path string, reason string")
                row.withColumn("skipped_at", F.current_timestamp()).write.mode("append").parquet(skipped_path)
                continue
            failures = 1 if query.lastProgress else failures + 1
            if failures >= attempts:
                raise
            time.sleep(min(pause * 2 ** (failures - 1), longest_pause))
