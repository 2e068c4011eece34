"""Message topics: a Kafka subscription, or a folder of landed topic records.

Both deliver the Kafka record layout (key, value, topic, partition, offset,
timestamp, timestampType). A landed topic is what a connector leaves on
shared storage; it may hold identical copies of a record, which the readers
here drop by (topic, partition, offset).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.schemas import MESSAGE_SCHEMA
from storepulse.sources.tables import load_or_empty, table_path


@dataclass(frozen=True)
class Topic:
    """Where a topic's records live.

    ``format`` is 'kafka' for a broker subscription (options name the servers
    and the topic), or a file format such as 'parquet' for landed records at
    ``path``; ``file_glob`` narrows a folder to the topic's files.
    """

    format: str
    path: str | None = None
    file_glob: str | None = None
    options: dict = field(default_factory=dict)


def kafka_topic(bootstrap_servers: str, topic: str, **options: str) -> Topic:
    """A Kafka topic read from its earliest retained record.

    Reading fails when offsets were lost before they were read; pass
    ``failOnDataLoss="false"`` to go on with what is left.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    opts.update(options)
    return Topic("kafka", options=opts)


def landed_topic(path: str, file_glob: str | None = None) -> Topic:
    """A topic landed as Parquet files under ``path``."""
    return Topic("parquet", path=path, file_glob=file_glob)


def stored_topic(data_dir: str, name: str) -> Topic:
    """A topic landed as table ``name`` in ``data_dir``: one file, or a folder of files or of ``column=value`` folders."""
    folder, _, file = table_path(data_dir, name).rpartition("/")
    # Spark streams from folders and from patterns, not from one file; this pattern fits the table's path only.
    # With a pattern, Spark must be told where the names of folders begin to be columns.
    return Topic("parquet", path=f"{folder}/{{{file}}}", options={"basePath": f"{folder}/"})


def _reader(reader, topic: Topic, streaming: bool):
    reader = reader.format(topic.format).options(**topic.options)
    if topic.format == "kafka":
        if not streaming:
            reader = reader.option("endingOffsets", "latest")
        return reader
    reader = reader.schema(MESSAGE_SCHEMA)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader


def read_topic(spark: SparkSession, topic: Topic, may_be_new: bool = False) -> DataFrame:
    """All retained records of a topic, as a static DataFrame.

    A landed topic that isn't there is an error, or with ``may_be_new`` one
    that nothing has been written to yet.
    """
    reader = _reader(spark.read, topic, streaming=False)
    if may_be_new and topic.path:
        return load_or_empty(spark, reader, topic.path, MESSAGE_SCHEMA)
    return reader.load(topic.path) if topic.path else reader.load()


def read_topic_stream(
    spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None, skipped: list[str] | None = None
) -> DataFrame:
    """A topic as a stream from its earliest record.

    A file that cannot be read is an error, unless it is one of ``skipped``,
    which aren't opened.
    """
    reader = _reader(spark.readStream, topic, streaming=True)
    if max_files_per_trigger and topic.format != "kafka":
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.load(topic.path) if topic.path else reader.load()
    if skipped:
        # Spark leaves out whole files by this filter; it knows local ones with one slash.
        names = [*skipped, *(path.replace("file:///", "file:/") for path in skipped)]
        records = records.where(~F.col("_metadata.file_path").isin(names))
    return records


def may_hold_copies(topic: Topic) -> bool:
    """Whether a topic can deliver one (topic, partition, offset) twice.

    A broker assigns each offset once; landed copies of a topic can repeat a
    record when a connector retried a write.
    """
    return topic.format != "kafka"


def distinct_records(records: DataFrame, copies: bool = True) -> DataFrame:
    """Drop identical copies of a record, keeping one per (topic, partition, offset).

    Copies of a record are identical rows, so a hash DISTINCT over the
    (already projected) columns drops them with map-side combining. With
    ``copies=False`` the frame is returned as it is: streams append records
    as they come, and readers of what they wrote drop the copies.
    """
    return records.distinct() if copies else records
