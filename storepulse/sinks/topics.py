"""Publishing messages to a topic: Kafka, or landed Parquet records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.schemas import MESSAGE_SCHEMA
from storepulse.sources.tables import read_or_empty
from storepulse.sources.topics import Topic


def write_messages(messages: DataFrame, topic: Topic, topic_name: str | None = None) -> None:
    """Append messages (key, value[, timestamp]) to a topic.

    On Kafka the messages go to the topic the ``Topic`` names (``topic_name``
    when it names none) and the broker assigns offsets and times. A landed
    topic records ``topic_name`` and keeps the given timestamp, partition and
    offset (the writer's sequence, when the frame has them, so a rerun writes
    the same records); otherwise it assigns positions as a broker would.
    """
    if topic.format == "kafka":
        name = topic.options.get("subscribe") or topic_name
        (
            messages.select("key", "value")
            .write.format("kafka")
            .options(**{k: v for k, v in topic.options.items() if k.startswith("kafka.")})
            .option("topic", name)
            .save()
        )
        return
    out = messages
    if "timestamp" not in out.columns:
        out = out.withColumn("timestamp", F.current_timestamp())
    if "offset" not in out.columns:
        out = with_landed_positions(out, next_offset(messages.sparkSession, topic))
    position = [F.col("partition").cast("int").alias("partition"), F.col("offset").cast("bigint").alias("offset")]
    out.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic_name).cast("string").alias("topic"),
        *position,
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").format(topic.format).save(topic.path)


def next_offset(spark: SparkSession, topic: Topic) -> int:
    """One past the largest offset already landed in ``topic``, 0 for a new topic."""
    landed = read_or_empty(spark, topic.path, MESSAGE_SCHEMA)
    top = landed.agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1


def with_landed_positions(messages: DataFrame, base: int) -> DataFrame:
    """Give messages a partition and offset the way a broker would.

    Each Spark partition becomes a topic partition and its records get
    rising offsets from ``base``, which lies above every offset already
    landed, so positions never repeat across writes and follow the frame's
    row order within each partition.
    """
    record_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return messages.withColumn("partition", F.spark_partition_id()).withColumn(
        "offset", F.lit(int(base)) + record_in_partition
    )
