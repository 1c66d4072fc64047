"""Sources and sinks for raw messages: a Kafka topic or a folder of text files.

Both return rows with an ``arrived_at`` timestamp and a binary ``payload``, and both publish a
``payload`` column. A :class:`~linkgauge.sources.tables.Table` with those columns is also a source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Topic:
    """A Kafka topic. Requires Spark's Kafka connector.

    ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger``.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, parallelism: int) -> dict[str, str]:
        """Return the source options. ``minPartitions`` splits a Kafka partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(parallelism),
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream new messages. The starting offsets apply only when there is no checkpoint."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select(col("payload").alias("value")).write.save(
            format="kafka", **options
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, keeping partition and offset to identify each delivery."""
    arrived_at = col("timestamp").alias("arrived_at")
    payload = col("value").alias("payload")
    return records_df.select("partition", "offset", arrived_at, payload)


@dataclass(frozen=True)
class MessageFolder:
    """Text files with one message per line. ``arrived_at`` is the file's modification time."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        return _from_lines(spark.readStream.text(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return _from_lines(spark.read.text(self.path))

    def publish(self, messages: DataFrame) -> None:
        """Append the messages to the folder. Earlier messages are retained, as on a topic."""
        messages.select(col("payload").cast("string")).write.mode("append").text(
            self.path
        )


def _from_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("value").cast("binary").alias("payload"),
    )
