"""Configure streaming sinks and run multiple streaming queries as one job."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkgauge.session import with_settings
from linkgauge.sources.tables import Table

DEFAULT_TRIGGER = "30 seconds"

# Default config for every streaming query. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Keep state for large device fleets off-heap, and upload only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows locally so a high-volume device shuffles sessions, not raw readings.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_POLL_SECONDS = 0.1
_query_start_lock = Lock()


class StreamOutput(NamedTuple):
    """A stream with its sink configured, ready to start."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self) -> StreamingQuery:
        """Start the query, then restore the session config. The query keeps its own copy."""
        with _query_start_lock:
            get_conf = self.spark.conf.get
            settings = {
                key: get_conf(key, default) for key, default in STREAM_DEFAULTS.items()
            }
            with with_settings(self.spark, settings):
                return self.writer.start()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's checkpoint root and trigger interval. Each output has its own checkpoint.

    With ``trigger=None`` the job processes all available data and exits. Otherwise it runs until a
    query stops or fails or, with ``until_idle``, until a trigger finds nothing to process.
    """

    checkpoints: str
    trigger: str | None = DEFAULT_TRIGGER
    until_idle: bool = False

    def appending(
        self, name: str, df: DataFrame, table: Table, partition_by: str | None = None
    ) -> StreamOutput:
        """Build an output that appends each row to the table exactly once."""
        writer = (
            self._writer(name, df, "append")
            .format(table.format)
            .option("path", table.path)
        )
        if partition_by:
            writer = writer.partitionBy(partition_by)
        return StreamOutput(df.sparkSession, writer)

    def updating(
        self, name: str, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamOutput:
        """Build an output that passes new or changed rows and the batch ID to ``write_batch``.

        The last micro-batch may be retried after a failure, so ``write_batch`` must be idempotent.
        """
        writer = self._writer(name, df, "update").foreachBatch(write_batch)
        return StreamOutput(df.sparkSession, writer)

    def run(self, *outputs: StreamOutput) -> None:
        """Start and await the queries, stopping all of them on exit and propagating any failure."""
        with ExitStack() as stack:
            queries = []
            for output in outputs:
                queries.append(output.start())
                stack.callback(queries[-1].stop)
            if self.until_idle:
                for query in queries:
                    query.processAllAvailable()
            else:
                _await_queries(queries, ended=any if self.trigger else all)

    def _writer(self, name: str, df: DataFrame, output_mode: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.trigger} if self.trigger else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.checkpoints}/{name}")
            .trigger(**trigger)
        )


def _await_queries(
    queries: list[StreamingQuery], ended: Callable[[list[bool]], bool]
) -> None:
    """Poll only these queries, since ``awaitAnyTermination`` also returns for unrelated ones."""
    while not ended([query.awaitTermination(_POLL_SECONDS) for query in queries]):
        pass
