"""Incremental streaming upserts into a table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkgauge.sources.tables import Table


@dataclass(frozen=True)
class KeyedTable:
    """An upsert target tied to a single stream and its checkpoint. Batch writes are idempotent.

    Delta tables MERGE each batch. For plain files, rows are written with their batch ID and
    :meth:`read` returns the latest row per key. Batches rotate through a ring buffer of ``slots``
    folders. Whenever the ring is full, the table is compacted into one of two alternating base
    folders, so no folder is overwritten before its rows are persisted in another.
    """

    table: Table
    keys: Sequence[str]
    slots: int = 120

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Return the latest row per key. Given a ``schema``, a missing table reads as empty."""
        if self.table.format == "delta":
            return self.table.read_or_empty(spark, schema)
        return self._latest(self._log(spark, schema)).drop("batch")

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes with one row per key. Batch IDs must be consecutive from 0."""
        if self.table.format == "delta":
            return self._merge(changes_df)
        cycle, slot = divmod(batch_id, self.slots)
        self._slot(f"ring-{slot}").replace(
            changes_df.withColumn("batch", lit(batch_id).cast("long"))
        )
        if slot == self.slots - 1:
            base_slot = f"base-{cycle % 2}"
            other_slots_df = self._log(
                changes_df.sparkSession, changes_df.schema
            ).filter(col("slot") != base_slot)
            self._slot(base_slot).replace(self._latest(other_slots_df))

    def _slot(self, name: str) -> Table:
        return Table(f"{self.table.path}/slot={name}", self.table.format)

    def _log(self, spark: SparkSession, schema: StructType | None) -> DataFrame:
        if schema is None:
            return self.table.read(spark)
        metadata_fields = StructField("batch", LongType()), StructField(
            "slot", StringType()
        )
        return self.table.read_or_empty(spark, StructType([*schema, *metadata_fields]))

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*changelog_df.drop("slot").columns), "batch")
        return (
            changelog_df.groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def _merge(self, changes_df: DataFrame) -> None:
        if not self.table.exists(changes_df.sparkSession):
            self.table.replace(changes_df.limit(0))
        merge_condition = " AND ".join(
            f"stored.`{key}` <=> changed.`{key}`" for key in self.keys
        )
        changes_df.sparkSession.sql(
            f"MERGE INTO delta.`{self.table.path}` stored USING {{changes}} changed ON {merge_condition}"
            " WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            changes=changes_df,
        )
