"""Readers for a data folder: an extract of the platform's tables, stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkgauge.sources.tables import Table


@dataclass(frozen=True)
class Dataset:
    """The tables of a data folder, as batch DataFrames or as streams if ``streaming`` is set."""

    spark: SparkSession
    folder: str
    streaming: bool = False

    def _open(self, table_name: str) -> DataFrame:
        table = Table(f"{self.folder}/{table_name}.parquet")
        return table.stream(self.spark) if self.streaming else table.read(self.spark)

    @property
    def messages(self) -> DataFrame:
        """Raw topic messages: ``message_id``, ``arrived_at`` and ``payload``."""
        return self._open("kpi_messages")

    @property
    def readings(self) -> DataFrame:
        """Bronze: one parsed reading per row, with its ``event_time`` and ``arrived_at``."""
        return self._open("bronze_readings")

    @property
    def silver(self) -> DataFrame:
        """Silver: KPIs aggregated by minute, client and device."""
        return self._open("silver_windows")

    @property
    def outliers(self) -> DataFrame:
        """Windows and their outlier flags, as written by an outlier detection run."""
        return self._open("served_outliers")

    @property
    def forecasts(self) -> DataFrame:
        """The output of a forecast run, one row per device and minute."""
        return self._open("served_forecasts")

    @property
    def listing(self) -> DataFrame:
        """The object store listing."""
        return self._open("store_objects")

    @property
    def alert_rules(self) -> DataFrame:
        """Threshold rules: ``rule_id``, ``metric``, ``direction`` and ``threshold``."""
        return self._open("alert_rules")

    @property
    def forest_nodes(self) -> DataFrame:
        """The nodes of a saved isolation forest."""
        return self._open("forest_nodes")
