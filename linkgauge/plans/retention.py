"""Silver retention: archive expired windows while Gold continues to cover the full history.

Each run adds a ``run=<n>`` partition to the archive and another to ``totals`` with the aggregates
that Gold needs, so later runs do not have to rescan those rows. Writing the totals commits the run.
Only then is Silver overwritten with the retained rows, which are staged beforehand, so an
interruption at any point causes no data loss or duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, try_divide, when

from linkgauge.functions.numeric import finite_or_null, round_half_up, zero_if_null
from linkgauge.layers.silver import WINDOW_START, with_window_date
from linkgauge.plans.upkeep import write_windows
from linkgauge.schema import MEAN_COLUMNS, SILVER_KEY, SILVER_SCHEMA, SILVER_VALUES
from linkgauge.sources import files
from linkgauge.sources.lake import Lake
from linkgauge.sources.scratch import materialize
from linkgauge.sources.tables import Table

DAYS_TO_KEEP = 7
_COLUMNS = [*SILVER_KEY, *SILVER_VALUES, "window_date"]


@dataclass(frozen=True)
class RetentionManager:
    """Manages the lake's ``recent`` copy of Silver and its ``archive``, as their only writer."""

    spark: SparkSession
    lake: Lake

    def take_in(self, silver: DataFrame) -> None:
        """Load rows from an append-only Silver table that are not yet in ``recent`` or ``archive``.

        Only dates where Silver has more rows than the two tables combined are compared.
        """
        self._finish_last_run()
        silver, date_col = with_window_date(silver).select(_COLUMNS), col("window_date")
        stored_counts = dict(
            self._totals().groupBy(date_col).agg(F.sum("rows")).collect()
        )
        changed_dates = [
            day
            for day, n in silver.groupBy(date_col).count().collect()
            if n > stored_counts.get(day, 0)
        ]
        is_partially_loaded = date_col.isin(
            [day for day in changed_dates if day in stored_counts]
        )
        stored = self._windows("recent").union(self._windows("archive"))
        late_rows = silver.filter(is_partially_loaded).exceptAll(
            stored.filter(is_partially_loaded)
        )
        new_rows = silver.filter(date_col.isin(changed_dates) & ~is_partially_loaded)
        Table(self.lake.path("recent")).append(new_rows.union(late_rows), "window_date")

    def retire(
        self, days_to_keep: int = DAYS_TO_KEEP, run_date: date | None = None
    ) -> None:
        """Archive windows more than ``days_to_keep`` days before ``run_date`` (default: today)."""
        self._finish_last_run()
        cutoff_date = (run_date or datetime.now(UTC).date()) - timedelta(days_to_keep)
        windows = self._windows("recent")
        is_expired = col("window_date") < cutoff_date
        run_id = self._committed_runs()
        archive = self._of_run("archive", run_id)
        if archive.exists(self.spark) or not windows.filter(is_expired).isEmpty():
            archived = write_windows(windows.filter(is_expired), archive)
            write_windows(windows.filter(~is_expired), Table(self.lake.path("staying")))
            self._of_run("totals", run_id).replace(_aggregate_daily_totals(archived))
            self._finish_last_run()

    def summary(self) -> DataFrame:
        """Return each client's retained and archived row counts, and its Gold metrics over both."""

        def count_rows(is_retained: bool) -> Column:
            return zero_if_null(F.sum(when(col("is_kept") == is_retained, col("rows"))))

        def mean(name: str) -> Column:
            return round_half_up(
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")), 2
            )

        return (
            self._totals()
            .groupBy("client_id")
            .agg(
                count_rows(True).alias("kept_count"),
                count_rows(False).alias("archived_count"),
                F.min(when(col("is_kept"), col("oldest"))).alias("oldest_kept"),
                *(mean(name).alias(name) for name in MEAN_COLUMNS),
                *(
                    F.sum(name).alias(name)
                    for name in ("total_anomalies", "total_readings")
                ),
            )
        )

    def _windows(self, table_name: str) -> DataFrame:
        table = Table(self.lake.path(table_name))
        return table.read_or_empty(self.spark, f"{SILVER_SCHEMA}, window_date date")[
            _COLUMNS
        ]

    def _totals(self) -> DataFrame:
        retained = _aggregate_daily_totals(self._windows("recent"))
        archived = Table(self.lake.path("totals")).read_or_empty(
            self.spark, retained.schema
        )
        archived = archived.select(*retained.columns, lit(False))
        return retained.withColumn("is_kept", lit(True)).union(archived)

    def _of_run(self, table_name: str, run_id: int) -> Table:
        return Table(f"{self.lake.path(table_name)}/run={run_id}")

    def _committed_runs(self) -> int:
        folder = self.lake.path("totals")
        files.make_folder(self.spark, folder)
        run_count = sum(
            name.startswith("run=")
            for name in files.list_child_names(self.spark, folder)
        )
        uncommitted = run_count and not files.exists(
            self.spark, f"{folder}/run={run_count - 1}/_SUCCESS"
        )
        return run_count - uncommitted

    def _finish_last_run(self) -> None:
        run_count = self._committed_runs()
        done_marker = f"{self._of_run('totals', run_count - 1).path}/_done"
        if run_count and not files.exists(self.spark, done_marker):
            Table(self.lake.path("recent")).replace(
                self._windows("staying"), "window_date"
            )
            files.make_folder(self.spark, done_marker)


def _aggregate_daily_totals(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_date", "client_id").agg(
        count("*").alias("rows"),
        F.min(WINDOW_START).alias("oldest"),
        *(F.sum(finite_or_null(name)).alias(f"{name}_sum") for name in MEAN_COLUMNS),
        *(count(finite_or_null(name)).alias(f"{name}_count") for name in MEAN_COLUMNS),
        F.sum("anomaly_count").alias("total_anomalies"),
        F.sum("reading_count").alias("total_readings"),
    )


def apply_retention(
    silver: DataFrame,
    lake: Lake,
    days_to_keep: int = DAYS_TO_KEEP,
    run_date: date | None = None,
) -> DataFrame:
    """Sync the Silver copy, archive expired windows, overwrite Gold and return the summary."""
    retention = RetentionManager(silver.sparkSession, lake)
    retention.take_in(silver)
    retention.retire(days_to_keep, run_date)
    summary = materialize(retention.summary())
    gold = summary.drop("kept_count", "archived_count", "oldest_kept")
    lake.gold.replace(gold.withColumn("computed_at", current_timestamp()))
    return summary
