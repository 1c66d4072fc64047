"""Silver layer maintenance: backfill, repair from Bronze, compaction and rollups."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    histogram_numeric,
    isnull,
    lit,
    unix_date,
    when,
    xxhash64,
)

from linkgauge.layers.silver import (
    deduplicate_windows,
    build_rollups,
    aggregate_window_kpis,
    with_window_date,
)
from linkgauge.operators.joins import has_hot_key, lookup_join, null_safe_join
from linkgauge.operators.sorting import balanced_range_sort
from linkgauge.schema import SILVER_KEY, SILVER_VALUES
from linkgauge.sources import files
from linkgauge.sources.scratch import materialize, scratch_scope
from linkgauge.sources.tables import Table


def write_windows(
    windows: DataFrame, target: Table, since: date | None = None
) -> DataFrame:
    """Overwrite the target with the windows, partitioned by date, and return the stored rows.

    If ``since`` is set, ``windows`` must hold the rows from that date on, and earlier partitions
    are unchanged. Sorting produces one file for a small date partition, spreads a large one across
    many writers, and enables data skipping for client filters. ``windows`` must not be read from
    the target, because the overwrite would destroy its input.
    """
    return _write_partitions(
        _cluster_by_date_and_key(with_window_date(windows)), target, since
    )


def _cluster_by_date_and_key(windows: DataFrame) -> DataFrame:
    return balanced_range_sort(windows, "window_date", *SILVER_KEY)


def _write_partitions(
    clustered: DataFrame, target: Table, since: date | None
) -> DataFrame:
    target_path = files.qualify_path(clustered.sparkSession, target.path)
    if any(
        files.is_under_folder(input_file, target_path)
        for input_file in clustered.inputFiles()
    ):
        raise ValueError(
            f"cannot replace {target.path} with rows that are read from it"
        )
    if since is None:
        return target.replace(clustered, "window_date")
    target.replace_partitions(clustered, "window_date")
    stored = target.read_or_empty(clustered.sparkSession, clustered.schema)
    return stored.filter(col("window_date") >= since)


def backfill_silver(readings: DataFrame, target: Table) -> DataFrame:
    """Rebuild all windows from Bronze, including late-arriving readings dropped by the stream."""
    return write_windows(aggregate_window_kpis(readings), target).drop("window_date")


def repair_silver(
    silver: DataFrame, readings: DataFrame, target: Table, since: date | None = None
) -> DataFrame:
    """Sync a copy of Silver in ``target``, upserting windows recomputed from Bronze.

    Missing windows are inserted. An existing window is replaced only if its reading count in Bronze
    exceeds that of every stored row for it. Returns the full target table with a ``merge_action``
    per row: ``inserted``, ``replaced`` or ``kept``.

    Each date partition is derived solely from Silver and Bronze and is rewritten only if the target
    differs. The job is therefore safe to rerun after Silver has changed or a previous run was
    interrupted. If ``since`` is set, earlier partitions are unchanged.
    """
    spark = silver.sparkSession
    date_col = col("window_date")
    in_scope = lit(True) if since is None else date_col >= since
    windows = with_window_date(silver.select(*SILVER_KEY, *SILVER_VALUES)).filter(
        in_scope
    )
    with scratch_scope():
        merged = _upsert_windows(
            windows, with_window_date(aggregate_window_kpis(readings)).filter(in_scope)
        )
        stored_checksums = _checksums_by_date(
            target.read_or_empty(spark, merged.schema).filter(in_scope)
        )
        merged_checksums = _checksums_by_date(merged) if stored_checksums else {}
        if not stored_checksums or stored_checksums.keys() - merged_checksums.keys():
            _write_partitions(_cluster_by_date_and_key(merged), target, since)
        elif stale_dates := [
            day
            for day, checksum in merged_checksums.items()
            if checksum != stored_checksums.get(day)
        ]:
            _write_partitions(
                _cluster_by_date_and_key(merged.filter(date_col.isin(stale_dates))),
                target,
                min(stale_dates),
            )
    return target.read_or_empty(spark, merged.schema).drop("window_date")


def _upsert_windows(windows: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Upsert the recomputed windows, joining only the dates present in Bronze."""
    recomputed = materialize(recomputed)
    bronze_dates = [
        row[0] for row in recomputed.select("window_date").distinct().collect()
    ]
    is_bronze_date = col("window_date").isin(bronze_dates)
    stored_count = col("stored_count")
    candidates = windows.filter(is_bronze_date)
    max_counts = candidates.groupBy(*SILVER_KEY).agg(
        F.max("reading_count").alias("stored_count")
    )
    action = when(stored_count.isNull(), "inserted").when(
        col("reading_count") > stored_count, "replaced"
    )
    changes = materialize(
        null_safe_join(recomputed, max_counts, SILVER_KEY, "left")
        .filter(action.isNotNull())
        .select(*recomputed.columns, action.alias("merge_action"))
    )
    unmatched = lookup_join(
        candidates, changes.select(*SILVER_KEY), SILVER_KEY, "left_anti"
    )
    unchanged = (
        windows.filter(~is_bronze_date)
        .union(unmatched)
        .withColumn("merge_action", lit("kept"))
    )
    return unchanged.unionByName(changes)


def _checksums_by_date(merged: DataFrame) -> dict[date, int]:
    """Return an order-independent checksum of the rows for each date."""
    columns = (*SILVER_KEY, *SILVER_VALUES, "merge_action")
    checksum = F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(38, 0)"))
    return dict(merged.groupBy("window_date").agg(checksum).collect())


def compact_silver(
    silver: DataFrame, target: Table, since: date | None = None
) -> DataFrame:
    """Deduplicate Silver, compact its files and return before and after row counts per date.

    Deduplication, file layout and the duplicate key count share a single range shuffle. Only hot
    keys are deduplicated before that shuffle. To compact only recent dates, pass the same ``since``
    that was used to read ``silver``.
    """
    windows = with_window_date(silver.select(*SILVER_KEY, *SILVER_VALUES))
    rows_before = dict(windows.groupBy("window_date").count().collect())
    observation = Observation()
    observed = each_window_once(windows).observe(
        observation, _count_duplicates_by_date(len(rows_before))
    )
    clustered = observed.drop("copies").sortWithinPartitions("window_date", *SILVER_KEY)
    stats_after = (
        _write_partitions(clustered, target, since)
        .groupBy("window_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.sum("reading_count").alias("total_readings"),
        )
    )
    duplicate_key_counts = Counter()
    for day, key_count in rows_before and observation.get["bins"] or ():
        duplicate_key_counts[date(1970, 1, 1) + timedelta(round(day))] += int(key_count)
    stats_before = silver.sparkSession.createDataFrame(
        [(day, count, duplicate_key_counts[day]) for day, count in rows_before.items()],
        "window_date date, rows_before long, repeated_keys long",
    )
    return stats_before.join(stats_after, "window_date", "left").select(
        "window_date", "rows_before", "rows_after", "repeated_keys", "total_readings"
    )


def each_window_once(windows: DataFrame) -> DataFrame:
    """Deduplicate windows, keeping the row with the most readings for each key.

    The result is range-partitioned by date and key, with each key's input row count in ``copies``.
    """
    df = windows.withColumn("copies", lit(1))
    is_hot_key = has_hot_key(windows, SILVER_KEY)
    deskewed = df.filter(~is_hot_key).unionByName(
        deduplicate_windows(df.filter(is_hot_key))
    )
    return deduplicate_windows(deskewed.repartitionByRange("window_date", *SILVER_KEY))


def _count_duplicates_by_date(date_count: int) -> Column:
    """Return a histogram aggregate that counts duplicate keys per date.

    Observations do not support grouping, but a histogram with a bin per date gives exact counts.
    """
    epoch_day = when(col("copies") > 1, unix_date("window_date").cast("double"))
    return histogram_numeric(epoch_day, lit(date_count + 2)).alias("bins")


def rebuild_rollups(silver: DataFrame, target: Table) -> DataFrame:
    """Overwrite and return the hourly and daily KPIs, partitioned by grain."""
    return target.replace(build_rollups(silver), "grain")
