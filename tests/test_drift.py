"""Test drift detection: edge cases, shuffle volume and partition sizing."""

from __future__ import annotations

import math
import re
import sys
from random import Random

import pytest

from linkgauge.reports import drift
from linkgauge.session import with_settings
from tests.build import INF, NAN, silver, window
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    count_shuffle_records,
    to_sorted_tuples,
)

RECENT_MINUTES = 60


def run_drift_with_partitions(num_partitions: int, spark, rows):
    """Compute drift. With one shuffle partition no client counts as skewed, so none is split."""
    with with_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return drift.drift_by_client(silver(spark, rows))


@pytest.mark.parametrize("tasks", [1, 8])
def test_drift_counts_duplicates_and_null_clients_but_not_null_timestamps(spark, tasks):
    def make_latency_rows(client, minute, *values) -> list[dict]:
        return [window(minute, value, None, NAN, client=client) for value in values]

    rows = make_latency_rows(None, 0, 1.0, 1.0, 2.0, 3.0, INF) + make_latency_rows(
        None, RECENT_MINUTES, 2.0, 4.0, None
    )
    rows += make_latency_rows("", 0, *[-0.0] * 6) + make_latency_rows(
        "", RECENT_MINUTES, 0.0
    )
    rows += make_latency_rows("gone", 0, 7.0) + make_latency_rows("unmeasured", 0, NAN)
    null_time_rows = make_latency_rows(None, 0, 0.5, 2.5) + make_latency_rows(
        "timeless", 0, 1.0
    )
    rows += [row | {"time_window": None} for row in null_time_rows]
    assert to_sorted_tuples(run_drift_with_partitions(tasks, spark, rows)) == [
        (None, "latency", 4, 2, 1.75, 3.0, 0.5),
        ("", "latency", 6, 1, 0.0, 0.0, 0.0),
        ("gone", "latency", 1, 0, 7.0, None, None),
        ("timeless", "latency", None, None, None, None, None),
    ]


def test_splitting_skewed_clients_preserves_drift_distance(spark, monkeypatch):
    rng = Random(5)
    boundary_values = [
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1.0,
        math.nextafter(1.0, INF),
        sys.float_info.max,
    ]
    rows = [
        window(
            n % 200,
            rng.gauss(20, 5),
            rng.choice(boundary_values),
            float(n % 7),
            client=client,
        )
        for n, client in enumerate(
            rng.choices(["large", None, "small"], [10, 5, 1], k=800)
        )
    ]
    mean_columns = ("history_mean", "recent_mean")
    split_df, unsplit_df = (
        run_drift_with_partitions(tasks, spark, rows).drop(*mean_columns)
        for tasks in (8, 1)
    )
    assert_same_rows(split_df, unsplit_df, tolerance=0)


@pytest.mark.parametrize(
    ("clients", "records_per_row"), [(20, 1), (1, 3)], ids=["small", "large"]
)
def test_each_value_is_shuffled_once(spark, clients, records_per_row):
    rows = [
        window(n, n + 0.1, n + 0.2, n + 0.3, client=f"c{n % clients}")
        for n in range(2000)
    ]
    shuffle_records = count_shuffle_records(drift.drift_by_client(silver(spark, rows)))
    assert shuffle_records < 1.1 * records_per_row * len(rows)


def test_duplicates_of_a_frequent_value_are_not_shuffled(spark):
    rows = [window(n) for n in range(2000)] + [window(n, float(n)) for n in range(100)]
    assert count_shuffle_records(drift.drift_by_client(silver(spark, rows))) < 200


@pytest.mark.parametrize(("rows", "tasks"), [(100, 10), (400, 40)])
def test_sort_partition_count_scales_with_row_count(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(drift, "ROWS_PER_TASK", 10)
    plan = get_query_plan(
        drift.drift_by_client(silver(spark, map(window, range(rows))))
    )
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == [str(tasks)] * 2
