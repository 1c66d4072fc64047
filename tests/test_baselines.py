"""Test latency baselines: edge cases, skewed devices and shuffle volume."""

from __future__ import annotations

import pytest

from linkgauge.operators.frames import has_skewed_day
from linkgauge.reports.supervision import latency_baselines
from tests.build import INF, NAN, at, silver, window
from tests.compare import (
    assert_same_rows,
    get_query_plan,
    count_shuffle_records,
    to_sorted_tuples,
)


@pytest.mark.parametrize("crowded", [False, True])
def test_baselines_count_duplicates_span_midnight_and_skip_invalid_rows(
    spark, request, crowded
):
    if crowded:
        request.getfixturevalue("cluster_paths")
    rows = [
        window(-1, 10.0),
        window(-1, 10.0),
        window(-1, 40.0, client=None),
        window(0, 20.0),
    ]
    rows += [
        window(29, 50.0),
        window(30, 5.0),
        window(0, 1.0, device=""),
        window(1, device=""),
    ]
    rows += [window(-2, latency) for latency in (None, NAN, INF)]
    rows += [window(-2, device=None), window(-2) | {"time_window": None}]
    assert to_sorted_tuples(
        latency_baselines(silver(spark, rows), min_rows=4, deviations=2.0)
    ) == [
        ("", at(0), 1.0, 0, None, None, False),
        ("", at(1), 20.0, 1, 1.0, None, False),
        *(
            ("d", at(-1), latency, 0, None, None, False)
            for latency in (10.0, 10.0, 40.0)
        ),
        ("d", at(0), 20.0, 3, 20.0, pytest.approx(300**0.5), False),
        ("d", at(29), 50.0, 4, 20.0, pytest.approx(200**0.5), True),
        ("d", at(30), 5.0, 2, 35.0, pytest.approx(450**0.5), False),
    ]


def test_rows_are_shuffled_once(spark):
    rows = [window(n % 900, float(n), device=f"d{n % 3}") for n in range(1000)]
    assert count_shuffle_records(latency_baselines(silver(spark, rows))) == len(rows)


def test_only_skew_path_uses_a_join_and_baselines_match(spark, request):
    rows = [window(n % 70 - 35, n * 0.37 % 11) for n in range(300)]
    rows += [window(n, device="quiet") for n in range(3)]
    default_path_df = latency_baselines(silver(spark, rows))
    request.getfixturevalue("cluster_paths")
    skew_path_df = latency_baselines(silver(spark, rows))
    assert "Join" not in get_query_plan(default_path_df) and "Join" in get_query_plan(
        skew_path_df
    )
    assert_same_rows(skew_path_df, default_path_df)


def test_skew_detection_flags_high_volume_days_but_not_long_histories(spark):
    range_df = spark.range(200_000)
    df = (
        range_df.selectExpr("'long history' AS key", "id AS minute")
        .union(range_df.selectExpr("'flooded day'", "id % 1440"))
        .union(range_df.selectExpr("'repeated row'", "7"))
    )
    skewed_keys_df = df.filter(has_skewed_day(df, ["key"])).select("key").distinct()
    assert to_sorted_tuples(skewed_keys_df) == [("flooded day",), ("repeated row",)]
