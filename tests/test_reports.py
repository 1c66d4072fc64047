"""Test reports against hand-computed results, and check parameters and approximation bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from linkgauge.functions.numeric import is_finite
from linkgauge.layers.gold import client_summary, summarise_devices
from linkgauge.layers.silver import aggregate_window_kpis
from linkgauge.reports import fleet, outages, overview, quality, queries, supervision
from linkgauge.reports.freshness import (
    GOLD_FRESHNESS_POLICY,
    SILVER_FRESHNESS_POLICY,
    check_layer_freshness,
)
from linkgauge.sources.dataset import Dataset
from tests.build import NAN, at, make_dataframe, reading, silver, window
from tests.compare import get_query_plan, to_sorted_tuples


def test_window_means_skip_missing_values_but_count_their_rows(spark):
    readings = [
        reading(at(0), 10.0, label=True),
        reading(at(0, 1), NAN, label=None),
        reading(at(0, 59.999999), 30.0),
        reading(at(1), None, label=None),
        reading(None, arrived=at(0)),
    ]
    windows_df = aggregate_window_kpis(
        make_dataframe(spark, "bronze_readings", readings)
    )
    actual = to_sorted_tuples(
        windows_df, "time_window.start", "avg_latency", "anomaly_count", "reading_count"
    )
    assert actual == [(at(0), 20.0, 1, 3), (at(1), None, None, 1)]


def test_client_means_are_unweighted_and_round_half_away_from_zero(spark):
    rows = [window(0, 10.0, 0.125, -1.005), window(1, 20.0, 0.125, -1.005, readings=3)]
    assert to_sorted_tuples(client_summary(silver(spark, rows))) == [
        ("c", 15.0, 0.13, -1.01, 0, 4)
    ]


def test_device_means_round_half_to_even(spark):
    rows = [window(0, 0.25, 0.35, 0.45, anomalies=None)]
    assert to_sorted_tuples(supervision.device_statistics(silver(spark, rows))) == [
        ("d", 0.2, 0.4, 0.4, 0)
    ]


def test_throughput_shares_are_null_when_total_is_zero(spark):
    rows = [
        window(0, throughput=value, client=str(value)) for value in (0.1, 0.2, -0.3)
    ]
    shares_df = overview.throughput_shares(client_summary(silver(spark, rows)))
    assert to_sorted_tuples(shares_df, "share_pct") == [(None,)] * 3


def test_device_is_attributed_to_its_first_client(spark):
    rows = [window(0, client="b"), window(0, client=None), window(1, client="a")]
    rows += [window(0, device="orphan", client=None), window(1, device="orphan")]
    devices_df = summarise_devices(silver(spark, rows))
    assert to_sorted_tuples(devices_df, "device_id", "client_id") == [
        ("d", "b"),
        ("orphan", None),
    ]


def test_quartiles_are_interpolated(spark):
    rows = [window(0, latency) for latency in (1.0, 2.0, 3.0, 10.0, NAN)]
    profile_df = quality.profile_numeric_columns(silver(spark, rows)).filter(
        "column_name = 'avg_latency'"
    )
    assert to_sorted_tuples(
        profile_df, "row_count", "value_count", "p25", "p50", "p75"
    ) == [(5, 4, 1.75, 2.5, 4.75)]


def test_constant_baseline_has_zero_stddev(spark):
    rows = [window(minute // 2, 30000.1) for minute in range(25)] + [
        window(13, 30000.100001)
    ]
    baselines_df = supervision.latency_baselines(silver(spark, rows)).filter(
        "baseline_count >= 10"
    )
    assert set(
        to_sorted_tuples(baselines_df, "avg_latency", "baseline_stddev", "is_spike")
    ) == {
        (30000.1, 0.0, False),
        (30000.100001, 0.0, True),
    }


def test_co_failing_devices_are_grouped_transitively(spark):
    outage_starts = {"a": [0], "b": [0, 10], "c": [10, 20], "d": [20], "offset": [1]}
    rows = [
        window(start + minute, 500.0, device=device)
        for device, starts in outage_starts.items()
        for start in starts
        for minute in range(3)
    ]
    rows += [
        window(minute, 500.0, device="foreign", client="other") for minute in range(3)
    ]
    groups_df = outages.find_co_failing_devices(silver(spark, rows))
    assert to_sorted_tuples(groups_df) == [("c", device, "a", 4) for device in "abcd"]


@pytest.mark.parametrize(
    ("watch", "as_of", "status"),
    [
        (SILVER_FRESHNESS_POLICY, at(-1), "fresh"),
        (SILVER_FRESHNESS_POLICY, at(5), "fresh"),
        (SILVER_FRESHNESS_POLICY, at(5, 1e-6), "stale"),
        (GOLD_FRESHNESS_POLICY, at(0), "missing"),
    ],
)
def test_layer_freshness_threshold_is_inclusive(spark, watch, as_of, status):
    objects = [
        ("kpi-windows/a", "silver", at(0), 0),
        ("kpi-windows-old/a", "silver", at(5), 1),
    ]
    listing_df = make_dataframe(spark, "store_objects", objects)
    assert to_sorted_tuples(
        check_layer_freshness(listing_df, watch, as_of), "status"
    ) == [(status,)]


@pytest.mark.parametrize(
    "query",
    [
        queries.fleet_overview,
        queries.throughput_share,
        queries.device_stats,
        queries.outlier_summary,
        queries.outlier_detail,
        queries.outlier_scatter,
        queries.forecast_alert_summary,
        queries.forecast_series,
    ],
)
def test_client_filter_is_pushed_down_to_scan(spark, awkward_dir, query):
    plan = get_query_plan(query(spark, awkward_dir, client="acme"))
    assert plan.count("EqualTo(client_id,acme)") == plan.count("PushedFilters")
    assert "Python" not in plan and "Arrow" not in plan


def test_reports_filter_by_exact_client_id(spark, awkward_dir):
    share_df = queries.throughput_share(spark, awkward_dir, client="")
    assert to_sorted_tuples(share_df, "client_id", "share_pct") == [
        ("", pytest.approx(100))
    ]
    ranking_df = queries.availability_ranking(spark, awkward_dir, client="Acme")
    assert to_sorted_tuples(ranking_df, "rank_no", "client_id") == [(1, "Acme")]
    assert queries.outliers_by_device(spark, awkward_dir, client="nobody").isEmpty()
    series_df = queries.client_metric_series(
        spark, awkward_dir, "acme ", "avg_throughput"
    )
    assert set(to_sorted_tuples(series_df, "client_id")) == {("acme ",)}


def test_metric_series_includes_all_clients_when_requested(spark, awkward_dir):
    expected_count = (
        Dataset(spark, awkward_dir).silver.filter("device_id IS NOT NULL").count()
    )
    series_df = queries.client_metric_series(spark, awkward_dir, all_clients=True)
    assert (
        len(set(to_sorted_tuples(series_df, "device_id", "seq_no"))) == expected_count
    )


@pytest.mark.parametrize(
    "query", [queries.client_metric_series, queries.forecast_series]
)
def test_unknown_metric_raises_value_error(spark, awkward_dir, query):
    with pytest.raises(ValueError, match="unknown metric"):
        query(spark, awkward_dir, metric="device_id")


def test_device_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    rows = [window(n % 1500, device=f"d{n}", anomalies=n % 4) for n in range(30_000)]
    rows += [window(-1, device=device) for device in ("", " ", "a", "A", None)]
    silver_df = silver(spark, rows)
    estimates_df = fleet.estimate_active_devices(silver_df)

    flags_by_period = defaultdict(list)
    for row in rows[:-1]:
        hour = row["time_window"]["start"].replace(minute=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            flags_by_period[period].append(row["anomaly_count"] > 0)
    actual = {row[:2]: row[2:] for row in to_sorted_tuples(estimates_df)}
    assert actual.keys() == flags_by_period.keys()
    assert actual["day", at(-1440)] == (4, 4, 0)
    for period, anomaly_flags in flags_by_period.items():
        assert actual[period][0] == len(anomaly_flags)
        assert actual[period][1:] == pytest.approx(
            (len(anomaly_flags), sum(anomaly_flags)), rel=0.05
        )

    estimates_with_duplicates_df = fleet.estimate_active_devices(
        silver_df.union(silver_df).repartition(5)
    )
    assert to_sorted_tuples(
        estimates_with_duplicates_df.drop("window_count")
    ) == to_sorted_tuples(estimates_df.drop("window_count"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_latency_percentiles_are_within_rank_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings_df = Dataset(spark, data_dir).readings.filter(is_finite("latency_ms"))
    latencies_by_client = defaultdict(list)
    for client, latency in to_sorted_tuples(readings_df, "client_id", "latency_ms"):
        latencies_by_client[client].append(latency)

    actual = to_sorted_tuples(queries.latency_percentiles_approx(spark, data_dir))
    assert len(actual) == len(latencies_by_client)
    for client, count, *percentiles in actual:
        latencies = latencies_by_client[client]
        assert count == len(latencies)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = bisect_left(latencies, value) + 1
            max_rank = bisect_right(latencies, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * count + 1)
                <= quantile * count
                <= max_rank + (0.001 * count + 1)
            )
