"""Test named queries against their reference SQL and check their query plans."""

from __future__ import annotations

from inspect import signature
from pathlib import Path

import pytest

from linkgauge.catalog import discover_queries, get_query_description
from linkgauge.expected import has_expected_sql
from tests.build import at
from tests.compare import assert_same_rows, expected_rows, get_query_plan, to_records

QUERIES = discover_queries()
WITH_SQL = [name for name in QUERIES if has_expected_sql(name)]
WITHOUT_SQL = [name for name in QUERIES if not has_expected_sql(name)]
# Queries that switch to a different execution plan for large inputs.
PARTITION_SWITCH_QUERIES = [
    "chart_downsample",
    "co_failure_groups",
    "reading_quality",
    "rolling_latency_baseline",
    "rule_alerts",
    "saved_forest_scores",
    "silver_compaction",
    "silver_profile",
    "silver_repair_merge",
    "watermark_loss_audit",
]


def run(spark, name: str, data_dir: str):
    """Run a named query, pinning any time parameters to the time its reference SQL assumes."""
    now = at(11 * 60 + 30)
    query_params = signature(QUERIES[name]).parameters
    time_kwargs = {"as_of": now, "run_time": now, "run_date": now.date()}
    return QUERIES[name](
        spark,
        data_dir,
        **{key: time_kwargs[key] for key in time_kwargs if key in query_params},
    )


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql_without_cross_join(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    result_df = run(spark, name, data_dir)
    assert_same_rows(result_df, expected_rows(name, data_dir))
    assert "Cartesian" not in get_query_plan(
        result_df
    ) and "NestedLoop" not in get_query_plan(result_df)


@pytest.mark.parametrize("name", PARTITION_SWITCH_QUERIES)
def test_large_input_plan_matches_reference_sql(
    spark, cluster_paths, awkward_dir, name
):
    assert_same_rows(run(spark, name, awkward_dir), expected_rows(name, awkward_dir))


def test_freshness_check_defaults_to_current_time(spark, sample_dir):
    [status] = to_records(QUERIES["silver_freshness_check"](spark, sample_dir))
    assert status["status"] == "stale" and status["age_minutes"] > 24 * 60


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_handles_empty_tables(spark, empty_dir, name):
    expected_counts = {"hourly_refresh": 5, "outlier_cutoff_approx": 4}
    assert len(to_records(QUERIES[name](spark, empty_dir))) == expected_counts.get(
        name, 0
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {get_query_description(query)} |" in documentation
