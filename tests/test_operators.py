"""Test generic operators against reference results, including skew and large-input code paths."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from linkgauge.operators import joins
from linkgauge.operators.components import connected_components
from linkgauge.operators.frames import with_rolling_windows
from linkgauge.operators.joins import join_group_stats, estimate_broadcast_bytes, salt
from linkgauge.operators.numbering import add_row_numbers_by_time, add_row_numbers
from linkgauge.operators.quantiles import exact_quantiles
from linkgauge.operators.rules import RULE_SCHEMA, find_rule_violations
from linkgauge.operators.runs import (
    find_presence_runs,
    merge_consecutive_minutes,
    find_event_gaps,
)
from linkgauge.session import with_settings
from tests.build import NAN, at
from tests.compare import assert_same_rows, to_records, to_sorted_tuples

# Disable AQE coalescing so small test data spans multiple partitions, as large data would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    "bounds", [(10_000, 1), (100, 2), (100, 99)], ids=["all", "hot", "none"]
)
def test_join_group_stats_enriches_every_row_for_each_join_strategy(
    spark, monkeypatch, bounds
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", bounds[0])
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", bounds[1])
    keys = ["hot"] * 40 + [None] * 3 + list("abcabd")
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    stats_df = df.groupBy("key").count()
    joined_df = join_group_stats(df, stats_df, ["key"])
    assert to_sorted_tuples(joined_df) == [
        (row_id, key, keys.count(key)) for row_id, key in enumerate(keys)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skewed_lookup_join_matches_null_safe_join(spark, cluster_paths, how):
    keys = ["hot"] * 40 + ["unmatched"] * 20 + [None] * 9 + list("abcabd")
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key string")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4)], ["key", "n"]
    )
    expected_df = joins.null_safe_join(df, lookup_df, ["key"], how)
    assert_same_rows(joins.lookup_join(df, lookup_df, ["key"], how), expected_df)


def test_skewed_lookup_join_matches_int_and_bigint_keys(spark, cluster_paths):
    df = spark.range(50).selectExpr("id", "1L AS key")
    lookup_df = spark.sql("SELECT 1 AS key")
    assert joins.lookup_join(df, lookup_df, ["key"]).count() == 50


def test_broadcast_size_estimate_includes_string_bytes(spark):
    df = spark.createDataFrame([("é" * 5000, 1), (None, 2)], "key string, n int")
    assert 10_000 < df.agg(estimate_broadcast_bytes(df)).first()[0] < 10_200


def test_salt_distributes_duplicate_rows_across_buckets(spark):
    duplicates_df = spark.range(0, 6400, numPartitions=64).select(
        lit("same").alias("value")
    )
    bucket_counts_df = duplicates_df.groupBy(salt(duplicates_df, 4)).count()
    assert max(row["count"] for row in to_records(bucket_counts_df)) < 3200


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rows_are_numbered_across_partitions(spark, keys):
    rng = Random(1)
    data = [
        (rng.choice(["hot", "hot", "a", None]), rng.randint(0, 50)) for _ in range(600)
    ]
    df = spark.createDataFrame(data + [("hot", None)] * 300, "key string, value int")
    order_by = [desc_nulls_last("value"), "key"]
    expected = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
    )
    with with_settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            add_row_numbers(df, order_by, "n", keys), df.withColumn("n", expected)
        )


def test_rows_are_numbered_by_time_across_days(spark):
    data = [
        (key, at(minute)) for key in ("a", None) for minute in range(-3000, 3000, 700)
    ]
    df = spark.createDataFrame(data, "key string, time timestamp")
    expected = (
        row_number().over(Window.partitionBy("key").orderBy("time")).cast("bigint")
    )
    assert_same_rows(
        add_row_numbers_by_time(df, ["key"], "time", "n"), df.withColumn("n", expected)
    )


@pytest.mark.parametrize("max_exact_values", [5, 400, 10**6])
def test_quantiles_are_exact_for_any_distribution(spark, max_exact_values):
    rng = np.random.default_rng(2)
    groups = {
        "smooth": rng.normal(size=9001),
        "heavy tails": rng.standard_cauchy(4000) ** 5,
        "mostly tied": np.where(rng.random(5000) < 0.9, 7.0, rng.normal(7, 1, 5000)),
        "two values": np.repeat([1.0, 2.0], 1500),
        "crowded": np.append(1 + rng.random(3000) * 1e-12, [-1e300, 1e300]),
        "constant": np.full(500, 3.5),
        "single": np.array([4.0]),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }
    data = [(key, float(value)) for key, values in groups.items() for value in values]
    data += [("smooth", None)] * 100 + [("only nulls", None)] * 20
    df = spark.createDataFrame(data, "key string, value double").repartition(7)
    quantiles = {
        "least": 0.0,
        "lower": 0.25,
        "median": 0.5,
        "tail": 0.95,
        "greatest": 1.0,
    }

    result_df = exact_quantiles(df, ["key"], "value", quantiles, max_exact_values)
    actual = {row["key"]: row for row in to_records(result_df)}
    assert actual.pop("only nulls")["median"] is None
    for key, values in groups.items():
        assert actual[key]["value_count"] == len(values)
        expected = np.quantile(values, list(quantiles.values()))
        assert [actual[key][name] for name in quantiles] == pytest.approx(
            expected, rel=2e-15, abs=0
        )


def test_exact_quantiles_without_grouping_keys(spark):
    df = spark.range(20_001).select((col("id") * col("id")).alias("value"))
    result_df = exact_quantiles(df, [], "value", {"tail": 0.95}, max_exact_values=10)
    assert to_sorted_tuples(result_df, "value_count", "tail") == [(20_001, 19_000.0**2)]


@pytest.mark.parametrize("across_gaps", [False, True])
def test_runs_merge_across_day_boundaries(spark, across_gaps):
    rng = Random(3)
    near_midnight = [
        day * 1440 + offset for day in range(-2, 4) for offset in range(-6, 7)
    ]
    series = {
        key: [
            (minute, rng.choice("xxxy"))
            for minute in near_midnight
            if rng.random() < 0.8
        ]
        for key in "abcdef"
    }
    series["for days"] = [(minute, "x") for minute in range(-100, 3000)]
    series["one piece a day"] = [(0, "x"), (1500, "x"), (3000, "y"), (4500, "x")]

    expected = []
    for key, points in series.items():
        runs = [[points[0]]]
        for (prev_minute, prev_label), (minute, label) in pairwise(points):
            if label != prev_label or not (across_gaps or minute == prev_minute + 1):
                runs.append([])
            runs[-1].append((minute, label))
        for run, next_run in zip(runs, [*runs[1:], [(None,)]]):
            expected.append(
                (key, run[0][0], run[-1][0], run[0][1], len(run), next_run[0][0])
            )

    data = [(key, *point) for key, points in series.items() for point in points]
    minutes_df = spark.createDataFrame(data, "key string, minute bigint, state string")
    runs_df = merge_consecutive_minutes(
        minutes_df, ["key"], label="state", across_gaps=across_gaps
    )
    columns = ("key", "first", "last", "state", "length", "next_first")
    assert to_sorted_tuples(runs_df, *columns) == sorted(expected)


def test_presence_runs_match_runs_of_deduplicated_minutes(spark):
    rng = Random(5)
    data = [("full", minute) for minute in range(-1500, 1500)]
    data += [(rng.choice(["a", "a", None]), rng.randint(-200, 200)) for _ in range(900)]
    df = spark.createDataFrame(data, "key string, minute bigint")
    expected_df = merge_consecutive_minutes(df.distinct(), ["key"])
    assert_same_rows(
        find_presence_runs(df, ["key"]).select(expected_df.columns), expected_df
    )


def test_find_event_gaps_excludes_gap_equal_to_threshold(spark):
    timestamps = [at(-9), at(-4), at(1), at(1), at(6, 1e-6), at(7), at(3000)]
    events_df = spark.createDataFrame(
        [("a", ts) for ts in timestamps], "key string, time timestamp"
    )
    gaps_df = find_event_gaps(events_df, ["key"], "time", timedelta(minutes=5))
    assert to_sorted_tuples(gaps_df, "last_seen", "next_seen") == [
        (at(1), at(6, 1e-6)),
        (at(7), at(3000)),
        (at(3000), None),
    ]


def test_rolling_windows_span_day_boundaries(spark):
    minutes_df = spark.range(-2000, 2000, 7).toDF("minute").withColumn("key", lit("a"))

    def rolling_sum(window_spec):
        return {"total": F.sum("minute").over(window_spec.rangeBetween(-30, 20))}

    expected_df = minutes_df.withColumns(
        rolling_sum(Window.partitionBy("key").orderBy("minute"))
    )
    assert_same_rows(
        with_rolling_windows(minutes_df, ["key"], rolling_sum, back=30, ahead=20),
        expected_df,
    )


@pytest.mark.parametrize("hub_degree", [100_000, 3])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, hub_degree
):
    monkeypatch.setattr(joins, "MAX_ROWS_PER_KEY", hub_degree)
    rng = Random(4)
    chain = rng.sample(range(150), 150)
    graphs = {
        "chain": list(pairwise(chain)),
        "star": [(99, leaf) for leaf in range(99)] + [(500, 500)],
        "random": [(rng.randrange(200), rng.randrange(200)) for _ in range(110)],
    }
    expected = []
    for name, edges in graphs.items():
        components = defaultdict(set)
        for src, dst in edges:
            merged = components[src] | components[dst] | {src, dst}
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (name, node, min(nodes))
            for node, nodes in components.items()
            if len(nodes) > 1
        ]

    data = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = spark.createDataFrame(data, "graph string, node int, other int")
    assert to_sorted_tuples(connected_components(edges, ["graph"])) == sorted(expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_rule_violations_use_strict_comparisons_on_finite_values(
    spark, max_broadcast_bytes
):
    measurements = [("latency", value) for value in (9.0, 10.0, 11.0, NAN, None)]
    metrics_df = spark.createDataFrame(measurements, "metric string, value double")
    rules = [(1, "above", 10.0), (2, "below", 10.0), (3, "below", NAN)]
    rules_df = spark.createDataFrame(
        [(rule_id, "latency", *spec) for rule_id, *spec in rules], RULE_SCHEMA
    )
    violations_df = find_rule_violations(
        metrics_df, rules_df, "value", max_broadcast_bytes
    )
    assert to_sorted_tuples(violations_df, "rule_id", "value") == [(1, 11.0), (2, 9.0)]
