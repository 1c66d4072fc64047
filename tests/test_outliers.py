"""Test the isolation forest's structure and invariants, and compare its scores to a reference."""

from __future__ import annotations

import math
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, desc

from linkgauge.outliers import forest, queries, sampling
from linkgauge.outliers.detection import detect_outliers, detect_outliers_per_client
from linkgauge.outliers.forest import (
    ForestSettings,
    fit_forest,
    score_rows,
    score_within_groups,
)
from linkgauge.plans.queries import outlier_detection_job
from linkgauge.schema import MEAN_COLUMNS
from linkgauge.session import with_settings
from linkgauge.sources.dataset import Dataset
from tests.build import INF, NAN, silver, window
from tests.compare import (
    assert_same_rows,
    expected_rows,
    to_records,
    count_shuffle_records,
    to_sorted_tuples,
)


def compute_reference_scores(points: np.ndarray) -> np.ndarray:
    """Compute isolation forest scores as in the original paper, using an independent RNG."""
    rng = np.random.default_rng(99)
    sample_size = min(256, len(points))

    def average_path_length(n: int) -> float:
        return (
            n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        varying_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(varying_features):
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(varying_features)
        low = sample[:, feature].min()
        high = sample[:, feature].max()
        threshold = min(rng.uniform(low, high), np.nextafter(high, low))
        for compare in (np.less_equal, np.greater):
            child_indices = indices[compare(points[indices, feature], threshold)]
            accumulate_path_lengths(
                sample[compare(sample[:, feature], threshold)], child_indices, depth + 1
            )

    path_length_sums = np.zeros(len(points))
    for _ in range(100):
        accumulate_path_lengths(
            rng.choice(points, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_length_sums / 100 / average_path_length(sample_size))


def assert_scores_match_reference(scored_pdf) -> None:
    scores = scored_pdf["score"].to_numpy()
    assert (
        np.abs(
            scores - compute_reference_scores(scored_pdf[list(MEAN_COLUMNS)].to_numpy())
        ).mean()
        < 0.03
    )
    assert (scored_pdf["is_outlier"] == (scores > np.quantile(scores, 0.95))).all()
    assert (scored_pdf.groupby(list(MEAN_COLUMNS))["score"].nunique() == 1).all()


def make_fleet_windows(
    normal_count: int, faulty_count: int, client: str = "c"
) -> list[dict]:
    rng = np.random.default_rng(5)
    means_by_device = {
        "normal": rng.uniform((10, 50, 98), (50, 200, 100), (normal_count, 3)),
        "faulty": rng.uniform((150, 1, 60), (500, 20, 90), (faulty_count, 3)),
    }
    return [
        window(0, *means, device, client)
        for device, rows in means_by_device.items()
        for means in rows
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_outlier_job_returns_all_windows_and_scores_finite_ones(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = outlier_detection_job(spark, data_dir)
    assert_same_rows(
        result_df.drop("score", "is_outlier"), expected_rows("flat_windows", data_dir)
    )

    scored_pdf = result_df.toArrow().to_pandas()
    is_finite = np.isfinite(scored_pdf[list(MEAN_COLUMNS)]).all(axis=1)
    assert (
        scored_pdf["score"][~is_finite].isna().all()
        and not scored_pdf["is_outlier"][~is_finite].any()
    )
    assert_scores_match_reference(scored_pdf[is_finite])


def test_injected_outliers_are_flagged_regardless_of_row_order(spark):
    rows = make_fleet_windows(950, 50)
    result_df = detect_outliers(silver(spark, rows))
    flagged_devices = [
        device
        for (device,) in to_sorted_tuples(result_df.where("is_outlier"), "device_id")
    ]
    assert len(flagged_devices) == 50 and flagged_devices.count("faulty") >= 48
    assert_same_rows(
        detect_outliers(silver(spark, rows[::-1]).repartition(5)),
        result_df,
        tolerance=0,
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    rows = make_fleet_windows(38_000, 2_000) + [window(0, 400.0, 2.0, 65.0)] * 20_000
    assert_scores_match_reference(
        detect_outliers(silver(spark, rows)).toArrow().to_pandas()
    )


def make_feature_df(spark, row_count: int):
    feature_columns = (col("id").cast("double").alias(name) for name in MEAN_COLUMNS)
    return spark.range(row_count, numPartitions=8).select(*feature_columns)


def test_fit_forest_shuffle_size_does_not_grow_with_input(spark):
    small_count, large_count = (
        count_shuffle_records(fit_forest(make_feature_df(spark, n)))
        for n in (300_000, 3_000_000)
    )
    assert 25_600 < large_count < 1.25 * small_count < 150_000


def test_tree_samples_are_independent_and_uniform(spark):
    settings, row_count = ForestSettings(), 1_000_000
    sampling_df = forest.prepare_sampling_rows(
        make_feature_df(spark, row_count), [], settings
    )
    candidates = forest.sample_candidates(sampling_df, [], settings).toArrow()
    sample_indices = sampling.draw_samples(
        candidates, 100, 256, np.random.default_rng(1)
    )
    samples = candidates["avg_latency"].to_numpy()[sample_indices]
    assert all(len(set(sample)) == 256 for sample in samples)
    assert len(np.unique(samples)) == pytest.approx(
        row_count * (1 - (1 - 256 / row_count) ** 100), rel=0.005
    )
    assert np.histogram(samples, 10, (0, row_count))[0] == pytest.approx(2560, rel=0.08)


@pytest.mark.parametrize("copies", [1, 2, 300])
def test_identical_rows_are_not_flagged(spark, copies):
    rows = [window(0)] * copies + [window(1, value) for value in (None, NAN, INF)]
    actual = to_sorted_tuples(
        detect_outliers(silver(spark, rows)), "score", "is_outlier"
    )
    assert actual == [(None, False)] * 3 + [(pytest.approx(0.5), False)] * copies


@pytest.mark.parametrize("rows", [1, 5, 64, 3000])
def test_trees_satisfy_structural_invariants(spark, rows):
    data = [{**row, "avg_availability": 99.0} for row in make_fleet_windows(rows, 0)]
    nodes = {
        (n["tree_id"], n["node_id"]): n
        for n in to_records(fit_forest(silver(spark, data)))
    }
    sample_size = min(rows, 256)
    assert [nodes[tree_id, 1]["sample_count"] for tree_id in range(100)] == [
        sample_size
    ] * 100
    for (tree_id, node_id), node in nodes.items():
        assert node["node_depth"] == node_id.bit_length() - 1
        children = [nodes.get((tree_id, 2 * node_id + side)) for side in (0, 1)]
        if node["sample_count"] == 1 or node["node_depth"] == math.ceil(
            math.log2(sample_size)
        ):
            assert children == [None, None]
            assert {
                node[name] for name in ("feature", "low_value", "high_value", "cut")
            } == {None}
            continue
        assert node["feature"] in ("avg_latency", "avg_throughput")
        assert node["low_value"] <= node["cut"] < node["high_value"]
        assert sum(child["sample_count"] for child in children) == node["sample_count"]
        left, right = (
            child["feature"] == node["feature"] and child for child in children
        )
        assert not left or node["low_value"] == left["low_value"]
        assert not left or left["high_value"] <= node["cut"]
        assert not right or node["cut"] < right["low_value"]


def test_saved_forest_scores_match_freshly_fitted_forest(spark, awkward_dir, tmp_path):
    for _ in range(2):
        saved_forest_df = queries.isolation_forest_fit(
            spark, awkward_dir, str(tmp_path)
        )
    silver_df = Dataset(spark, awkward_dir).silver
    columns = [*MEAN_COLUMNS, "score"]
    expected_df = detect_outliers(silver_df).select(columns)
    assert_same_rows(
        score_rows(silver_df, saved_forest_df).select(columns), expected_df, tolerance=0
    )


def test_per_client_scores_are_independent_of_other_clients(spark, awkward_dir):
    result_df = queries.per_client_outliers(spark, awkward_dir)
    expected = expected_rows("complete_client_windows", awkward_dir)
    assert_same_rows(result_df.drop("score", "is_outlier"), expected)
    client_groups = result_df.toArrow().to_pandas().groupby("client_id")
    large_groups = [
        client_pdf for _, client_pdf in client_groups if len(client_pdf) >= 100
    ]
    assert len(large_groups) == 3
    for client_pdf in large_groups:
        assert_scores_match_reference(client_pdf)

    is_acme = col("client_id") == "acme"
    two_clients_df = (
        Dataset(spark, awkward_dir)
        .silver.where(is_acme)
        .union(silver(spark, [window(0)]))
    )
    rescored_df = detect_outliers_per_client(two_clients_df)
    assert_same_rows(rescored_df.where(is_acme), result_df.where(is_acme), tolerance=0)
    assert to_sorted_tuples(rescored_df.where(~is_acme), "score", "is_outlier") == [
        (0.5, False)
    ]


def test_sharding_large_client_preserves_scores(spark):
    duplicates = [window(0, client="one row many times")] * 2000
    df = silver(
        spark,
        make_fleet_windows(2900, 100, "large")
        + make_fleet_windows(40, 2, "small")
        + duplicates,
    )
    settings = ForestSettings(tree_count=10, sample_size=32)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        sharded_scores = score_within_groups(
            df, ["client_id"], settings, rows_per_shard=250
        ).toArrow()
    assert_same_rows(
        score_within_groups(df, ["client_id"], settings), sharded_scores, tolerance=0
    )

    large_client_df = df.where("client_id = 'large'")
    ungrouped_scores_df = score_rows(
        large_client_df, fit_forest(large_client_df, settings)
    )
    assert_same_rows(
        ungrouped_scores_df,
        sharded_scores.filter(pc.field("client_id") == "large"),
        tolerance=0,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approximate_cutoffs_are_within_rank_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_df = queries.saved_forest_scores(spark, data_dir).dropna(subset="score")
    scores = scored_df.toArrow()["score"].to_numpy()
    cutoffs = to_sorted_tuples(queries.outlier_cutoff_approx(spark, data_dir))
    assert [percentage for percentage, *_ in cutoffs] == [1, 2, 5, 10]
    for percentage, count, cutoff, flagged_count in cutoffs:
        target_rank = (1 - percentage / 100) * count
        tolerance = 0.001 * count + 1
        assert (
            count == len(scores)
            and cutoff in scores
            and flagged_count == (scores > cutoff).sum()
        )
        assert (
            (scores < cutoff).sum() + 1 - tolerance
            <= target_rank
            <= count - flagged_count + tolerance
        )


def test_large_input_plan_preserves_per_client_scores(spark, awkward_dir, request):
    expected = queries.per_client_outliers(spark, awkward_dir).toArrow()
    request.getfixturevalue("cluster_paths")
    assert_same_rows(
        queries.per_client_outliers(spark, awkward_dir), expected, tolerance=0
    )


def test_outlier_explanations_match_shapley_values(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    columns = ["client_id", "device_id", "window_start", "score"]
    explanations_df = queries.outlier_explanations(spark, awkward_dir)
    outliers_df = queries.saved_forest_scores(spark, awkward_dir).where("is_outlier")
    assert_same_rows(
        explanations_df.select(columns), outliers_df.select(columns), tolerance=0
    )

    scored_pdf = (
        score_rows(dataset.silver, dataset.forest_nodes)
        .dropna(subset="score")
        .toPandas()
    )
    features_pdf = scored_pdf[list(MEAN_COLUMNS)]
    top_outlier = features_pdf.loc[scored_pdf["score"].idxmax()]
    baseline = features_pdf.median()
    subsets = list(product([False, True], repeat=3))
    subset_inputs = pa.table(
        list(np.where(subsets, top_outlier, baseline).T), list(MEAN_COLUMNS)
    )
    scores = score_rows(
        spark.createDataFrame(subset_inputs), dataset.forest_nodes
    ).toArrow()["score"]
    score_by_subset = dict(zip(subsets, scores.to_pylist()))
    shapley_values = np.zeros(3)
    for order in permutations(range(3)):
        prefix_scores = [
            score_by_subset[tuple(metric in order[:n] for metric in range(3))]
            for n in range(4)
        ]
        shapley_values[list(order)] += np.diff(prefix_scores) / 6
    *actual_values, top_metric = (
        explanations_df.orderBy(desc("score")).drop(*columns).first()
    )
    assert actual_values == pytest.approx([prefix_scores[0], *shapley_values], abs=1e-8)
    assert f"avg_{top_metric}" == MEAN_COLUMNS[shapley_values.argmax()]
