"""Isolation forest training and scoring for tables of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from linkgauge.functions.numeric import all_finite, all_not_null
from linkgauge.operators.joins import salt
from linkgauge.outliers import trees
from linkgauge.outliers.sampling import (
    CANDIDATE_COLUMNS,
    draw_samples,
    is_candidate,
    with_sampling_columns,
)
from linkgauge.schema import MEAN_COLUMNS

NODE_SCHEMA = (
    "tree_id int, node_id bigint, node_depth int, sample_count bigint, "
    "feature string, low_value double, high_value double, cut double"
)

# Forest size is bounded by the settings, regardless of input size: at most 51,100 nodes by default.
MAX_FOREST_NODES = 2_000_000
ROWS_PER_SHARD = 100_000


@dataclass(frozen=True)
class ForestSettings:
    features: tuple[str, ...] = MEAN_COLUMNS
    tree_count: int = 100
    sample_size: int = 256
    seed: int = 42

    def points(self, table: pa.Table | pa.RecordBatch) -> np.ndarray:
        return np.column_stack([table[name].to_numpy() for name in self.features])

    def grow(self, candidates: pa.Table) -> trees.Forest:
        rng = np.random.default_rng(self.seed)
        sample_indices = draw_samples(
            candidates, self.tree_count, self.sample_size, rng
        )
        return trees.grow(self.points(candidates)[sample_indices], rng)


DEFAULT_SETTINGS = ForestSettings()


def fit_forest(df: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit an isolation forest on the rows whose features are all finite and return its nodes.

    Each tree's root is node 1, and node n has children 2n (values <= ``cut``) and 2n + 1. The
    forest depends only on the values and the seed, not on row order or partitioning. Candidates
    are sampled from all rows during the scan, and a single short task fits the trees on them.
    """

    def build_node_table(candidates: pa.Table) -> pa.Table:
        forest = settings.grow(candidates)
        is_leaf = forest["feature"] == trees.LEAF
        splits = {**forest, "feature": np.array(settings.features)[forest["feature"]]}
        return pa.table(
            {
                "tree_id": pa.array(forest["tree_id"], pa.int32()),
                "node_id": forest["node_id"],
                "node_depth": pa.array(forest["node_depth"], pa.int32()),
                "sample_count": forest["sample_count"],
                **{
                    name: pa.array(splits[name], mask=is_leaf)
                    for name in ("feature", "low_value", "high_value", "cut")
                },
            }
        )

    candidates = sample_candidates(
        prepare_sampling_rows(df, [], settings), [], settings
    )
    return candidates.groupBy("_rows").applyInArrow(build_node_table, NODE_SCHEMA)


def prepare_sampling_rows(
    df: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    valid_df = df.where(all_finite(*settings.features))
    return with_sampling_columns(
        valid_df, keys, settings.features, settings.sample_size, settings.seed
    )


def sample_candidates(
    prepared_df: DataFrame, keys: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Return the distinct rows that any tree may sample, with their counts in ``copies``."""
    return (
        prepared_df.where(is_candidate(settings.tree_count))
        .groupBy(*keys, *CANDIDATE_COLUMNS, *settings.features)
        .agg(count("*").alias("copies"))
    )


def score_rows(
    df: DataFrame, nodes: DataFrame, features: Sequence[str] = MEAN_COLUMNS
) -> DataFrame:
    """Add each row's isolation ``score``, which is null unless all its features are finite.

    The forest is broadcast, so ``df`` is not shuffled. It may be a streaming DataFrame.
    """
    return df.withColumn("score", build_scorer(nodes, features)(*features))


def build_scorer(
    nodes: DataFrame, features: Sequence[str] = MEAN_COLUMNS
) -> Callable[..., Column]:
    """Return a function that takes one column per feature and returns the isolation score."""
    forest = _load_forest(nodes, features)
    if forest is None:
        return lambda *columns: lit(None).cast("double")
    broadcast_forest = nodes.sparkSession.sparkContext.broadcast(forest)

    @arrow_udf("double")
    def isolation_score(*columns: pa.Array) -> pa.Array:
        points = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.array(
            trees.scores(broadcast_forest.value, points),
            mask=~np.isfinite(points).all(axis=1),
        )

    # Marked nondeterministic only so Spark does not re-evaluate the UDF for a filter on the score.
    return isolation_score.asNondeterministic()


def _load_forest(nodes: DataFrame, features: Sequence[str]) -> trees.Forest | None:
    """Collect a node table into NumPy arrays, or return ``None`` if it contains no trees.

    Child IDs come from ``left_id`` and ``right_id`` if present, and otherwise follow the numbering
    in :func:`fit_forest`. A node missing a known feature, a cut or a child is treated as a leaf.
    """
    if "left_id" not in nodes.columns:
        left = 2 * col("node_id")
        nodes = nodes.withColumns({"left_id": left, "right_id": left + 1})
    nodes = nodes.withColumns(
        {
            child_col: coalesce(child_col, "node_id")
            for child_col in ("left_id", "right_id")
        }
    )
    nodes_pdf = nodes.limit(MAX_FOREST_NODES + 1).toArrow().to_pandas()
    if len(nodes_pdf) > MAX_FOREST_NODES:
        raise ValueError(
            f"a forest of over {MAX_FOREST_NODES} nodes is too large to broadcast"
        )
    if not (nodes_pdf["node_depth"] == 0).any():
        return None

    nodes_pdf = nodes_pdf.sort_values(["tree_id", "node_id"])
    node_index = pd.MultiIndex.from_frame(nodes_pdf[["tree_id", "node_id"]])
    left, right = (
        node_index.get_indexer(
            pd.MultiIndex.from_frame(nodes_pdf[["tree_id", child_col]])
        )
        for child_col in ("left_id", "right_id")
    )
    positions = np.arange(len(nodes_pdf))
    is_split = (
        (left >= 0)
        & (left != positions)
        & (right >= 0)
        & (right != positions)
        & nodes_pdf["cut"].notna()
    )
    return {
        "node_depth": nodes_pdf["node_depth"].to_numpy(),
        "sample_count": nodes_pdf["sample_count"].to_numpy(),
        "feature": np.where(
            is_split, pd.Index(features).get_indexer(nodes_pdf["feature"]), trees.LEAF
        ),
        "cut": nodes_pdf["cut"].to_numpy(),
        "left": left,
        "right": right,
    }


def score_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Add a ``score`` from a per-group forest, dropping rows with null keys or non-finite features.

    Rows are shuffled once, into shards. A single-shard group fits its forest on that shard's rows.
    For larger groups, the candidates are replicated to every shard and sorted ahead of its rows,
    so each shard fits an identical forest and then scores its rows batch by batch.
    """
    prepared_df = prepare_sampling_rows(df.where(all_not_null(*keys)), keys, settings)
    shard_count = ceil(col("_rows") / rows_per_shard)
    sharded_df = prepared_df.drop("_floods").withColumn("_shard", salt(df, shard_count))
    all_shards = explode(sequence(lit(0), shard_count - 1))
    candidates_df = sample_candidates(
        prepared_df.where(shard_count > 1), keys, settings
    )

    input_cols = df.columns
    schema = StructType([*df.schema, StructField("score", DoubleType())]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def score_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = [next(batches)]
        if buffered[0]["copies"][0].is_valid:
            while not buffered[-1]["copies"].null_count and (
                next_batch := next(batches, None)
            ):
                buffered.append(next_batch)
            candidates = pa.Table.from_batches(buffered).filter(
                pc.field("copies").is_valid()
            )
        else:
            buffered.extend(batches)
            group_cols = [*CANDIDATE_COLUMNS, *settings.features]
            grouped = pa.Table.from_batches(buffered).group_by(
                group_cols, use_threads=False
            )
            candidates = grouped.aggregate([([], "count_all")]).rename_columns(
                [*group_cols, "copies"]
            )
        forest = settings.grow(candidates)
        for batch in chain(buffered, batches):
            if len(to_score := batch[len(batch) - batch["copies"].null_count :]):
                scores = trees.scores(forest, settings.points(to_score))
                yield pa.record_batch(
                    [*to_score.select(input_cols).columns, scores], arrow_schema
                )

    return (
        sharded_df.unionByName(
            candidates_df.withColumn("_shard", all_shards), allowMissingColumns=True
        )
        .repartition(*keys, "_shard")
        .sortWithinPartitions(*keys, "_shard", asc_nulls_last("copies"))
        .groupBy(*keys, "_shard")
        .applyInArrow(score_shard, schema)
    )
