"""Exact Jaccard similarity self-join over word shingles, using parity sketches.

Each document is represented by its set of distinct shingles after ASCII lower-casing. A document
shorter than one shingle uses its whole word sequence as its only shingle. The join has no false
negatives and never enumerates all pairs in a group:

1. Sketch each set and join on its block keys within size bands (``parity``). Each set keeps only
   its rarest shared keys, so common passages do not generate candidates.
2. Merge buckets that have the same minimum member into one candidate group.
3. Split groups into tiles of bounded size. Within each tile, use the dense sketches to find cells
   of candidate matches. Only then fetch the texts and verify each cell against the actual words.
4. Randomly partition any group too large for one tile twice, which connects large sets of near
   duplicates at linear cost. Then build additional tiles to cover every pair that is still in
   different components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from linkgauge.llm import parity
from linkgauge.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    rebatch_by_size,
    rebatch_by_group_and_size,
    rebatch_by_group,
)
from linkgauge.llm.documents import (
    REF_TYPE,
    wrap_rows,
    doc_id,
    fetch_texts,
    row_ref,
    text,
    unwrap_rows,
)
from linkgauge.llm.words import WordSpans, splitmix64
from linkgauge.operators.components import connected_components
from linkgauge.operators.joins import join_group_stats, lookup_join
from linkgauge.sources.scratch import materialize, materialize_with_cleanup

# Target size of a group's shards, in documents or shingles, whichever limit is reached first.
SHARD_DOCUMENTS = 512
SHARD_SHINGLES = 1 << 18
# Hot keys are detected by sampling and salted. This affects the query plan but not the result.
_SAMPLE_RATE = 1 / 64
_MIN_SAMPLED_ROWS = 4
_MAX_HOT_KEYS = 500_000


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row, including duplicates.

    Two documents match when ``100 * intersection >= percent * union`` for their shingle sets.
    ``component_id`` is the smallest id in the document's connected component, including its own.
    Texts with no words match nothing. Rows with a null id also match nothing and get a null
    component. Rows that share an id form one node with the edges of all their texts.
    """
    profiles, components = _run_similarity_join(docs, shingle_words, percent)
    shingle_counts = profiles.filter(col("sketch").isNotNull()).select(
        "ref.doc_id", "n_shingles"
    )
    return lookup_join(shingle_counts, components, ["doc_id"], "left").select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or the smallest in its component.

    Components are defined as in :func:`cluster_near_duplicates`.
    """

    def find_duplicate_ids() -> DataFrame:
        return (
            _run_similarity_join(docs, shingle_words, percent)[1]
            .filter("doc_id != root")
            .select("doc_id")
        )

    duplicate_ids = materialize_with_cleanup(docs.sparkSession, find_duplicate_ids)
    return unwrap_rows(
        lookup_join(wrap_rows(docs, doc_id()), duplicate_ids, ["doc_id"], "left_anti")
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of representatives and map each document to its representative.

    Documents with identical shingle sets are represented by their smallest id. Returns the pairs
    (``doc_id`` < ``other_id``) and the mapping (``doc_id``, ``representative``) for documents with
    an id and at least one word. Unlike the clustering output, the number of pairs grows
    quadratically with the number of distinct near duplicates in a group.
    """
    profiles = materialize(_build_profiles(docs, shingle_words, percent))
    valid_profiles = profiles.filter(
        col("ref.doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    dedup_keys = ["n_shingles", "digest"]
    valid_profiles = join_group_stats(
        valid_profiles,
        valid_profiles.groupBy(dedup_keys).agg(F.min("ref").alias("first")),
        dedup_keys,
    )
    members = _build_group_members(valid_profiles.filter(col("ref") == col("first")))
    tiles = _build_covering_tiles(members.withColumn("label", col("ref.doc_id")))
    edges = _find_verified_edges(docs, tiles, shingle_words, percent, parity.all_links)
    return (
        edges.select(col("other").alias("doc_id"), col("node").alias("other_id"))
        .filter("doc_id < other_id")
        .distinct(),
        valid_profiles.select(
            "ref.doc_id", col("first.doc_id").alias("representative")
        ).distinct(),
    )


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialised profiles and the component ``root`` of each matched ``doc_id``."""

    def find_components(edges: DataFrame) -> DataFrame:
        return materialize(
            connected_components(edges, []).withColumnRenamed("node", "doc_id")
        )

    profiles = materialize(_build_profiles(docs, shingle_words, percent))
    members = materialize(_build_group_members(profiles))
    large_groups = materialize(
        members.groupBy("pivot").agg(_shard_count()).filter(col("shards") > 1)
    )
    components = find_components(
        _find_verified_edges(
            docs, _build_random_tiles(members, large_groups), shingle_words, percent
        )
    )
    if not large_groups.isEmpty():
        unresolved = lookup_join(
            members.select("*", "ref.doc_id"), large_groups, ["pivot"], "left_semi"
        )
        unresolved = lookup_join(unresolved, components, ["doc_id"], "left")
        tiles = _build_covering_tiles(
            unresolved.withColumn("label", coalesce("root", "doc_id"))
        )
        components = find_components(
            _find_verified_edges(docs, tiles, shingle_words, percent).union(components)
        )
    return profiles, components


def _build_profiles(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Build one profile per input row and size band. Only a row's last band has the dense sketch."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity is from 1 to 100 percent"
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = parity.hash_shingles(
                WordSpans(batch["text"], fold_ascii_case=True), shingle_words
            )
            row_indices, bands = parity.assign_size_bands(shingle_sets.sizes, percent)
            keys, spare_key_counts = parity.build_block_keys(
                shingle_sets.take(row_indices), bands, percent
            )
            sketches = parity.build_dense_sketches(shingle_sets)
            sketch_indices = pa.array(
                row_indices, mask=np.diff(row_indices, append=-1) == 0
            )
            yield pa.record_batch(
                {
                    "ref": batch["ref"].take(row_indices),
                    "n_shingles": shingle_sets.sizes[row_indices],
                    "digest": parity.compute_set_digests(shingle_sets)[row_indices],
                    "sketch": to_binary_array(
                        sketches.members, lengths_to_offsets(sketches.sizes)
                    ).take(sketch_indices),
                    "spare": spare_key_counts,
                    "keys": to_list_array(keys.members, lengths_to_offsets(keys.sizes)),
                }
            )

    schema = "n_shingles long, digest long, sketch binary, spare long, keys array<long>"
    return docs.select(row_ref(), text()).mapInArrow(
        profile_batches, f"ref {REF_TYPE}, {schema}"
    )


def _build_group_members(profiles: DataFrame) -> DataFrame:
    """Return each document's sketch once per candidate group, with groups keyed by ``pivot``.

    A document's size bands are distinguished by their ``spare`` key counts. If two bands have the
    same count, their keys are ranked together, which is safe because it only retains more keys.
    """
    profiles = profiles.filter(col("ref.doc_id").isNotNull())
    keys = profiles.select("ref.tag", "spare", explode("keys").alias("key"))
    sampled_keys = profiles.sample(_SAMPLE_RATE, seed=0).select(
        "ref.tag", explode("keys").alias("key")
    )
    sort_key = struct((col("key") < 0).alias("is_empty"), "rows", "key", "pivot")
    prefix_length = greatest(size("ranked") - col("spare"), lit(0)).cast("int")
    groups = materialize(
        _with_bucket_stats(keys, sampled_keys)
        .filter((col("rows") > 1) | (col("key") < 0))
        .groupBy("tag", "spare")
        .agg(sort_array(collect_set(sort_key)).alias("ranked"))
        .select(
            "tag", explode(F.slice("ranked.pivot", 1, prefix_length)).alias("pivot")
        )
        .distinct()
    )
    sketches = profiles.filter(col("sketch").isNotNull()).select(
        "ref.tag", "ref", "n_shingles", "digest", "sketch"
    )
    return (
        lookup_join(sketches, groups, ["tag"])
        .drop("tag")
        .dropDuplicates(["pivot", "ref"])
    )


def _with_bucket_stats(keys: DataFrame, sampled_keys: DataFrame) -> DataFrame:
    """Add each key's bucket size (``rows``) and minimum member (``pivot``).

    Hot keys are salted to avoid skew and take both values from the sample. The values need not be
    exact, as long as they are the same for all rows of a key.
    """
    estimated_rows = (count("*") / _SAMPLE_RATE).cast("long")
    hot_keys = materialize(
        sampled_keys.groupBy("key")
        .agg(
            struct(estimated_rows.alias("rows"), F.min("tag").alias("pivot")).alias(
                "sampled"
            )
        )
        .filter(col("sampled.rows") >= _MIN_SAMPLED_ROWS / _SAMPLE_RATE)
        .orderBy(desc("sampled"))
        .limit(_MAX_HOT_KEYS)
    )
    salted = keys.join(broadcast(hot_keys), "key", "left").withColumn(
        "sampled", col("sampled").withField("salt", spark_partition_id())
    )
    bucket_window = Window.partitionBy("key", "sampled")
    return salted.select(
        *keys.columns,
        coalesce("sampled.rows", count("*").over(bucket_window)).alias("rows"),
        coalesce("sampled.pivot", F.min("tag").over(bucket_window)).alias("pivot"),
    )


def _shard_count() -> Column:
    load = F.sum(greatest(col("n_shingles") / SHARD_SHINGLES, lit(1 / SHARD_DOCUMENTS)))
    return least(ceil(load), ceil(count("*") / 2)).alias("shards")


def _build_random_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Assign each small group to one tile, and shard each large group twice, independently."""
    seeds = when(col("shards").isNull(), array(lit(0))).otherwise(lit([1, 2]))
    shard = pmod(xxhash64("ref", "deal", "pivot"), coalesce("shards", lit(1)))
    replicated = lookup_join(members, large_groups, ["pivot"], "left").withColumn(
        "deal", explode(seeds)
    )
    tile_id = xxhash64("pivot", "deal", shard)
    return replicated.withColumns({"tile": tile_id, "label": col("ref.doc_id")})


def _build_covering_tiles(labelled: DataFrame) -> DataFrame:
    """Build two-shard tiles that cover every pair in a group with at least one non-core member.

    The core is the group's most frequent ``label``. Members with the same label are already
    connected, so identical shingle sets are deduplicated within each label.
    """
    members = materialize(
        labelled.dropDuplicates(["pivot", "label", "n_shingles", "digest"])
    )
    label_counts = members.groupBy("pivot", "label").count()
    core_labels = label_counts.groupBy("pivot").agg(
        F.max(struct("count", "label"))["label"].alias("core")
    )
    members = join_group_stats(members, core_labels, ["pivot"])
    members = members.withColumn("in_core", col("label") == col("core"))
    in_core = col("in_core")
    n_non_core_shards = col("outer")
    n_shards = col("all")
    shard_counts = (
        members.groupBy("pivot", "in_core")
        .agg(_shard_count())
        .groupBy("pivot")
        .agg(
            F.sum(when(~in_core, col("shards"))).alias("outer"),
            F.sum("shards").alias("all"),
        )
        .filter(n_non_core_shards > 0)
    )
    # Non-core shards are numbered first.
    ref_hash = xxhash64("ref")
    shard = when(
        in_core, n_non_core_shards + pmod(ref_hash, n_shards - n_non_core_shards)
    ).otherwise(pmod(ref_hash, n_non_core_shards))
    partner_shards = sequence(
        lit(0), when(in_core, n_non_core_shards).otherwise(n_shards) - 1
    )
    tile_id = xxhash64("pivot", least(shard, "partner"), greatest(shard, "partner"))
    members = join_group_stats(members, shard_counts, ["pivot"])
    return members.withColumn("partner", explode(partner_shards)).withColumn(
        "tile", tile_id
    )


def _assign_candidate_cells(tiles: DataFrame, percent: int) -> DataFrame:
    """Return each ``ref`` with its ``cells``: subsets of a tile whose sketches suggest a match.

    Documents with the same ``label`` are already connected and are not compared.
    """

    def find_tile_cells(tile: pa.RecordBatch) -> list[np.ndarray]:
        sizes = tile["n_shingles"].to_numpy()
        labels = tile["label"].to_numpy()
        sketch_data, offsets = from_binary_array(tile["sketch"], np.uint64)
        sketch_table = parity.SketchTable(np.split(sketch_data, offsets[1:-1]), sizes)

        def is_candidate(index: int, other_indices: np.ndarray) -> np.ndarray:
            lower_bounds = sketch_table.least_differences(index, other_indices)
            may_match = parity.is_similar(
                sizes[index], sizes[other_indices], lower_bounds, percent
            )
            return may_match & (labels[other_indices] != labels[index])

        return parity.flood(np.arange(tile.num_rows), is_candidate)

    def find_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, "tile"):
            bounds = (
                (start, end) for start, end in pairwise(offsets) if end - start > 1
            )
            if cells := [
                start + cell
                for start, end in bounds
                for cell in find_tile_cells(batch[start:end])
            ]:
                row_indices = np.concatenate(cells)
                sizes = np.array([len(cell) for cell in cells])
                # Derive cell ids from their members so a cell in several tiles is verified once.
                tag_hashes = splitmix64(
                    batch["ref"].field("tag").to_numpy()[row_indices]
                )
                cell_ids = np.repeat(
                    parity.compute_set_digests(parity.IntegerSets(tag_hashes, sizes)),
                    sizes,
                )
                yield pa.record_batch(
                    {"cell": cell_ids, "ref": batch["ref"].take(row_indices)}
                )

    return (
        tiles.select("tile", "ref", "label", "n_shingles", "sketch")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_cells, f"cell long, ref {REF_TYPE}")
        .groupBy("ref")
        .agg(collect_set("cell").alias("cells"))
    )


def _find_verified_edges(
    docs: DataFrame,
    tiles: DataFrame,
    shingle_words: int,
    percent: int,
    build_stars: Callable[
        [np.ndarray, parity.LinkPredicate], list[np.ndarray]
    ] = parity.flood,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as each tile's true matches.

    ``build_stars`` turns a cell into star graphs. Each member of a star gets an edge to its centre,
    which is the first member.
    """

    def find_stars(texts: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
        shingle_sets = parity.rank_shingles(
            WordSpans(texts, fold_ascii_case=True), shingle_words
        )
        set_table = parity.SetTable(shingle_sets)
        sizes = shingle_sets.sizes

        def is_match(index: int, other_indices: np.ndarray) -> np.ndarray:
            differences = set_table.differences(index, other_indices)
            return parity.is_similar(
                sizes[index], sizes[other_indices], differences, percent
            )

        return [
            star
            for bounds in pairwise(offsets)
            for star in build_stars(np.arange(*bounds), is_match)
        ]

    def verify_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group_and_size(batches, "cell", "text"):
            if stars := find_stars(batch["text"], offsets):
                doc_ids = batch["doc_id"].to_numpy()
                centres = np.concatenate(
                    [np.full(len(star), star[0]) for star in stars]
                )
                yield pa.record_batch(
                    {"node": doc_ids[np.concatenate(stars)], "other": doc_ids[centres]}
                )

    return (
        fetch_texts(docs, materialize(_assign_candidate_cells(tiles, percent)))
        .select(explode("cells").alias("cell"), "ref.doc_id", "text")
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(verify_cells, "node long, other long")
    )
