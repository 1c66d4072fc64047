"""Incremental exact deduplication of a corpus that is ingested in batches.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Each ingested batch becomes an immutable snapshot: an index of the 64-bit digests of the
texts that it added, and static binary fuse filters over them. For a new batch:

1. Probe each snapshot's filters with the batch's digests, which rules out nearly all new texts.
2. Join the positives to the index to find the stored documents in the same digest bucket.
3. Separately, group the digests that are duplicated within the batch.
4. Fetch texts for these candidates only and compare them byte by byte, so a hash collision never
   drops a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    least,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
)

from linkgauge.llm.documents import (
    wrap_rows,
    doc_id,
    fetch_texts,
    ref_sort_key,
    row_ref,
    text,
    unwrap_rows,
)
from linkgauge.llm.fuse import FuseFilter
from linkgauge.operators.joins import lookup_join, salted_join
from linkgauge.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
)

KEYS_PER_SHARD = 1 << 20
# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


class Snapshot(NamedTuple):
    """A batch's ``documents``, the ``index`` (key, ref) of its retained rows, and its ``filters``."""

    documents: DataFrame
    index: DataFrame
    filters: DataFrame

    @classmethod
    def write(
        cls, documents: DataFrame, matched_df: DataFrame, folder: str
    ) -> Snapshot:
        """Write a snapshot from ``match_batch`` output. ``folder`` must not already contain one."""
        spark = documents.sparkSession
        canonical_df = matched_df.filter(col("ref") == col("keeper"))
        canonical_df.select("key", "ref").write.parquet(f"{folder}/index")
        index_df = spark.read.parquet(f"{folder}/index")
        num_shards = max(math.ceil(index_df.count() / KEYS_PER_SHARD), 1)
        (
            index_df.select(pmod("key", lit(num_shards)).alias("shard"), "key")
            .groupBy("shard")
            .applyInArrow(
                _build_filter,
                "shard long, seed long, segment_length long, cells binary",
            )
            .withColumn("shards", lit(num_shards))
            .write.parquet(f"{folder}/filters")
        )
        return cls.read(documents, folder)

    @classmethod
    def read(cls, documents: DataFrame, folder: str) -> Snapshot:
        read_parquet = documents.sparkSession.read.parquet
        return cls(
            documents,
            read_parquet(f"{folder}/index"),
            read_parquet(f"{folder}/filters"),
        )

    def screen(self, keys: DataFrame) -> DataFrame:
        """Return the keys that may be in the index. ``keys`` must be materialised and distinct.

        The filters grow with the corpus, so they are joined by shard instead of broadcast. If the
        batch is much larger than the snapshot, each filter is replicated across several tasks.
        """
        num_shards = self.filters.agg(F.max("shards")).first()[0] or 1
        num_replicas = max(math.ceil(keys.count() / num_shards / KEYS_PER_SHARD), 1)
        probe_df = keys.select(
            pmod("key", lit(num_shards * num_replicas)).alias("part"), "key"
        )
        partition_ids = sequence(
            "shard", col("shard") + num_shards * (num_replicas - 1), lit(num_shards)
        )
        filters_df = self.filters.withColumn("part", explode(partition_ids))
        cogrouped = probe_df.groupBy("part").cogroup(filters_df.groupBy("part"))
        return cogrouped.applyInArrow(_probe_filters, "key long")


def match_batch(
    batch: DataFrame, snapshots: Sequence[Snapshot] = (), key_bits: int = 64
) -> DataFrame:
    """Map each distinct row in the batch (``ref``) to the canonical row for its text (``keeper``).

    The canonical row comes from a snapshot if one contains the text; otherwise it is the batch row
    with the smallest id. Also returns ``text_sha256``, its first ``key_bits`` bits as ``key``, and
    the row's occurrence count as ``copies``.
    """
    key = conv(substring("text_sha256", 1, 16), 16, -10).cast("long")
    digests = materialize(
        batch.groupBy(
            row_ref(), sha2(_normalise_whitespace(text()), 256).alias("text_sha256")
        )
        .agg(count("*").alias("copies"))
        .withColumn("key", shiftright(key, 64 - key_bits))
    )
    key_counts = materialize(digests.groupBy("key").count())
    buckets = [
        materialize(
            lookup_join(
                snapshot.index, materialize(snapshot.screen(key_counts)), ["key"]
            )
        )
        for snapshot in snapshots
    ]
    duplicate_keys = key_counts.filter(col("count") > 1)
    candidate_keys = materialize(
        _union([df.select("key") for df in (duplicate_keys, *buckets)])
    )
    candidates_df = materialize(
        lookup_join(digests["key", "ref"], candidate_keys, ["key"], "left_semi")
    )
    new_texts = materialize(_with_normalised_text(batch, candidates_df))

    text_dfs = [new_texts.withColumn("is_new", lit(True))]
    for snapshot, bucket in zip(snapshots, buckets):
        text_dfs.append(
            _with_normalised_text(snapshot.documents, bucket).withColumn(
                "is_new", lit(False)
            )
        )
    canonical_ref = F.min(struct("is_new", ref_sort_key().alias("place")))["place"][
        "ref"
    ]
    canonical_df = materialize(
        _union(text_dfs).groupBy("key", "text").agg(canonical_ref.alias("keeper"))
    )
    duplicates_df = salted_join(new_texts, canonical_df, ["key", "text"]).select(
        "ref", "keeper"
    )
    duplicates_df = materialize(duplicates_df.filter(col("ref") != col("keeper")))
    matched_df = lookup_join(digests, duplicates_df, ["ref"], "left")
    return matched_df.withColumn("keeper", coalesce("keeper", "ref"))


def match_corpus(
    docs: DataFrame, num_batches: int = 2, key_bits: int = 64
) -> DataFrame:
    """Run ``match_batch`` over a corpus split into equal-width id ranges, with null ids last.

    Earlier batches have smaller ids, so the result does not depend on the number of batches.
    """
    min_id, max_id = (
        bound or 0 for bound in docs.agg(F.min(doc_id()), F.max(doc_id())).first()
    )
    bounds = [min_id + (max_id - min_id) * i // num_batches for i in range(num_batches)]
    lower_conditions = [
        lit(True),
        *((doc_id() > bound) | doc_id().isNull() for bound in bounds[1:]),
    ]
    upper_conditions = [*(doc_id() <= bound for bound in bounds[1:]), lit(True)]
    snapshots, results = [], []
    for i in range(num_batches):
        batch = docs.filter(lower_conditions[i] & upper_conditions[i])
        results.append(match_batch(batch, snapshots, key_bits))
        if i + 1 < num_batches:
            folder = create_scratch_folder(docs.sparkSession, "snapshot")
            snapshots.append(Snapshot.write(batch, results[-1], folder))
    return _union(results)


def find_exact_duplicates(
    docs: DataFrame, num_batches: int = 2, key_bits: int = 64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Exactly one row per text is marked as kept: one with the smallest id, or one with a null id only
    if every id in the group is null. Null and empty texts are equal. Duplicate rows all count.
    """
    matched_df = match_corpus(docs, num_batches, key_bits)
    group_sizes = (
        matched_df.groupBy("keeper")
        .agg(F.sum("copies").alias("size"))
        .filter(col("size") > 1)
    )
    df = lookup_join(matched_df, materialize(group_sizes), ["keeper"], "left")
    # Explode in two stages, since a row's duplicate count may exceed the maximum array size.
    chunk_size = 1 << 16
    df = df.withColumn("from", explode(sequence(lit(1), "copies", lit(chunk_size))))
    copy_numbers = sequence("from", least(col("from") + chunk_size - 1, "copies"))
    return df.withColumn("copy", explode(copy_numbers)).select(
        "ref.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        ((col("ref") == col("keeper")) & (col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, unchanged.

    If rows have the same id and text but differ in other columns, an arbitrary one is retained.
    """

    def find_duplicate_refs() -> DataFrame:
        is_canonical = col("ref") == col("keeper")
        duplicates_df = match_corpus(docs, num_batches).filter(
            ~is_canonical | (col("copies") > 1)
        )
        return duplicates_df.select("ref", is_canonical.alias("stays"))

    duplicate_refs = materialize_with_cleanup(docs.sparkSession, find_duplicate_refs)
    wrapped_df = wrap_rows(docs, row_ref())
    deduped_df = lookup_join(wrapped_df, duplicate_refs, ["ref"], "left_anti")
    if not (canonical_refs := duplicate_refs.filter("stays")).isEmpty():
        canonical_df = lookup_join(
            wrapped_df, canonical_refs, ["ref"], "left_semi"
        ).dropDuplicates(["ref"])
        deduped_df = deduped_df.union(canonical_df)
    return unwrap_rows(deduped_df)


def _normalise_whitespace(text_col: Column | str) -> Column:
    return regexp_replace(text_col, _IRREGULAR_WHITESPACE_PATTERN, " ")


def _with_normalised_text(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return fetch_texts(docs, rows).select(
        "key", "ref", _normalise_whitespace("text").alias("text")
    )


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(shard["key"].to_numpy())
    row = {
        "shard": shard["shard"][0].as_py(),
        **fuse_filter._asdict(),
        "cells": fuse_filter.cells.tobytes(),
    }
    return pa.Table.from_pylist([row])


def _probe_filters(keys: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(keys.num_rows, bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["cells"], np.uint8)
        )
        is_candidate |= fuse_filter.may_hold(keys["key"].to_numpy())
    return keys.select(["key"]).filter(is_candidate)
