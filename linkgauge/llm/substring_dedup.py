"""Deduplicate passages across documents using super-k-mer partitioning.

A window is a sequence of consecutive words, and its minimiser is the minimum hash of its shorter
n-grams. Identical windows have the same minimiser, and adjacent windows usually do too. Each
segment of consecutive windows sharing a minimiser (a super-k-mer) is therefore shuffled to that
minimiser's bucket as one packed string, where sorting finds the exact duplicates, as in k-mer
counting (Deorowicz et al., "KMC 2").

Minimisers are counted first, so only segments whose minimiser occurs in multiple documents are
shuffled. Skewed buckets are salted across several tasks. The first occurrences from each task are
then deduplicated in a second pass, keyed by the SHA-256 of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    pmod,
    struct,
    xxhash64,
)

from linkgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    rebatch_by_size,
    rebatch_by_group_and_size,
)
from linkgauge.llm.documents import REF_TYPE, fetch_texts, row_ref, text
from linkgauge.llm.words import WordSpans, rolling_hashes, window_ranks
from linkgauge.operators.joins import lookup_join, salted_join
from linkgauge.sources.scratch import materialize, materialize_with_cleanup

BUCKET_STRETCHES = 2000


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, minimiser_words: int = 16
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by
    single spaces as ``text``, and the ``removed`` word index ranges (``start``, exclusive ``end``).
    Windows are compared on the original input, and ``minimiser_words`` only affects performance.

    Null or empty texts have no words. Rows with a null id are excluded from matching, and rows
    that share an id, such as duplicate rows, are not deduplicated against each other.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError(
            "a minimiser has at least one word and at most those of a window"
        )

    def merge_runs_by_row() -> DataFrame:
        """Merge adjacent runs by dropping their shared boundaries. Runs never overlap."""
        runs = _find_repeated_windows(docs, window_words, minimiser_words)
        starts = collect_list("first")
        stops = collect_list(col("first") + col("windows"))
        return runs.groupBy("ref").agg(
            array_except(starts, stops).alias("firsts"),
            array_except(stops, starts).alias("stops"),
        )

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_covered_words(batch, window_words)
            for batch in rebatch_by_size(batches)
        )

    duplicate_runs = materialize_with_cleanup(docs.sparkSession, merge_runs_by_row)
    return lookup_join(
        docs.select(row_ref(), text()), duplicate_runs, ["ref"], "left"
    ).mapInArrow(
        remove_duplicates,
        "doc_id long, n_words long, n_removed long, text string,"
        " removed array<struct<start: long, end: long>>",
    )


def _find_repeated_windows(
    docs: DataFrame, width: int, minimiser_words: int
) -> DataFrame:
    """Return window runs (``ref``, ``first``, ``windows``) also found under a smaller doc id."""

    def find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _group_windows_by_minimiser(batch, width, minimiser_words)
            for batch in rebatch_by_size(batches)
        )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_pack(batch, width) for batch in rebatch_by_size(batches))

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count(batch, width)
            for batch, _ in rebatch_by_group_and_size(batches, "bucket", "packed")
        )

    run_schema = f"ref {REF_TYPE}, first long, windows long"
    texts = docs.filter(col("doc_id").isNotNull()).select(row_ref(), text())
    segments = materialize(
        texts.mapInArrow(find_segments, f"{run_schema}, minimiser long")
    )
    shared_minimisers = materialize(
        segments.groupBy("minimiser")
        .agg(
            ceil(count("*") / BUCKET_STRETCHES).alias("ways"),
            (F.min("ref.doc_id") < F.max("ref.doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
        .drop("is_shared")
    )
    bucket = xxhash64("minimiser", pmod(xxhash64("ref", "first"), "ways")).alias(
        "bucket"
    )
    route = struct("first", "windows", bucket, (col("ways") > 1).alias("is_dealt"))
    candidates = salted_join(segments, shared_minimisers, ["minimiser"])
    routes = materialize(
        candidates.groupBy("ref").agg(collect_set(route).alias("routes"))
    )
    bucket_results = materialize(
        fetch_texts(docs, routes)
        .mapInArrow(
            pack_segments, f"{run_schema}, bucket long, is_dealt boolean, packed string"
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_duplicates, f"{run_schema}, digest binary")
    )
    unresolved = bucket_results.filter(col("digest").isNotNull())
    id_bounds = unresolved.groupBy("digest").agg(
        F.min("ref.doc_id").alias("least"), F.max("ref.doc_id").alias("greatest")
    )
    id_bounds = materialize(id_bounds.filter(col("least") < col("greatest")))
    cross_bucket_duplicates = salted_join(unresolved, id_bounds, ["digest"]).filter(
        col("ref.doc_id") > col("least")
    )
    return bucket_results.filter(col("digest").isNull()).unionByName(
        cross_bucket_duplicates.select(bucket_results.columns)
    )


def _group_windows_by_minimiser(
    batch: pa.RecordBatch, width: int, minimiser_words: int
) -> pa.RecordBatch:
    """Group consecutive windows by minimiser, capping segment length to handle periodic text."""
    words = WordSpans(batch["text"])
    minimisers = rolling_hashes(words.hashes(), minimiser_words).view(np.int64)
    covered = 1
    while step := min(covered, width - minimiser_words + 1 - covered):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        covered = covered + step
    n_windows = np.maximum(words.counts - width + 1, 0)
    minimisers = minimisers[concat_ranges(words.offsets[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    boundaries = np.union1d(run_offsets(minimisers), offsets)
    n_segments = -(-np.diff(boundaries) // (2 * width))
    starts = np.repeat(boundaries[:-1], n_segments) + 2 * width * concat_ranges(
        0, n_segments
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "ref": batch["ref"].take(rows),
            "first": starts - offsets[rows],
            "windows": np.diff(starts, append=offsets[-1]),
            "minimiser": minimisers[starts],
        }
    )


def _pack(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = WordSpans(batch["text"])
    routes = batch["routes"].flatten()
    rows = parent_indices(batch["routes"].value_lengths().to_numpy())
    counts = routes.field("windows").to_numpy() + width - 1
    word_indices = concat_ranges(
        words.offsets[rows] + routes.field("first").to_numpy(), counts
    )
    packed = pa.RecordBatch.from_struct_array(routes).add_column(
        0, "ref", batch["ref"].take(rows)
    )
    return packed.append_column("packed", words.joined(word_indices, counts))


def _count(buckets: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return duplicate window runs, plus first occurrences in salted buckets with a ``digest``."""
    words = WordSpans(buckets["packed"])
    n_windows = buckets["windows"].to_numpy()
    rows = parent_indices(n_windows)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    ranks = window_ranks(words.codes(), width)[window_starts]
    doc_ids = buckets["ref"].field("doc_id").to_numpy()[rows]
    min_doc_ids = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[ranks]

    boundaries = run_offsets(2 * rows + is_duplicate)
    is_duplicate_run = is_duplicate[boundaries[:-1]]
    run_starts = boundaries[:-1][is_duplicate_run]
    run_lengths = np.diff(boundaries)[is_duplicate_run]
    unresolved = np.flatnonzero(~is_duplicate & np.asarray(buckets["is_dealt"])[rows])
    spans = zip(
        words.starts[window_starts[unresolved]],
        words.ends[window_starts[unresolved] + width - 1],
    )
    digests = [sha256(words.data[start:end]).digest() for start, end in spans]
    output_indices = np.concatenate([run_starts, unresolved])
    return pa.record_batch(
        {
            "ref": buckets["ref"].take(rows[output_indices]),
            "first": (buckets["first"].to_numpy() - words.offsets[:-1])[
                rows[output_indices]
            ]
            + window_starts[output_indices],
            "windows": np.concatenate([run_lengths, np.ones_like(unresolved)]),
            "digest": pa.array([None] * len(run_starts) + digests, pa.binary()),
        }
    )


def _remove_covered_words(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words = WordSpans(batch["text"])
    doc_offsets = np.repeat(
        words.offsets[:-1], batch["firsts"].value_lengths().fill_null(0).to_numpy()
    )
    starts, n_words = (
        doc_offsets + batch["firsts"].flatten().to_numpy(),
        words.offsets[-1],
    )
    ends = doc_offsets + batch["stops"].flatten().to_numpy() + width - 1
    start_counts, end_counts = (
        np.bincount(boundaries, minlength=n_words + 1) for boundaries in (starts, ends)
    )
    coverage = np.cumsum(start_counts - end_counts)
    is_removed = coverage[:-1] > 0
    rows = words.texts()
    retained_indices = np.flatnonzero(~is_removed)
    n_retained = np.diff(np.searchsorted(retained_indices, words.offsets))

    boundaries = run_offsets(2 * rows + is_removed)
    starts, ends = (
        boundaries[:-1][is_removed[boundaries[:-1]]],
        boundaries[1:][is_removed[boundaries[:-1]]],
    )
    doc_offsets = words.offsets[rows[starts]]
    removed_ranges = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["ref"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": words.counts - n_retained,
            "text": words.joined(retained_indices, n_retained),
            "removed": to_list_array(
                removed_ranges, np.searchsorted(starts, words.offsets)
            ),
        }
    )
