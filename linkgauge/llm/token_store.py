"""Store a corpus as Huffman-encoded token ids, sorted by ``doc_id``.

A token store is a directory of three Parquet tables, so its files are committed like any other
Spark output and can be written to any storage system that Spark supports.

``documents``
    ``doc_id``, ``n_tokens``, ``bits`` (the codewords, most significant bit first) and
    ``checkpoints`` (the bit offset of each independently decodable block of ids). ``part`` is the
    file's index in sort order, and ``start_in_part`` is the document's token offset in that file.
``parts``
    The global token offset of each ``part``, as ``part_start``.
``code``
    One row: the canonical Huffman code ``lengths`` (one byte per id) and ``block_tokens``.
    It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, greatest, least, lit, xxhash64

from linkgauge.llm.arrays import (
    to_binary_array,
    binary_to_bytes,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch_by_size,
)
from linkgauge.llm.huffman import CanonicalCode, compute_code_lengths
from linkgauge.llm.tokens import Vocabulary, count_token_ids, tokenize
from linkgauge.operators.joins import lookup_join
from linkgauge.operators.sorting import balanced_range_sort
from linkgauge.sources.scratch import materialize, scratch_scope, stored_for_now

_ENCODED_SCHEMA = "doc_id long, n_tokens long, bits binary, checkpoints array<long>"


def write_token_store(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    eos_id: int,
    max_bits: int = 20,
    block_tokens: int = 128,
) -> None:
    """Tokenise every row, append ``eos_id`` and write a token store, which must not already exist.

    The Huffman code is built from corpus-wide token counts, and only encoded ids are shuffled. A
    null or empty text yields just the EOS token. All rows are written, including duplicates. Null
    document ids sort last, and ties are broken by token count and then by hash.
    """
    spark = docs.sparkSession
    with scratch_scope():
        with stored_for_now(tokenize(docs, vocabulary, eos_id)) as tokenized:
            code_lengths = compute_code_lengths(
                count_token_ids(tokenized, vocabulary), max_bits
            )
            encoded_docs = materialize(
                _encode_blocks(tokenized, code_lengths, vocabulary.dtype, block_tokens)
            )
        sorted_docs = balanced_range_sort(
            encoded_docs, asc_nulls_last("doc_id"), "n_tokens", xxhash64("bits")
        )
        docs_with_offsets = sorted_docs.mapInArrow(
            _assign_offsets, f"{_ENCODED_SCHEMA}, part int, start_in_part long"
        )
        docs_with_offsets.write.parquet(f"{folder}/documents")

    part_sizes = (
        spark.read.parquet(f"{folder}/documents").groupBy("part").agg(F.sum("n_tokens"))
    )
    part_size = col("sum(n_tokens)")
    part_start = F.sum(part_size).over(Window.orderBy("part")) - part_size
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )
    header = lit(code_lengths.tobytes()).alias("lengths"), lit(block_tokens).alias(
        "block_tokens"
    )
    spark.range(1, numPartitions=1).select(*header).write.parquet(f"{folder}/code")


def read_token_store(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the token ids from position ``start`` to ``stop`` (exclusive), or all ids by default.

    Returns ``doc_id``, ``start`` (the position of its first returned id), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers) for each document in that range. Only blocks that
    overlap the range are decoded.
    """
    code_lengths, block_tokens = spark.read.parquet(f"{folder}/code").first()
    documents, parts = (
        spark.read.parquet(f"{folder}/{name}") for name in ("documents", "parts")
    )
    doc_start = col("part_start") + col("start_in_part")
    n_tokens = col("n_tokens")
    doc_slices = lookup_join(documents, parts, ["part"]).select(
        "doc_id",
        "bits",
        "checkpoints",
        doc_start.alias("start"),
        greatest(start - doc_start, lit(0)).alias("skip"),
        (n_tokens if stop is None else least(stop - doc_start, n_tokens)).alias(
            "until"
        ),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(np.frombuffer(code_lengths, np.uint8))
        return (
            _decode_batch(batch, code, block_tokens)
            for batch in rebatch_by_size(batches, "bits")
        )

    return doc_slices.filter(col("skip") < col("until")).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_blocks(
    tokenized: DataFrame, code_lengths: np.ndarray, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths)
        for batch in rebatch_by_size(batches, "ids"):
            ids, offsets = from_binary_array(batch["ids"], dtype)
            data, byte_offsets, checkpoints, block_offsets = code.encode(
                ids, offsets, block_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "bits": to_binary_array(data, byte_offsets),
                    "checkpoints": to_list_array(checkpoints, block_offsets),
                }
            )

    return tokenized.mapInArrow(encode, _ENCODED_SCHEMA)


def _assign_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        starts = token_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        token_offset = starts[-1]
        batch_with_part = batch.append_column(
            "part", pa.array(np.full(batch.num_rows, partition_id, np.int32))
        )
        yield batch_with_part.append_column("start_in_part", pa.array(starts[:-1]))


def _decode_batch(
    batch: pa.RecordBatch, code: CanonicalCode, block_tokens: int
) -> pa.RecordBatch:
    data, byte_offsets = binary_to_bytes(batch["bits"])
    starts = batch["skip"].to_numpy()
    stops = batch["until"].to_numpy()
    first_block = starts // block_tokens
    n_blocks = -(-stops // block_tokens) - first_block
    rows = parent_indices(n_blocks)
    block_indices = concat_ranges(first_block, n_blocks)
    checkpoints = batch["checkpoints"]
    bit_offsets = checkpoints.values.to_numpy()[
        checkpoints.offsets.to_numpy()[rows] + block_indices
    ]
    counts = np.minimum(block_tokens, stops[rows] - block_indices * block_tokens)
    ids = code.decode(data, 8 * byte_offsets[rows] + bit_offsets, counts)
    if starts.any():
        decoded_offsets = lengths_to_offsets(stops - first_block * block_tokens)
        ids = ids[
            concat_ranges(decoded_offsets[:-1] + starts % block_tokens, stops - starts)
        ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "start": batch["start"].to_numpy() + starts,
            "n_tokens": stops - starts,
            "ids": to_binary_array(
                ids.astype("<u4"), lengths_to_offsets(stops - starts)
            ),
        }
    )
