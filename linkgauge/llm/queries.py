"""Queries that run each operator on a data folder's ``documents``. All take ``(spark, data_dir)``.

When an operator returns texts or token ids, the query reports their counts and digests so that
results can be compared across runs or engines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from linkgauge.llm import bpe
from linkgauge.llm.documents import read_table
from linkgauge.llm.exact_dedup import find_exact_duplicates
from linkgauge.llm.fuzzy_lines import remove_repeated_lines
from linkgauge.llm.jaccard_join import cluster_near_duplicates
from linkgauge.llm.packing import pack_by_retrieval
from linkgauge.llm.quality_model import fit_quality_model, grade_documents
from linkgauge.llm.repetition import evaluate_repetition
from linkgauge.llm.secret_scan import RANDOM_KIND, find_secrets
from linkgauge.llm.substring_dedup import remove_repeated_passages
from linkgauge.llm.token_store import read_token_store, write_token_store
from linkgauge.llm.tokens import Vocabulary, tokenizer_file
from linkgauge.sources.scratch import create_scratch_folder, only_result

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Grades derived from the ``toxic`` and ``quality`` flags in the ``labels`` table.
TOXIC, JUNK, CLEAN = 0, 1, 2


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of pattern spans, and all spans."""

    def serialize_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        parts = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return concat_ws(",", parts)

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    pattern_spans = F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)
    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


@only_result
def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity of their four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir), shingle_words=4, percent=85
    )


@only_result
def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's expected grade (toxic < junk < clean)."""
    docs = read_table(spark, data_dir)
    quality = col("quality")
    toxic = col("toxic")
    grade = (
        when(toxic == 1, TOXIC).when(quality == 0, JUNK).when(quality > toxic, CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return grade_documents(docs, fit_quality_model(docs, ratings), min_grade=CLEAN)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and report counts and a text digest."""
    return remove_repeated_passages(read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


@only_result
def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 4096-token sequences and report the position of each piece."""
    vocabulary = Vocabulary(spark, tokenizer_file(WORD_BPE_FILE, tokenizer_dir))
    return pack_by_retrieval(
        read_table(spark, data_dir), vocabulary, EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = Vocabulary(spark, tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    return bpe.encode_documents(
        read_table(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_table(spark, data_dir))


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read it back and report each document."""
    store_dir = output or create_scratch_folder(spark, "token-store")
    vocabulary = Vocabulary(spark, tokenizer_file(BYTE_BPE_FILE, tokenizer_dir))
    write_token_store(read_table(spark, data_dir), store_dir, vocabulary, EOS_TOKEN_ID)
    stored = read_token_store(spark, store_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir))
    return cleaned.select("*", size("removed").cast("long").alias("n_removed"))
