"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the joins. Secrets are redacted after deduplication
so that redaction cannot make distinct documents look like duplicates. Each stage is materialized as
Parquet and read back by the next, and all but the last preserve their input columns.

The first stage drops rows with null or empty text, and the second deduplicates repeated rows. A row
with a null id can be dropped as an exact duplicate but never as a near-duplicate. Other columns
pass through regardless of their names and values, and empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkgauge.llm.documents import read_table
from linkgauge.llm.exact_dedup import drop_exact_duplicates
from linkgauge.llm.jaccard_join import drop_near_duplicates
from linkgauge.llm.packing import pack_by_retrieval
from linkgauge.llm.queries import EOS_TOKEN_ID, WORD_BPE_FILE
from linkgauge.llm.repetition import drop_repetitive
from linkgauge.llm.secret_scan import redact_secrets
from linkgauge.llm.tokens import Vocabulary, tokenizer_file
from linkgauge.sources.scratch import only_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and random-looking tokens without dropping their documents."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning chunks with token ids and a checksum."""
    chunks_df = pack_by_retrieval(
        docs, Vocabulary(spark, tokenizer_file(WORD_BPE_FILE)), EOS_TOKEN_ID
    )
    return chunks_df.selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = only_result(stage)(spark, docs, sf_dir)
    return docs
