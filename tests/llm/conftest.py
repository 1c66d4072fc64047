"""Tokenizer and sample corpus fixtures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from linkgauge.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE
from linkgauge.llm.tokens import Vocabulary, tokenizer_file


@pytest.fixture(scope="session")
def byte_bpe(spark) -> Vocabulary:
    return Vocabulary(spark, tokenizer_file(BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def word_bpe(spark) -> Vocabulary:
    return Vocabulary(spark, tokenizer_file(WORD_BPE_FILE))


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
