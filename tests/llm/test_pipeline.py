"""End-to-end pipeline tests on a corpus with one synthetic case for each stage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

import corpus_pipeline
from linkgauge.llm.queries import WORD_BPE_FILE
from tests.compare import to_records
from tests.llm.corpus import (
    documents,
    replace_words,
    reference_token_ids,
    edge_case_rows,
    random_text,
)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_text = random_text(1, 300)
    text_before_secret = random_text(2, 80)
    rows = edge_case_rows() + [
        (1, "buy now " * 100),
        (2, clean_text),
        (3, clean_text.replace(" ", "\t")),
        (4, replace_words(clean_text, 1, 3)),
        # This password is a dummy test value.
        (5, f"{text_before_secret} password=not-a-real-one-123"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = defaultdict(list)
    for segment in to_records(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")
    ):
        packed[segment["doc_id"], segment["doc_tokens"]] += np.frombuffer(
            segment["ids"], "<u4"
        ).tolist()

    expected_docs = [
        (2, clean_text),
        (5, f"{text_before_secret} [SECRET]"),
        (None, random_text(9009, 80)),
    ]
    expected_docs += {row for row in rows if row[0] in (9005, 9006, 9008)}
    encoded = (
        (doc_id, [*reference_token_ids(WORD_BPE_FILE, text), 2])
        for doc_id, text in expected_docs
    )
    assert packed == {(doc_id, len(ids)): ids for doc_id, ids in encoded}


def test_stages_preserve_schema_on_empty_input(spark):
    docs = documents(spark, [])
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes and result.isEmpty()
    assert pack(spark, docs, "").isEmpty()
