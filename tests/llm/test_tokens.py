"""Test cached tokenisation and the prefix encoder against the tokenizers library."""

from __future__ import annotations

import json
from collections import Counter
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkgauge.llm import bpe
from linkgauge.llm import tokens as tokenizing
from linkgauge.llm.queries import BYTE_BPE_FILE, WORD_BPE_FILE, bpe_round_trip
from linkgauge.llm.tokens import PieceCache, Vocabulary, tokenizer_file
from tests.llm.corpus import (
    UNICODE_TEXT,
    to_multiset,
    digest,
    documents,
    library,
    reference_token_ids,
    edge_case_rows,
)

FRAGMENTS = [
    *UNICODE_TEXT,
    *" \n\t\r.,q'　  ᠎﻿̸",
    *(
        "  ",
        "\n\n",
        "q.",
        "'s",
        "'LL",
        "the",
        " the",
        "ing",
        "aaaa",
        "!!",
        "2025",
        "x" * 30,
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|endof"),
]


def edge_case_texts(count: int) -> list[str]:
    rng = Random(count)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)
    ]
    code_points = [
        point for point in range(0, 0x20000, 7) if not 0xD800 <= point < 0xE000
    ]
    return [*texts, "".join(f"{chr(point)}  a{chr(point)}." for point in code_points)]


def as_lists(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def load_tokenizer_spec(name: str) -> dict:
    return json.loads(Path(tokenizer_file(name)).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_splitting_and_caching_preserve_token_ids(spark, name):
    vocabulary = Vocabulary(spark, tokenizer_file(name))
    texts = edge_case_texts(8000)
    assert vocabulary.splits_at_words
    for _ in range(2):
        actual = as_lists(*vocabulary.encode(pa.array(texts)))
        assert actual == [reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_all_latin_1_character_pairs_match_reference(spark, name):
    texts = [" ".join(f"x{chr(a)}{chr(b)}s" for b in range(256)) for a in range(256)]
    actual = Vocabulary(spark, tokenizer_file(name)).encode(pa.array(texts))
    assert as_lists(*actual) == [reference_token_ids(name, text) for text in texts]


def test_plain_words_skip_per_word_normalisation_and_splitting(spark, monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE_FILE))
    spy = Mock(wraps=tokenizer, model=tokenizer.model)
    monkeypatch.setattr(tokenizing, "_load", lambda source: spy)
    text = "Über zebra crossings!\nFaçades; quixotic señores?"
    actual = Vocabulary(spark, tokenizer_file(WORD_BPE_FILE)).encode(pa.array([text]))
    assert as_lists(*actual) == [reference_token_ids(WORD_BPE_FILE, text)]
    tokenizer_input = "".join(
        line for call in spy.encode_batch_fast.mock_calls for line in call.args[0]
    )
    assert not any(word.strip("!;?") in tokenizer_input for word in text.split())


def test_unrecognised_tokenizer_receives_unsplit_texts(spark, tmp_path):
    spec = load_tokenizer_spec(BYTE_BPE_FILE)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "spaced.json").write_text(json.dumps(spec))
    expected = Tokenizer.from_file(str(path)).encode("one.\ntwo").ids
    assert as_lists(*Vocabulary(spark, str(path)).encode(pa.array(["one.\ntwo"]))) == [
        expected
    ]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.PrefixEncoder(json.dumps(spec))


def test_prefix_encoder_matches_reference_under_cache_pressure():
    encoder = bpe.PrefixEncoder(json.dumps(load_tokenizer_spec(BYTE_BPE_FILE)))
    cache = PieceCache(encoder.encode, np.dtype("<u2"), slots=64)
    runs = [
        symbol * length
        for symbol in ("a", "-", " ", "ab", "0")
        for length in range(1, 70)
    ]
    for texts in (edge_case_texts(3000), runs, runs):
        assert as_lists(*cache.encode(pa.array(texts))) == [
            reference_token_ids(BYTE_BPE_FILE, t) for t in texts
        ]


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_tables_match_reference_even_with_unreachable_tokens(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 25:
        pair = rng.choices(tokens, k=2)
        if (token := "".join(pair)) not in tokens and len(token) < 7:
            tokens.append(token)
            merges.append(pair)
    pre_tokenizer = load_tokenizer_spec(BYTE_BPE_FILE)["pre_tokenizer"]
    model = {
        "type": "BPE",
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    spec = {
        "added_tokens": [],
        "normalizer": None,
        "pre_tokenizer": pre_tokenizer,
        "model": model,
    }
    texts = ["".join(rng.choices("ab", k=length)) for length in range(200)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(json.dumps(spec)).encode_batch(texts)
    ]
    assert as_lists(*bpe.PrefixEncoder(json.dumps(spec)).encode(texts)) == expected


def test_edge_case_rows_round_trip(spark, byte_bpe):
    rows = [*edge_case_rows(), (1, "z" * 300_000), *enumerate(edge_case_texts(50), 2)]
    encoded_df = bpe.encode_documents(documents(spark, rows), byte_bpe)
    expected = (
        (doc_id, packed(reference_token_ids(BYTE_BPE_FILE, text)), text or "")
        for doc_id, text in rows
    )
    assert to_multiset(
        encoded_df.withColumn("text", bpe.decode_token_ids("ids", byte_bpe))
    ) == Counter(expected)


def test_decoding_random_token_ids_matches_reference(spark, byte_bpe):
    rng = Random(1)
    id_lists = [
        rng.choices([*range(256), 50256], k=rng.randint(0, 9)) for _ in range(3000)
    ]
    df = spark.createDataFrame(pa.table({"ids": [*map(packed, id_lists), None]}))
    texts = [
        library(BYTE_BPE_FILE).decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, []]
    ]
    assert to_multiset(
        df.select(bpe.decode_token_ids("ids", byte_bpe).alias("text"))
    ) == Counter(zip(texts))


def test_sample_round_trip_matches_reference(spark, sample_dir, sample_rows):
    expected = Counter(
        (doc_id, len(ids), sha256(packed(ids)).hexdigest(), digest(text))
        for doc_id, text in sample_rows
        for ids in [reference_token_ids(BYTE_BPE_FILE, text)]
    )
    assert to_multiset(bpe_round_trip(spark, sample_dir)) == expected


def test_encoding_empty_input_returns_no_rows(spark, byte_bpe):
    assert not to_multiset(bpe.encode_documents(documents(spark, []), byte_bpe))
