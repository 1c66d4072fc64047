"""Byte-level BPE encoding by dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So among the tokens that
end at a position, only one is compatible with the last token of the preceding prefix. An
Aho-Corasick automaton finds the tokens that are suffixes of each prefix, the compatible one is
stored, and the encoding is recovered by backtracking. Runtime is linear in the text length,
regardless of word length.

Encoding and decoding each take a single scan with no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from linkgauge.llm.arrays import (
    to_binary_array,
    binary_to_bytes,
    from_binary_array,
    rebatch_by_size,
    iter_array_slices,
)
from linkgauge.llm.documents import doc_id, text
from linkgauge.llm.tokens import PieceCache, Vocabulary, flatten, splits_at_words

# Bytes that map to themselves in a byte-level vocabulary. The others map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including null ids and duplicate rows.

    Token ids are little-endian unsigned 32-bit integers. Special tokens are not added, but any that
    appear in the text are encoded as their ids. Null or empty text produces no tokens. If
    ``decode`` is set, the same pass also decodes the ids into a ``decoded`` column.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = vocabulary.per_worker(
            "prefixes",
            lambda source: PieceCache(PrefixEncoder(source).encode, vocabulary.dtype),
        )
        for batch in rebatch_by_size(batches):
            ids, offsets = cache.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(ids.astype("<u4"), offsets),
            }
            if decode:
                columns["decoded"] = _token_ids_to_bytes(
                    columns["ids"], vocabulary
                ).cast(pa.string())
            yield pa.record_batch(columns)

    schema = "doc_id long, ids binary" + (", decoded string" if decode else "")
    return docs.select(doc_id(), text()).mapInArrow(encode, schema)


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ids from ``encode_documents``, keeping special tokens. Invalid UTF-8 becomes U+FFFD.

    Null decodes to an empty string. An out-of-vocabulary id raises an error.
    """

    @arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        chunks = iter_array_slices(values.fill_null(b""))
        return pa.concat_arrays(
            [_token_ids_to_bytes(chunk, vocabulary) for chunk in chunks]
        )

    return make_valid_utf8(decode(ids).cast("string"))


def _token_ids_to_bytes(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    tokens, offsets = from_binary_array(ids, "<u4")
    data, token_offsets = binary_to_bytes(
        vocabulary.per_worker("spellings", token_bytes).take(tokens)
    )
    return to_binary_array(data, token_offsets[offsets])


def token_bytes(source: str) -> pa.Array:
    """Return the bytes of each token in the tokenizer JSON, indexed by token id."""
    spec = json.loads(source)
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    bytes_by_id = {
        token_id: token_str.translate(byte_decoder).encode("latin-1")
        for token_str, token_id in spec["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
    )


class PrefixEncoder:
    """A byte-level BPE encoder built from the contents of a tokenizer JSON file."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        _require_plain_byte_level(spec)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str

        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        # Maps each token that BPE can produce to its merge: (rank, left token, right token).
        self._origin = {
            token_id: (-1, None, None)
            for token_str, token_id in vocab.items()
            if len(token_str) == 1
        }
        defined_ids = set(self._origin)
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            if not defined_ids.issuperset(pair):
                raise ValueError(
                    f"merge {rank} uses a token that only a later merge makes"
                )
            defined_ids.add(vocab[left + right])
            if self._origin.keys() >= set(pair) and self._stay_apart(*pair, until=rank):
                self._origin[vocab[left + right]] = (rank, *pair)

        self._suffixes = ahocorasick.Automaton()
        for token_str, token_id in vocab.items():
            if token_id in self._origin:
                self._suffixes.add_word(token_str, (token_id, len(token_str)))
        self._suffixes.make_automaton()
        self._compatible = lru_cache(1 << 17)(self._stay_apart)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flatten([list(self._encode_text(input_text)) for input_text in texts])

    def _encode_text(self, input_text: str) -> Iterator[int]:
        for part in self._at_special.split(input_text):
            if part in self._special:
                yield self._special[part]
            else:
                for word, _ in self._words(part):
                    yield from self._encode_word(word)

    def _encode_word(self, word: str) -> list[int]:
        is_compatible = self._compatible
        last_token: list[tuple[int, int] | None] = [None] * len(word)
        for end, match in self._suffixes.iter(word):
            if last_token[end] is None:
                token, length = match
                if length > end or is_compatible(last_token[end - length][0], token):
                    last_token[end] = match
        tokens, end = [], len(word) - 1
        while end >= 0:
            token, length = last_token[end]
            tokens.append(token)
            end -= length
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the tokens' shared boundary.

        Merges on both sides of the boundary are undone, latest first. BPE applies the leftmost of
        equal-rank merges first, so a merge across the boundary takes precedence over one to its
        right but not over one to its left.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank, _, inner_left = self._origin[left]
            right_rank, inner_right, _ = self._origin[right]
            if left_rank > right_rank:
                left, until = inner_left, left_rank
            elif right_rank >= 0:
                right, until = inner_right, right_rank + 1
            else:
                return True
        return False


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not splits_at_words(spec)
    ):
        raise ValueError("the tokenizer is not a plain byte-level BPE")
