"""Tokenise a corpus, packing each document's token ids into one little-endian binary value.

Most words in a corpus are repeats. Texts are therefore split into pieces at guaranteed token
boundaries, and each worker caches the encoded pieces and sends only cache misses to the encoder.
The resulting ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from linkgauge.llm.arrays import (
    to_binary_array,
    binary_to_bytes,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from linkgauge.llm.documents import doc_id, text
from linkgauge.llm.words import load_span_prefixes, splitmix64

# Takes strings and returns their concatenated token ids and each string's start offset.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# Cannot occur within a piece, because texts are always split between a letter and a full stop.
_SEPARATOR = "q."
# Punctuation that is split from the preceding word. Excludes characters common in special tokens.
_IS_MARK = np.isin(np.arange(256), list(b',.;:!?")#$%&*'))
# Latin-1 letters, whose normalisation does not depend on adjacent letters.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_WORD_END = "</w>"
# Tokenizer pipeline steps known never to depend on context across a split point.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A ``tokenizers`` JSON file, loaded on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            source = file.read()
        self.size = max(Tokenizer.from_str(source).get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.splits_at_words = splits_at_words(json.loads(source))
        self._shared = spark.sparkContext.broadcast({"source": source})

    def per_worker(self, name: str, factory: Callable[[str], object]):
        """Apply ``factory`` to the tokenizer JSON, caching the result per worker across tasks."""
        cache = self._shared.value
        if name not in cache:
            cache[name] = factory(cache["source"])
        return cache[name]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokenizer's ids and each text's offset, without adding special tokens."""
        if not self.splits_at_words:
            tokenizer = self.per_worker("tokenizer", _load)
            encodings = tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids, offsets = flatten([encoding.ids for encoding in encodings])
            return ids.astype(self.dtype), offsets
        return self.per_worker(
            "library",
            lambda source: PieceCache(_build_piece_encoder(source), self.dtype),
        ).encode(texts)


def tokenize(docs: DataFrame, vocabulary: Vocabulary, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row. ``ids`` ends with ``eos_id``, so it is never empty."""
    if not 0 <= eos_id < vocabulary.size:
        raise ValueError(f"the end id {eos_id} is not in the vocabulary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            ids, offsets = vocabulary.encode(batch["text"])
            with_eos = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": to_binary_array(*with_eos)}
            )

    return docs.select(doc_id(), text()).mapInArrow(encode, "doc_id long, ids binary")


def count_token_ids(
    tokenized: DataFrame,
    vocabulary: Vocabulary,
    select_ids: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda ids, offsets: ids,
) -> np.ndarray:
    """Count occurrences of each token id among those ``select_ids`` returns (all by default)."""
    size, dtype = vocabulary.size, vocabulary.dtype
    return sum_by_token_id(
        tokenized.select("ids"),
        size,
        lambda batch: np.bincount(
            select_ids(*from_binary_array(batch["ids"], dtype)), minlength=size
        ),
    )


def sum_by_token_id(
    tokenized: DataFrame,
    size: int,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum the per-batch integer vectors from ``aggregate_batch``, each indexed by token id."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in rebatch_by_size(batches, "ids"):
            total += aggregate_batch(batch).astype(np.int64)
        nonzero_ids = np.flatnonzero(total)
        yield pa.record_batch({"id": nonzero_ids, "amount": total[nonzero_ids]})

    partial_sums = tokenized.mapInArrow(compute_partial_sums, "id long, amount long")
    totals_by_id = (
        partial_sums.groupBy("id").agg(F.sum("amount").alias("amount")).toArrow()
    )
    sums = np.zeros(size, np.int64)
    sums[totals_by_id["id"].to_numpy()] = totals_by_id["amount"].to_numpy()
    return sums


def flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), np.int64, offsets[-1]), offsets


class PieceCache:
    """A text encoder that keeps the ids of short pieces in a fixed-size, direct-mapped cache.

    Each piece hashes to one slot, which stores its bytes as the key, so cache hits are exact. On a
    collision, the new piece evicts the existing entry.
    """

    KEY_BYTES = 23
    MAX_IDS = 8

    def __init__(
        self, encoder: Encoder, dtype: np.dtype, slots: int = 1_500_000
    ) -> None:
        self._encoder = encoder
        self._keys = np.zeros((slots, 3), np.uint64)
        self._ids = np.zeros(slots * self.MAX_IDS, dtype)
        self._counts = np.zeros(slots, np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = binary_to_bytes(texts)
        is_split_point = find_split_points(data)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = to_binary_array(data, split_points).dictionary_encode()
        id_buffer, starts, counts = self._look_up(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        counts = counts[piece_indices]
        offsets = lengths_to_offsets(counts)[
            np.searchsorted(split_points, text_offsets)
        ]
        return id_buffer[concat_ranges(starts[piece_indices], counts)], offsets

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer, with the start offset and id count of each distinct piece."""
        data, offsets = binary_to_bytes(pieces)
        sizes = np.diff(offsets)
        key_offsets = np.array([0, 8, 16])
        keys = load_span_prefixes(
            data, offsets[:-1, None] + key_offsets, sizes[:, None] - key_offsets
        )
        keys[:, 2] |= sizes.astype(np.uint64) << np.uint64(56)
        hashes = splitmix64(
            splitmix64(splitmix64(keys[:, 0]) + keys[:, 1]) + keys[:, 2]
        )
        slots = (hashes % np.uint64(len(self._keys))).astype(np.int64)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1) & (
            sizes <= self.KEY_BYTES
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        starts, counts = np.empty((2, len(sizes)), np.int64)
        counts[hits] = self._counts[slots[hits]]
        starts[hits] = lengths_to_offsets(counts[hits])[:-1]
        cached_ids = self._ids[concat_ranges(slots[hits] * self.MAX_IDS, counts[hits])]
        new_ids, new_offsets = self._encoder(
            pieces.take(misses).view(pa.string()).to_pylist()
        )
        starts[misses], counts[misses] = len(cached_ids) + new_offsets[:-1], np.diff(
            new_offsets
        )
        id_buffer = np.concatenate([cached_ids, new_ids.astype(cached_ids.dtype)])

        misses = misses[
            (sizes[misses] <= self.KEY_BYTES) & (counts[misses] <= self.MAX_IDS)
        ]
        target_slots, first_indices = np.unique(slots[misses], return_index=True)
        misses = misses[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses],
            counts[misses],
        )
        ids_to_cache = id_buffer[concat_ranges(starts[misses], counts[misses])]
        self._ids[concat_ranges(target_slots * self.MAX_IDS, counts[misses])] = (
            ids_to_cache
        )
        return id_buffer, starts, counts


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over all byte offsets, including the end.

    A word-splitting tokenizer always splits at a space or line feed that follows non-whitespace,
    and at a comma, full stop or similar punctuation that follows an ASCII letter.
    """
    ends_non_whitespace = data > 0x20
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    ends_non_whitespace[1:] &= data[:-1] != 0xC2
    ends_non_whitespace[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = _IS_MARK.take(data)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        is_whitespace[1:] & ends_non_whitespace[:-1]
        | is_punctuation[1:] & is_letter[:-1]
    )
    return is_split_point


def _load(source: str) -> Tokenizer:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _build_piece_encoder(source: str) -> Encoder:
    """Build an encoder that batches pieces using a separator token, dropped from the output."""
    tokenizer = _load(source)
    tokenizer.add_special_tokens([_SEPARATOR])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks = [
            _SEPARATOR.join([*pieces[i : i + 256], ""])
            for i in range(0, len(pieces), 256)
        ]
        encodings = tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids, _ = flatten([encoding.ids for encoding in encodings])
        ends = np.flatnonzero(ids == separator_id)
        return ids[ids != separator_id], np.append(0, ends - np.arange(len(ends)))

    return (
        _with_plain_word_fast_path(encode, tokenizer)
        if _uses_end_of_word_suffix(json.loads(source))
        else encode
    )


def _with_plain_word_fast_path(
    fallback_encoder: Encoder, tokenizer: Tokenizer
) -> Encoder:
    """Wrap an encoder to send single words of Latin-1 letters directly to the tokenizer's model.

    For these words, normalisation, pre-tokenisation and separator handling take three times as long
    as the BPE merges. Their byte-level form can be precomputed per letter, and the last token of
    each word marks its end.
    """

    def to_byte_level(letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = [
        to_byte_level(char) if char in _PLAIN_LETTERS else " "
        for char in map(chr, range(256))
    ]
    bpe_tokenizer = Tokenizer(tokenizer.model)
    bpe_tokenizer.pre_tokenizer = WhitespaceSplit()
    vocabulary = bpe_tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(_WORD_END)
        ]
    ] = True

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        chunks = (" ".join(words[i : i + 64]) for i in range(0, len(words), 64))
        encodings = bpe_tokenizer.encode_batch_fast(
            [chunk.translate(translation_table) for chunk in chunks]
        )
        ids, _ = flatten([encoding.ids for encoding in encodings])
        return ids, np.append(0, np.flatnonzero(is_word_end[ids]) + 1)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = pa.array(pieces, pa.string())
        is_word = pc.match_substring_regex(pieces, rf"\A[ \n]?[{_PLAIN_LETTERS}]+\z")
        is_word = is_word.to_numpy(zero_copy_only=False)
        id_buffer, (starts, counts) = np.empty(0, np.int64), np.empty(
            (2, len(pieces)), np.int64
        )
        for mask, encoder in ((is_word, encode_words), (~is_word, fallback_encoder)):
            ids, offsets = encoder(pieces.filter(mask).to_pylist())
            starts[mask], counts[mask] = len(id_buffer) + offsets[:-1], np.diff(offsets)
            id_buffer = np.concatenate([id_buffer, ids])
        return id_buffer[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    return encode


def _uses_end_of_word_suffix(spec: dict) -> bool:
    """Return whether the tokenizer is byte-level, drops spaces and uses an end-of-word suffix."""
    model = spec["model"]
    steps = spec["pre_tokenizer"].get("pretokenizers", [])
    return (
        [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and not any(
            steps[1].get(flag, True) for flag in ("add_prefix_space", "use_regex")
        )
        and not any(
            model.get(flag) for flag in ("continuing_subword_prefix", "ignore_merges")
        )
        and model.get("end_of_word_suffix") == _WORD_END
        and all(byte + _WORD_END in model["vocab"] for byte in ByteLevel.alphabet())
    )


def splits_at_words(spec: dict) -> bool:
    """Return whether ``find_split_points`` is safe to use. If not, texts are encoded whole."""

    def get_steps(stage: dict | None, field: str) -> list[dict]:
        return stage.get(field, [stage]) if stage else []

    def matches_any(step: dict, templates: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in template.items())
            for template in templates
        )

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        has_no_flags = not any(
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        data = np.frombuffer(content.encode(), np.uint8)
        has_no_splits = (
            not set(content) & set(" \n,.") and not find_split_points(data).any()
        )
        return has_no_flags and has_no_splits and content[-1] != _SEPARATOR[0]

    pre_tokenizers = get_steps(spec["pre_tokenizer"], "pretokenizers")
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            matches_any(step, _LOCAL_NORMALIZERS)
            for step in get_steps(spec["normalizer"], "normalizers")
        )
        and all(map(is_split_safe, spec["added_tokens"]))
        and not spec["model"].get("dropout")
    )
