"""Quality filters based on the fraction of a text in duplicate n-grams and duplicate lines.

Each document is evaluated independently, so the job is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from linkgauge.llm.arrays import lengths_to_offsets, iter_array_slices
from linkgauge.llm.documents import wrap_rows, doc_id, text, unwrap_rows
from linkgauge.llm.words import ROLLING_BASE, WordSpans, splitmix64, hash_spans

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 3
# Maximum fraction of word characters in duplicate n-grams (by length) and duplicate lines,
# from Rae et al., "Scaling Language Models" (2021), table A1.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    min_words: int = 50
    max_repeat_word_percent: int = 50
    line_limit: float = LINE_LIMIT
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def limits(self) -> dict[str, float]:
        ngram_limits = {f"{n}gram": limit for n, limit in self.ngram_limits.items()}
        return {"line": self.line_limit, **ngram_limits}


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return metrics and filter results for every row, regardless of id and including duplicates.

    ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` describe the text.
    ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line. ``n_repeat_words``
    counts the words in 3-word windows that occur more than once, including first occurrences.
    ``base_failed`` flags texts that are too short (including null and empty texts) or consist
    mostly of such words.

    ``dup_line_share`` and ``dup_<n>gram_share`` are the fractions of word characters in lines and
    n-grams that duplicate an earlier one. A row is ``kept`` unless it fails the base rules or a
    fraction is strictly above its limit.
    """
    with_metrics = docs.select(doc_id(), _repetition_metrics(rules))
    return with_metrics.select(
        "doc_id",
        *(col("measures")[name].alias(name) for name in _COUNT_COLUMNS),
        _fails_base_rules(rules).alias("base_failed"),
        _passes_rules(rules).alias("kept"),
        *(
            _duplicate_char_fraction(unit).alias(f"dup_{unit}_share")
            for unit in rules.limits()
        ),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the input rows that ``evaluate_repetition`` marks as ``kept``, unchanged."""
    return unwrap_rows(
        wrap_rows(docs, _repetition_metrics(rules)).filter(_passes_rules(rules))
    )


def _duplicate_char_fraction(unit: str) -> Column:
    return col(f"measures.chars_{unit}") / greatest("measures.word_chars", lit(1))


def _fails_base_rules(rules: RepetitionRules) -> Column:
    n_words = col("measures.n_words")
    n_repeated = col("measures.n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_word_percent * n_words
    )


def _passes_rules(rules: RepetitionRules) -> Column:
    condition = ~_fails_base_rules(rules)
    for unit, limit in rules.limits().items():
        condition &= _duplicate_char_fraction(unit) <= limit
    return condition


def _repetition_metrics(rules: RepetitionRules) -> Column:
    names = [*_COUNT_COLUMNS, *(f"chars_{unit}" for unit in rules.limits())]
    ngram_sizes = list(rules.ngram_limits)

    @arrow_udf(", ".join(f"{name} long" for name in names))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        results = [
            _compute_metrics(WordSpans(chunk), ngram_sizes)
            for chunk in iter_array_slices(texts)
        ]
        columns = [
            np.concatenate([metrics[name] for metrics in results]) for name in names
        ]
        return pa.StructArray.from_arrays(
            [column.astype(np.int64) for column in columns], names
        )

    return metrics_udf(text()).alias("measures")


def _compute_metrics(
    words: WordSpans, ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    text_indices = words.texts()
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.starts, continuation_bytes, "right") - 1
    extra_bytes = np.bincount(word_indices, minlength=len(text_indices))
    char_offsets = lengths_to_offsets(words.ends - words.starts - extra_bytes)

    def sum_by_text(
        first_words: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[first_words], weights, len(words.counts))

    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in SYMBOLS])
    )
    first, stop = _find_repeated_lines(words, text_indices)
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.byte_offsets)),
        "n_dup_lines": sum_by_text(first),
        "chars_line": sum_by_text(first, char_offsets[stop] - char_offsets[first]),
    }
    for n, starts, is_first in _find_repeated_ngrams(
        words, text_indices, max([BASE_WINDOW, *ngram_sizes])
    ):
        if n == BASE_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                starts, _non_overlapping_ends(starts, n) - starts
            )
        if n in ngram_sizes:
            first = starts[~is_first]
            duplicate_chars = (
                char_offsets[_non_overlapping_ends(first, n)] - char_offsets[first]
            )
            metrics[f"chars_{n}gram"] = sum_by_text(first, duplicate_chars)
    return metrics


def _non_overlapping_ends(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the end of each n-gram, clipped to the start of the next one."""
    return np.minimum(starts + n, np.append(starts[1:], starts[-1:] + n))


def _flag_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: hashes that occur more than once, and the first occurrence of each hash."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first occurrence.
    return (
        np.bincount(codes)[codes] > 1,
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
    )


def _find_repeated_ngrams(
    words: WordSpans, text_indices: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield n, the starts of repeated n-grams and a first-occurrence mask, for n in 2..``max_n``.

    Each rolling hash is seeded with its text index and extended by one word per step. Only a
    repeated n-gram can be the prefix of a longer repeated one, so the rest are pruned at each step.
    """
    hashes = words.hashes()
    starts = np.arange(len(hashes))
    text_ends = words.offsets[1:][text_indices]
    ngram_hashes = splitmix64(np.arange(len(words.counts)))[text_indices] + hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        ngram_hashes = ngram_hashes[in_bounds] * ROLLING_BASE + hashes[starts + n - 1]
        is_repeated, is_first = _flag_duplicates(ngram_hashes)
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        yield n, starts, is_first[is_repeated]


def _find_repeated_lines(
    words: WordSpans, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index ranges of lines that duplicate an earlier line in the same text."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.byte_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.byte_offsets[1:], newlines]))
    first, stop = np.searchsorted(words.starts, starts), np.searchsorted(
        words.starts, ends
    )
    starts, ends, first, stop = (
        column[stop > first] for column in (starts, ends, first, stop)
    )
    _, is_first = _flag_duplicates(
        hash_spans(words.data, starts, ends - starts) + splitmix64(text_indices[first])
    )
    return first[~is_first], stop[~is_first]
