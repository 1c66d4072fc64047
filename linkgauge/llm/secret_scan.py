"""Detect secrets using three fixed regex patterns and statistical randomness tests.

Each long token is tested against the null hypothesis that it is random. If the hypothesis is
rejected, the token is treated as ordinary text; otherwise it is reported. Test power increases with
length, so the Benjamini-Hochberg procedure sets a corpus-wide cutoff for each stratum (encoding and
length band): among a stratum's tokens treated as ordinary text, the expected fraction of random
ones is at most ``false_discovery_rate``. Tokens have at least 20 characters. A candidate matching
no encoding, such as a path with both ``/`` and ``-``, is tested as subtokens, and overlapping
detections are merged into one span.

The corpus is scanned twice: once to build a p-value histogram and once to find the spans. Only the
histogram is shuffled, and its size is independent of the corpus size.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from linkgauge.llm.documents import wrap_rows, doc_id, text, unwrap_rows
from linkgauge.llm.randomness import combined_p_value, infer_encoding

FALSE_DISCOVERY_RATE = 0.01
RANDOM_KIND = "random"
# P-values are binned on a log scale: level L holds those at or just below 2 ** (-L / 8).
_LEVELS_PER_BIT = 8
_MAX_LEVEL = 64 * _LEVELS_PER_BIT

Stratum = tuple[str, int]
Span = tuple[str, int, int]


class _Rule(NamedTuple):
    """A regex rule with a minimum length for ``group``. ``hint`` is used to prefilter texts."""

    pattern: str
    group: int
    min_length: int
    hint: str


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
PATTERNS = {
    "assign": _Rule(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        hint="(?i)passw|secret|token|api_?key",
    ),
    "access": _Rule("AKIA[A-Z0-9]+", group=0, min_length=18, hint="AKIA"),
    "hex": _Rule("[0-9a-f]{16,}", group=0, min_length=16, hint="[0-9a-f]{16}"),
}
_TOKEN_RULE = _Rule(
    "([A-Za-z0-9+/_-]{20,})={0,2}", group=1, min_length=20, hint="[A-Za-z0-9+/_-]{20}"
)
# Either pair of symbols may be part of a key or delimit it from the surrounding text.
_SUBTOKEN_PATTERNS = [
    re.compile(f"([A-Za-z0-9{symbols}]{{{_TOKEN_RULE.min_length},}})={{0,2}}")
    for symbols in ("", "+/", "_-")
]


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` for every row, including null ids and duplicates.

    A span is (``kind``, ``start``, ``end``) in code points, end exclusive. Its kind is either a key
    of ``PATTERNS``, whose full matches are always reported, or ``random`` for a token that tests as
    random and is not contained in such a match. Spans are sorted by start, with ties broken by kind
    in the order listed. Null or empty texts have no spans.
    """
    cutoffs = calibrate_cutoffs(docs, false_discovery_rate)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, cutoffs)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(span_type),
        )

    return docs.select(doc_id(), detect_spans(text()).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return all rows, replacing each span or group of overlapping spans with one ``mask``."""
    cutoffs = calibrate_cutoffs(docs, false_discovery_rate)

    @arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts: list[str | None] = [None] * len(texts)
        for row, spans in _find_spans(texts, cutoffs).items():
            redacted_texts[row] = _mask_spans(texts[row].as_py(), spans, mask)
        return pa.array(redacted_texts, pa.string())

    return unwrap_rows(wrap_rows(docs, redact(text()).alias("redacted")), "redacted")


def calibrate_cutoffs(
    docs: DataFrame, false_discovery_rate: float
) -> dict[Stratum, int]:
    """Return the lowest level classified as non-random, for each stratum that has one."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_counts = Counter(
            (*stratum, level)
            for batch in batches
            for *_, stratum, level in _score_tokens(batch["text"])
        )
        if bin_counts:
            columns = zip(*((*bin_key, count) for bin_key, count in bin_counts.items()))
            yield pa.record_batch(
                dict(zip(("encoding", "band", "level", "tokens"), columns))
            )

    histogram = (
        docs.select(text())
        .mapInArrow(
            build_histogram, "encoding string, band long, level long, tokens long"
        )
        .groupBy("encoding", "band", "level")
        .agg(F.sum("tokens"))
    )
    strata: dict[Stratum, dict[int, int]] = defaultdict(dict)
    for encoding, band, level, n_tokens in histogram.collect():
        strata[encoding, band][level] = n_tokens
    cutoffs = {
        key: benjamini_hochberg_cutoff(counts, false_discovery_rate)
        for key, counts in strata.items()
    }
    return {key: level for key, level in cutoffs.items() if level is not None}


def benjamini_hochberg_cutoff(
    counts_by_level: Mapping[int, int], fdr: float
) -> int | None:
    """Return the level of the largest p-value rejected by Benjamini-Hochberg, if any."""
    total = rank = sum(counts_by_level.values())
    for level in sorted(counts_by_level):
        if 2 ** (-level / _LEVELS_PER_BIT) <= fdr * rank / total:
            return level
        rank -= counts_by_level[level]
    return None


def _iter_matches(texts: pa.Array, rule: _Rule) -> Iterator[tuple[int, re.Match]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.hint)
    ).to_pylist():
        for match in re.finditer(rule.pattern, texts[row].as_py()):
            if len(match[rule.group]) >= rule.min_length:
                yield row, match


def _extract_tokens(candidate: re.Match) -> list[re.Match]:
    """Return the candidate if it fits an encoding, else long subtokens that do, sorted by start."""
    if infer_encoding(candidate[_TOKEN_RULE.group]):
        return [candidate]
    subtokens = (
        match
        for pattern in _SUBTOKEN_PATTERNS
        for match in pattern.finditer(candidate.string, *candidate.span())
    )
    return sorted(
        {match.span(): match for match in subtokens}.values(), key=re.Match.span
    )


def _score_tokens(texts: pa.Array) -> Iterator[tuple[int, re.Match, Stratum, int]]:
    """Yield the row index, match, stratum and p-value level of each token."""
    for row, candidate in _iter_matches(texts, _TOKEN_RULE):
        for match in _extract_tokens(candidate):
            token = match[_TOKEN_RULE.group]
            encoding = infer_encoding(token)
            p_value = combined_p_value(token, encoding)
            level = (
                int(-_LEVELS_PER_BIT * math.log2(p_value)) if p_value else _MAX_LEVEL
            )
            band = int(2 * math.log2(len(token)))
            yield row, match, (encoding, band), min(level, _MAX_LEVEL)


def _find_spans(
    texts: pa.Array, cutoffs: Mapping[Stratum, int]
) -> dict[int, list[Span]]:
    """Return secret spans keyed by row index, omitting rows with none."""
    pattern_spans: dict[int, list[Span]] = defaultdict(list)
    random_spans: dict[int, list[Span]] = defaultdict(list)
    for kind, rule in PATTERNS.items():
        for row, match in _iter_matches(texts, rule):
            pattern_spans[row].append((kind, *match.span()))
    for row, match, stratum, level in _score_tokens(texts):
        if level < cutoffs.get(stratum, math.inf):
            start, end = match.span()
            if random_spans[row] and start < random_spans[row][-1][2]:
                _, start, prev_end = random_spans[row].pop()
                end = max(end, prev_end)
            random_spans[row].append((RANDOM_KIND, start, end))
    return {
        row: _merge_spans(pattern_spans[row], random_spans[row])
        for row in pattern_spans.keys() | random_spans.keys()
    }


def _merge_spans(pattern_spans: list[Span], random_spans: list[Span]) -> list[Span]:
    def get_start(span: Span) -> int:
        return span[1]

    pattern_spans = sorted(pattern_spans, key=get_start)
    max_ends = [0, *accumulate((end for *_, end in pattern_spans), max)]
    uncovered = [
        span
        for span in random_spans
        if max_ends[bisect_right(pattern_spans, span[1], key=get_start)] < span[2]
    ]
    return sorted(pattern_spans + uncovered, key=get_start)


def _mask_spans(content: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [content[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, content[cursor:]])
