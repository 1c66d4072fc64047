"""Word-level edit similarity using Spark built-in functions.

Edits are counted in words, as in Lee et al., "Deduplicating Training Data Makes Language Models
Better" (2022). Each word is encoded as one character so that Spark's ``levenshtein`` can be used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    decode,
    exists,
    floor,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lpad,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

_FIRST_SUPPLEMENTARY_CODE_POINT = 0x10000
_CHUNK_WORDS = 1000
_SET_WORDS = 200
_BITMAP_BITS = 1024
_BITMAP_COLUMNS = [f"bits{i}" for i in range(_BITMAP_BITS // 64)]


def encode_words_as_chars(word_hashes: Column) -> Column:
    """Encode each word as one character. Two distinct words collide about once in a million."""

    def to_code_point(word_hash: Column) -> Column:
        return lpad(
            F.hex(word_hash.bitwiseAND(0xFFFFF) + _FIRST_SUPPLEMENTARY_CODE_POINT),
            8,
            "0",
        )

    return decode(unhex(concat_ws("", transform(word_hashes, to_code_point))), "UTF-32")


def is_edit_similar(text: Column, other: Column, percent: int) -> Column:
    """Check whether the Levenshtein distance is at most ``100 - percent``% of the longer length.

    ``levenshtein`` takes O(n * m) time even with a threshold, so long strings are first compared as
    sets and chunk by chunk. The resulting lower and upper bounds short-circuit most unrelated pairs
    and most near-duplicates. The result is still exact.
    """
    max_length = greatest(length(text), length(other))
    max_edits = floor(max_length.cast("long") * (100 - percent) / 100).cast("int")

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        chunks = (substring(side, start, _CHUNK_WORDS) for side in (text, other))
        return acc + levenshtein(*chunks)

    upper_bound = aggregate(
        sequence(lit(1), max_length, lit(_CHUNK_WORDS)), lit(0), add_chunk_distance
    )
    lower_bound = size(array_except(split(text, ""), split(other, "")))
    return (
        when(F.abs(length(text) - length(other)) > max_edits, False)
        .when(when(max_length > _SET_WORDS, lower_bound > max_edits), False)
        .when(when(max_length > _CHUNK_WORDS, upper_bound <= max_edits), True)
        .otherwise(call_function("levenshtein", text, other, max_edits) >= 0)
    )


def is_word_edit_similar(words: Column, other: Column, percent: int) -> Column:
    """Like :func:`is_edit_similar`, for arrays of word hashes, encoded as strings only if needed.

    Every occurrence of a word missing from the other array costs an edit, which gives a lower
    bound. Editing every mismatched position, or everything between the common prefix and suffix,
    gives an upper bound. These bounds short-circuit most pairs. The result is still exact.
    """
    sizes = size(words), size(other)
    max_edits = floor(greatest(*sizes).cast("long") * (100 - percent) / 100)
    min_matches = greatest(*sizes) - max_edits

    def compare_elementwise(*arrays: Column) -> Column:
        return zip_with(*arrays, lambda left, right: left.eqNullSafe(right))

    def check_distance(pair: Column) -> Column:
        return is_edit_similar(pair[0], pair[1], percent)

    def check_alignment(matches: Column) -> Column:
        reverse_matches = compare_elementwise(reverse(words), reverse(other))
        affix_length = (
            array_position(matches, False) + array_position(reverse_matches, False) - 2
        )
        return (
            (size(array_remove(matches, False)) >= min_matches)
            | (least(affix_length, *sizes) >= min_matches)
            | _evaluate_once(
                array(encode_words_as_chars(words), encode_words_as_chars(other)),
                check_distance,
            )
        )

    def check_lower_bound(missing_words: Column) -> Column:
        occurrences = F.filter(words, lambda word: array_contains(missing_words, word))
        return (size(missing_words) <= max_edits) & (size(occurrences) <= max_edits)

    is_similar = _evaluate_once(compare_elementwise(words, other), check_alignment)
    return when(
        _evaluate_once(array_except(words, other), check_lower_bound), is_similar
    ).otherwise(False)


def _evaluate_once(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``predicate(value)``, evaluating ``value`` once however often it is referenced."""
    return exists(array(value), predicate)


def build_word_bitmaps(lines: DataFrame) -> DataFrame:
    """Build a ``bitmap`` from the ``hashes`` of each ``line``, setting a bit per word occurrence.

    The struct also holds the line's ``size`` and the number of words lost to bit collisions
    (``hidden``). Lines with more words than bits are omitted, as they would saturate the bitmap.
    Duplicate rows do not affect the result.
    """
    words, position, word, occurrence = map(col, ("words", "at", "word", "repeat"))
    words_df = (
        lines.filter(size("hashes") <= _BITMAP_BITS)
        .select("line", sort_array("hashes").alias("words"))
        .select("*", posexplode(words).alias("at", "word"), lit(0).alias("repeat"))
    )
    # Count the earlier occurrences of each word with a binary search.
    for power in reversed(range(_BITMAP_BITS.bit_length() - 1)):
        lookback = occurrence + (1 << power)
        is_same_word = get(words, position - lookback) == word
        words_df = words_df.withColumn(
            "repeat", when(is_same_word, lookback).otherwise(occurrence)
        )
    bitmap_aggs = (
        bit_or(when(col("part") == part, col("mask")).otherwise(0)).alias(name)
        for part, name in enumerate(_BITMAP_COLUMNS)
    )
    num_collisions = col("size") - sum(map(bit_count, _BITMAP_COLUMNS))
    bit = pmod(F.hash(word, occurrence), lit(_BITMAP_BITS))
    return (
        words_df.select("line", "at", bit.alias("bit"))
        .selectExpr(
            "line",
            "at",
            "shiftright(bit, 6) AS part",
            "shiftleft(1L, bit & 63) AS mask",
        )
        .groupBy("line")
        .agg((F.max(position).cast("long") + 1).alias("size"), *bitmap_aggs)
        .select(
            "line",
            struct("size", num_collisions.alias("hidden"), *_BITMAP_COLUMNS).alias(
                "bitmap"
            ),
        )
    )


def edit_distance_lower_bound(bitmap: Column, other: Column) -> Column:
    """Return a lower bound on two lines' edit distance from their bitmaps, or 0 if either is null.

    Each word of the longer line that is missing from the shorter one costs an edit. The number of
    such words is (size difference + symmetric difference size) / 2, and the bitmaps give a lower
    bound on the symmetric difference size.
    """
    hamming_distance = sum(
        bit_count(bitmap[name].bitwiseXOR(other[name])) for name in _BITMAP_COLUMNS
    )
    count_diff = sum(F.abs(bitmap[name] - other[name]) for name in ("size", "hidden"))
    return coalesce(shiftright(hamming_distance + count_diff, 1), lit(0))
