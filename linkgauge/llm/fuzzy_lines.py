"""Exact and fuzzy line deduplication across a corpus, using only built-in Spark functions.

Each line is normalised to lower-cased words without punctuation and identified by a 64-bit hash of
those words. Two lines match if their edit similarity reaches the threshold. Candidate generation
has no false negatives: a line that allows d edits is split into d + 1 disjoint segments, and each
edit changes at most one. By the pigeonhole principle, every similar line of equal or shorter length
contains one of those segments unchanged at a nearby position (Li et al., "Pass-Join", VLDB 2012).
Lines are therefore bucketed by the word n-grams that are a segment of at least one line. When two
lines share several consecutive segments, only the first is needed.

The first occurrence in each connected component is kept. A component's pairs are never fully
enumerated: identical lines count as one, large buckets are compared against one pivot per size
band, and only pairs still in different components are compared afterwards. Lines that quote the
same passage can still produce many candidates, so pairs are prefiltered by word overlap as they
are generated and are materialised one pass at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from math import ceil, isqrt, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linkgauge.llm.documents import ref_sort_key, row_ref, text
from linkgauge.llm.edit_similarity import (
    edit_distance_lower_bound,
    build_word_bitmaps,
    is_word_edit_similar,
)
from linkgauge.operators.components import connected_components
from linkgauge.operators.joins import has_hot_key, lookup_join, salted_join
from linkgauge.session import shuffle_partitions, with_settings
from linkgauge.sources.scratch import (
    cached_for_now,
    materialize,
    materialize_with_cleanup,
)

TILE_LINES = 512
# Maximum number of frequent lines deduplicated up front. The rest are deduplicated within buckets.
MAX_COMMON_LINES = 500_000
# Below this bucket size, comparing all pairs costs little more than comparing against a pivot.
MIN_PIVOTED_LINES = 8
# Below this bucket size, verifying the few pairs directly is cheaper than prefiltering them.
MIN_SCREENED_LINES = 64
# There is almost one blocking key per word, taking several times the space of the stored text. Keys
# are therefore shuffled in passes, and Spark deletes each shuffle's files once they are read.
# Pair verification uses the same word budget per pass, with no limit on the number of passes.
MAX_PASSES = 6
MIN_PASS_WORDS = 4_000_000
_SEGMENTS_PER_TASK = 500_000
_SAMPLE_MODULUS = 16
_MAX_UNROLLED_WORDS = 10
_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile generated methods above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# AQE does not reuse the exchange for two identical shuffles of a cached table.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
# Word separators other than space: Latin-1 controls and punctuation, plus the Unicode punctuation
# and symbol blocks. The former are listed individually so Java can match them with a single lookup.
_LATIN_SEPARATORS = "".join(
    rf"\x{code:02x}"
    for code in range(256)
    if not chr(code).isalnum() and chr(code) != " "
)
_SEPARATOR_PATTERN = rf"[{_LATIN_SEPARATORS}\u2000-\u303f]"


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence of each.

    Returns ``doc_id``, ``n_lines``, the zero-based ``removed`` line numbers and the remaining
    ``text``. Every input row is returned, and duplicate rows get the same result.

    Lines are split on line feeds. Edit similarity is ``1 - word edit distance / max word count``
    and must reach ``percent``. The first occurrence is the earliest line of the smallest id, with
    null ids last. Lines with no words are always kept. Null or empty text yields an empty string.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    with with_settings(docs.sparkSession, _SPARK_CONF):
        removals = materialize_with_cleanup(
            docs.sparkSession, lambda: _find_lines_to_remove(docs, percent)
        )
    return _drop_removed_lines(
        lookup_join(docs.select(row_ref(), text()), removals, ["ref"], "left")
    )


def _find_lines_to_remove(docs: DataFrame, percent: int) -> DataFrame:
    """Return the ``removed`` line numbers for each row (``ref``) that has lines to remove."""
    with cached_for_now(fingerprint_lines(docs, percent)) as fingerprints:
        nonempty_lines = fingerprints.filter(col("size") > 0)
        occurrences = materialize(nonempty_lines.select("ref", "position", "line"))
        repeated = materialize(
            occurrences.groupBy("line").count().filter(col("count") > 1)
        )
        with _deduplicate_hot_lines(nonempty_lines, repeated) as lines:
            components = _cluster_similar_lines(lines, percent)
    repeated = repeated.select("line", col("line").alias("root"))
    components = materialize(
        lookup_join(repeated, components, ["line"], "left_anti").union(components)
    )

    sort_key = struct(ref_sort_key().alias("row"), "position")
    clustered = lookup_join(
        occurrences.select("line", sort_key.alias("place")), components, ["line"]
    )
    first_occurrences = materialize(
        clustered.groupBy("root").agg(F.min("place").alias("first"))
    )
    return (
        lookup_join(clustered, first_occurrences, ["root"])
        .filter(col("place") != col("first"))
        .groupBy("place.row.ref")
        .agg(sort_array(collect_set("place.position")).alias("removed"))
    )


def fingerprint_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Split documents into lines and return one fingerprint row per line.

    Each row has ``ref``, ``position``, the ``line`` hash (null if there are no words), the word
    count ``size`` and the per-word ``hashes``. ``widths`` holds the segment widths of the line
    itself and of any longer line it could match.
    """
    tokens = split(lower(regexp_replace("raw", _SEPARATOR_PATTERN, " ")), " ")
    size = F.size("words").cast("long")
    max_size = least(
        floor(size * 100 / percent), lit(_min_size_for_constant_width(percent))
    )
    all_widths = array_distinct(
        transform(sequence(size, max_size), lambda n: _width(n, percent))
    )
    widths = when(size < max_size, all_widths).otherwise(array(_width(size, percent)))
    return (
        docs.select(row_ref(), text())
        .select("ref", posexplode(split("text", "\n")).alias("position", "raw"))
        .withColumn("words", array_remove(tokens, ""))
        .select(
            "ref",
            "position",
            when(size > 0, xxhash64("words")).alias("line"),
            F.size("words").alias("size"),
            transform("words", lambda word: F.hash(word)).alias("hashes"),
            widths.alias("widths"),
        )
    )


def build_blocking_keys(
    lines: DataFrame, percent: int, pass_index: int = 0, n_passes: int = 1
) -> DataFrame:
    """Build a blocking ``key`` for each word n-gram of a ``line``, for every n in its ``widths``.

    Each row includes the n-gram's ``start``, the line's ``size``, the hash of the preceding n-gram
    if there is one (``before``), and whether the n-gram is a ``segment`` of the line. Only keys for
    ``pass_index`` are returned. Equal n-grams are always assigned to the same pass.

    Trailing n-grams are skipped: some unchanged segment is followed by no more edits than segments,
    so it cannot start later than the last segment does.
    """
    size = col("size")
    start = col("start")
    width = col("width")
    max_start = least(
        size - width, _max_edits(size.cast("long") * width, percent)
    ).cast("int")
    n_segments = when(
        width == _width(size, percent), _max_edits(size, percent) + 1
    ).otherwise(0)
    prev_hash = when(start >= width, F.hash(*_segment_words(start - width, percent)))
    partition_key = get("hashes", start).cast("long") + get("hashes", start + width - 1)
    return (
        lines.withColumn("width", explode("widths"))
        .withColumn("covered", n_segments * width)
        .withColumn("start", explode(sequence(lit(0), max_start)))
        .filter(pmod(F.hash(partition_key), lit(n_passes)) == pass_index)
        .select(
            "line",
            xxhash64(*_segment_words(start, percent)).alias("key"),
            "size",
            "start",
            prev_hash.alias("before"),
            ((start % width == 0) & (start < col("covered"))).alias("segment"),
        )
    )


def _segment_words(start: Column, percent: int) -> list[Column]:
    """Select ``width`` words from ``start`` for hashing. Unroll short n-grams to avoid a copy."""
    if percent == 100 or _max_segment_width(percent) > _MAX_UNROLLED_WORDS:
        return [F.slice("hashes", start + 1, "width")]
    offsets = range(_max_segment_width(percent))
    return [
        when(col("width") > offset, get("hashes", start + offset)) for offset in offsets
    ]


def _max_edits(size: Column, percent: int) -> Column:
    """Return the edits allowed between a line of ``size`` words and one of at most that length."""
    return call_function("div", size.cast("long") * (100 - percent), lit(100))


def _width(size: Column, percent: int) -> Column:
    """Return the number of words per segment for a line of ``size`` words."""
    return call_function("div", size, _max_edits(size, percent) + 1).cast("int")


def _max_segment_width(percent: int) -> int:
    """Return the maximum number of words per segment. ``percent`` must be below 100."""
    return 99 // (100 - percent)


def _min_size_for_constant_width(percent: int) -> int:
    """Return the size from which a line has the same segment width as any longer similar line."""
    if percent == 100:
        return 0
    max_width = _max_segment_width(percent)
    return ceil(100 * max_width / (100 - max_width * (100 - percent)))


def _count_words(lines: DataFrame) -> int:
    return lines.agg(F.sum("size")).first()[0] or 0


def _run_in_passes(
    spark: SparkSession, load: float, step: Callable[[int, int], DataFrame]
) -> DataFrame:
    """Run ``step(pass_index, n_passes)`` for each pass and union the results.

    ``load`` is the workload measured in passes. Each pass leaves only its result on disk.
    """
    n_passes = max(ceil(load), 1)
    results = (
        materialize_with_cleanup(spark, partial(step, i, n_passes))
        for i in range(n_passes)
    )
    return reduce(DataFrame.union, results)


def _flatten_structs(rows: DataFrame) -> DataFrame:
    """Flatten struct fields into top-level columns, which are much faster to read from Parquet."""
    columns = []
    for name, dtype in rows.dtypes:
        fields = rows.schema[name].dataType.names if dtype.startswith("struct") else []
        columns += [f"{name}.{field} AS {name}__{field}" for field in fields] or [name]
    return rows.selectExpr(*columns)


def _unflatten_structs(rows: DataFrame) -> DataFrame:
    """Reverse :func:`_flatten_structs`, assuming the original structs were never null."""
    columns = []
    for name, group in groupby(rows.columns, lambda column: column.split("__")[0]):
        fields = [
            f"{column} AS {column.split('__')[1]}" for column in group if column != name
        ]
        columns.append(f"struct({', '.join(fields)}) AS {name}" if fields else name)
    return rows.selectExpr(*columns)


def _in_hash_partition(
    partition_index: int, n_partitions: int, name: str = "line"
) -> Column:
    return pmod(name, lit(n_partitions)) == partition_index


@contextmanager
def _deduplicate_hot_lines(
    occurrences: DataFrame, repeated: DataFrame
) -> Iterator[DataFrame]:
    """Yield ``line``, ``size``, ``hashes`` and ``widths``, deduplicating the most frequent lines.

    All other lines bypass the shuffle, so they may still have duplicate rows.
    """
    lines = occurrences.select("line", "size", "hashes", "widths")
    if repeated.count() > MAX_COMMON_LINES:
        repeated = materialize(repeated.orderBy(desc("count")).limit(MAX_COMMON_LINES))
    hot_ids = broadcast(repeated.select("line"))
    with cached_for_now(
        lines.join(hot_ids, "line", "left_semi").distinct()
    ) as distinct_hot_lines:
        yield lines.join(hot_ids, "line", "left_anti").union(distinct_hot_lines)


def _lookup_line_hashes(lines: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Return the word ``hashes`` for each ``line`` in ``line_ids``."""
    line_ids = materialize(line_ids.select("line").distinct())
    return lookup_join(lines.select("line", "hashes"), line_ids, ["line"], "left_semi")


def _cluster_similar_lines(lines: DataFrame, percent: int) -> DataFrame:
    """Return the component ``root`` of each distinct ``line`` that matches another line."""
    spark, size = lines.sparkSession, col("size")
    totals = lines.agg(F.sum(size), F.sum(_max_edits(size, percent) + 1)).first()
    n_words, n_segments = (total or 0 for total in totals)
    words_per_pass = max(ceil(n_words / MAX_PASSES), MIN_PASS_WORDS)
    members = _build_bucket_members(
        lines, percent, n_segments, n_words / words_per_pass
    )
    small_buckets = members.filter("NOT pivoted")
    large_buckets = members.filter("pivoted")

    def find_components(edges: DataFrame) -> DataFrame:
        compute_components = partial(
            connected_components, edges.toDF("node", "other"), []
        )
        return materialize_with_cleanup(spark, compute_components).toDF("line", "root")

    def find_initial_edges() -> DataFrame:
        candidates = _all_candidate_pairs(small_buckets, percent).union(
            _pivot_candidate_pairs(large_buckets, percent)
        )
        return _verify_pairs(candidates, lines, percent, words_per_pass)

    components = find_components(materialize_with_cleanup(spark, find_initial_edges))
    unresolved = _unflatten_structs(
        materialize_with_cleanup(
            spark,
            lambda: _flatten_structs(_unresolved_members(large_buckets, components)),
        )
    )
    pairs = _unresolved_candidate_pairs(unresolved, lines, percent)

    def find_remaining_edges(pass_index: int, n_passes: int) -> DataFrame:
        return _verify_pairs(
            pairs.filter(_in_hash_partition(pass_index, n_passes, "other")),
            lines,
            percent,
            words_per_pass,
        )

    # A pair's two line ids take as much space as four word hashes.
    new_edges = _run_in_passes(
        spark, 4 * _estimate_pair_count(pairs) / words_per_pass, find_remaining_edges
    )
    return (
        components
        if new_edges.isEmpty()
        else find_components(new_edges.union(components))
    )


def _build_bucket_members(
    lines: DataFrame, percent: int, n_segments: int, load: float
) -> DataFrame:
    """Return one row per blocking ``key`` and ``line`` that may produce a candidate pair.

    ``run`` holds the line's ``size``, the key's ``first`` and ``last`` start positions, whether any
    occurrence is a ``segment``, and the preceding n-gram's hash (``before``) if the key occurs only
    once. ``pivoted`` flags large buckets. All rows of a hot key are kept, so they do not have to be
    shuffled to a single task.
    """
    spark = lines.sparkSession
    is_hot_key = has_hot_key(build_blocking_keys(lines, percent), ["key"])

    def build_members(pass_index: int, n_passes: int) -> DataFrame:
        n_partitions = max(
            shuffle_partitions(spark), n_segments // (n_passes * _SEGMENTS_PER_TASK)
        )
        return _flatten_structs(
            _assign_buckets(
                build_blocking_keys(lines, percent, pass_index, n_passes),
                is_hot_key,
                percent,
                n_partitions,
            )
        )

    with with_settings(spark, _DISABLE_AQE_CONF):
        return _unflatten_structs(_run_in_passes(spark, load, build_members))


def _assign_buckets(
    keys: DataFrame, is_hot_key: Column, percent: int, n_partitions: int
) -> DataFrame:
    """Return the bucket members for these blocking keys. Both join sides reuse one shuffle."""
    # Always salt key 0, because a constant column would be pruned from only one side of the join.
    hot_key = when(is_hot_key | (col("key") == 0), col("key"))
    is_salted = col("dealt").isNotNull()
    shuffle_key = when(is_salted, xxhash64("key", "line")).otherwise(col("key"))
    # Each field takes eight bytes in a shuffled row, however small it is, so pack three into one.
    packed = expr("shiftleft(bigint(size), 32) + 2L * start + int(segment)")
    size = expr("int(shiftright(spot, 32))")
    is_segment = expr("spot & 1 = 1")
    start = expr("int(shiftright(spot, 1) & 2147483647)")
    keys = (
        keys.withColumn("dealt", hot_key)
        .select(
            shuffle_key.alias("slot"), "line", "before", packed.alias("spot"), "dealt"
        )
        .repartition(n_partitions, "slot")
    )

    fields = ("line", "before", "spot")
    key_row = struct(*fields)
    segment_row = struct(*(col(f"only_{name}").alias(name) for name in fields))
    # Avoid a filter here: it would be pushed below the shuffle and the keys computed twice.
    # Almost every key is a segment at most once, in which case the minima are that segment's row.
    segments = (
        keys.select("slot", inline(when(is_segment & ~is_salted, array(key_row))))
        .groupBy("slot")
        .agg(
            (F.count("*") > 1).alias("several"),
            *(F.min(name).alias(f"only_{name}") for name in fields),
        )
    )
    keep_all = is_salted | col("several")
    segment_line_size = shiftright("only_spot", 32)
    size_in_range = (segment_line_size - size).between(
        0, _max_edits(segment_line_size, percent)
    )
    member_rows = when(keep_all, array(key_row)).otherwise(array(key_row, segment_row))

    first_start = F.min(start)
    last_start = F.max(start)
    ngram_stats = struct(
        F.max(size).alias("size"),
        first_start.alias("first"),
        last_start.alias("last"),
        F.max(is_segment).alias("segment"),
        when(first_start == last_start, F.max("before")).alias("before"),
    )
    bucket_window = Window.partitionBy("slot")
    prev_hash = coalesce("run.before", "line")
    prev_hashes_differ = F.min(prev_hash).over(bucket_window) < F.max(prev_hash).over(
        bucket_window
    )
    is_large = F.count("*").over(bucket_window) >= MIN_PIVOTED_LINES
    return (
        keys.join(segments.hint("shuffle_hash"), "slot", "left")
        .filter(keep_all | (col("line") != col("only_line")) & size_in_range)
        .select("slot", "dealt", inline(member_rows))
        .groupBy("slot", "dealt", "line")
        .agg(ngram_stats.alias("run"))
        .withColumns(
            {"wanted": is_salted | prev_hashes_differ, "pivoted": is_salted | is_large}
        )
        .filter("wanted")
        .select(coalesce("dealt", "slot").alias("key"), "line", "run", "pivoted")
    )


def _is_candidate_pair(ngram: Column, other: Column, percent: int) -> Column:
    """Check whether two lines that share an n-gram need to be compared.

    The allowed edits must cover the length differences before and after the n-gram. Lines that also
    share the preceding n-gram are skipped, since they are already paired in that bucket.
    """
    max_edits = _max_edits(greatest(ngram["size"], other["size"]), percent)
    size_diff = ngram["size"] - other["size"]
    return (
        coalesce(ngram["before"] != other["before"], lit(True))
        & (F.abs(size_diff) <= max_edits)
        & (2 * (ngram["last"] - other["first"]) >= size_diff - max_edits)
        & (2 * (ngram["first"] - other["last"]) <= size_diff + max_edits)
    )


def _filter_candidate_pairs(pairs: DataFrame, percent: int) -> DataFrame:
    """Keep the candidate pairs (``a``, ``b``) where ``a`` is longer, breaking ties by line id."""
    left, right = col("a.run"), col("b.run")
    size_diff = left["size"] - right["size"]
    is_longer = (size_diff > 0) | (size_diff == 0) & (col("a.line") > col("b.line"))
    return pairs.filter(is_longer & _is_candidate_pair(left, right, percent))


def _select_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select("a.line", col("b.line").alias("other"), "a.run.size")


def _all_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return pairs (``line``, ``other``) sharing a segment of the longer line, with its ``size``."""
    longer = members.filter("run.segment").alias("a")
    shorter = members.alias("b")
    return _select_pair_ids(
        _filter_candidate_pairs(
            longer.hint("shuffle_hash").join(shorter, "key"), percent
        )
    )


def _pivot_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pair each bucket member with its size band's pivot, and each pivot with the one a band below.

    Two adjacent bands span the sizes that can match, so near duplicates of very different lengths
    still end up in one component. The pivot is the line whose occurrences of the key span the
    widest range, since such lines are the most likely to match.
    """
    band = floor(2 * F.log("run.size") / log(100 / min(percent, 99)))
    members = members.select("key", band.alias("band"), "line", "run")
    best_pivot = F.min(struct(expr("run.first - run.last"), "run.size", "line", "run"))
    pivots = (
        members.filter("run.segment")
        .groupBy("key", "band")
        .agg(best_pivot.alias("choice"))
    )
    pivots = _unflatten_structs(
        materialize(
            _flatten_structs(pivots.select("key", "band", "choice.line", "choice.run"))
        )
    )
    probe_rows = members.union(pivots.withColumn("band", col("band") - 1))

    def prepare_join_side(rows: DataFrame, name: str) -> DataFrame:
        join_key = xxhash64("key", "band").alias("cell")
        return rows.select(join_key, struct("line", "run").alias(name))

    pairs = lookup_join(
        prepare_join_side(probe_rows, "a"), prepare_join_side(pivots, "b"), ["cell"]
    ).filter("a.line != b.line")
    return _select_pair_ids(
        pairs.filter(_is_candidate_pair(col("a.run"), col("b.run"), percent))
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets that still have pairs to compare, with their component ``root``.

    Members that share a component or a preceding n-gram need no comparison with each other. The
    largest such subset is the bucket's core, flagged by ``in_core``. ``core`` and ``whole`` hold
    the ``lines`` and ``segments`` counts for the core and for the whole bucket.
    """
    labelled = lookup_join(members, components, ["line"], "left").select(
        "key", "line", "run", coalesce("root", "line").alias("root")
    )
    labels = array("root", "run.before")
    label_stats = struct("lines", "segments", "kind", "label")
    totals = (
        F.sum(when(col("kind") == 0, col(c))).alias(c) for c in ("lines", "segments")
    )
    bucket_stats = materialize(
        labelled.select("key", "run.segment", posexplode(labels).alias("kind", "label"))
        .dropna(subset="label")
        .groupBy("key", "kind", "label")
        .agg(F.count("*").alias("lines"), count_if("segment").alias("segments"))
        .groupBy("key")
        .agg(F.max(label_stats).alias("core"), struct(*totals).alias("whole"))
        .filter("core.lines < whole.lines AND whole.segments > 0")
    )
    in_core = labels[col("core.kind")].eqNullSafe(col("core.label"))
    return lookup_join(labelled, bucket_stats, ["key"]).withColumn("in_core", in_core)


def _unresolved_candidate_pairs(
    members: DataFrame, lines: DataFrame, percent: int
) -> DataFrame:
    """Return cross-component pairs that share a segment of the longer line and enough words.

    ``line`` is the longer line and ``size`` is its word count. Every segment in a bucket is joined
    to the non-core lines, and non-core segments are also joined to the core. Both sides are
    partitioned into tiles to spread large buckets across tasks. Once there is a tile per task, tile
    size grows instead of tile count, which caps each line's replication factor.
    """
    needs_prefilter = col("whole.lines") >= MIN_SCREENED_LINES
    bitmaps = _unflatten_structs(
        materialize(
            _flatten_structs(
                build_word_bitmaps(
                    _lookup_line_hashes(lines, members.filter(needs_prefilter))
                )
            )
        )
    )
    with_bitmaps = members.filter(needs_prefilter).join(bitmaps, "line", "left")
    members = with_bitmaps.unionByName(
        members.filter(~needs_prefilter), allowMissingColumns=True
    )
    max_tiles_per_axis = lit(isqrt(shuffle_partitions(members.sparkSession)) + 1)

    def count_tiles(core_expr: str, non_core_expr: str) -> Column:
        count = when(col("to_core"), expr(core_expr)).otherwise(expr(non_core_expr))
        return least(F.ceil(count / TILE_LINES), max_tiles_per_axis)

    grid = {
        "rows": count_tiles("whole.segments - core.segments", "whole.segments"),
        "columns": count_tiles("core.lines", "whole.lines - core.lines"),
    }

    def assign_tiles(
        df: DataFrame, to_core: Column, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        df = df.withColumn("to_core", to_core).withColumns(grid).filter(col("rows") > 0)
        df = df.withColumn(f"of_{hash_axis}", pmod(xxhash64("line"), hash_axis))
        return df.withColumn(
            f"of_{replica_axis}", explode(sequence(lit(0), col(replica_axis) - 1))
        )

    to_core_flags = explode(array_distinct(array(lit(False), ~col("in_core"))))
    longer = assign_tiles(
        members.filter("run.segment"), to_core_flags, "rows", "columns"
    ).alias("a")
    shorter = assign_tiles(members, col("in_core"), "columns", "rows").alias("b")
    pairs = longer.join(
        shorter.hint("merge"), ["key", "to_core", "of_rows", "of_columns"]
    )
    pairs = _filter_candidate_pairs(pairs, percent).filter(
        col("a.root") != col("b.root")
    )
    max_edits = _max_edits(col("a.run.size"), percent)
    return _select_pair_ids(
        pairs.filter(
            edit_distance_lower_bound(col("a.bitmap"), col("b.bitmap")) <= max_edits
        )
    )


def _estimate_pair_count(pairs: DataFrame) -> int:
    """Estimate the number of pairs by sampling one hash partition of the lines on each side."""
    in_sample = _in_hash_partition(0, _SAMPLE_MODULUS) & _in_hash_partition(
        1, _SAMPLE_MODULUS, "other"
    )
    return pairs.filter(in_sample).count() * _SAMPLE_MODULUS**2


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, percent: int, words_per_pass: int
) -> DataFrame:
    """Return the pairs (``line``, ``other``) whose edit similarity reaches the threshold.

    Pairs are materialised once, and their total ``size`` sets the number of verification passes.
    Only one pass's word hashes are on disk at a time.
    """
    pairs = materialize(pairs.distinct())

    def verify_pass(pass_index: int, n_passes: int) -> DataFrame:
        pass_pairs = pairs.filter(_in_hash_partition(pass_index, n_passes)).select(
            "line", "other"
        )
        word_hashes = _lookup_line_hashes(
            lines, pass_pairs.select(explode(array("line", "other")).alias("line"))
        )
        return _verified(pass_pairs, materialize(word_hashes.distinct()), percent)

    return _run_in_passes(
        pairs.sparkSession, _count_words(pairs) / words_per_pass, verify_pass
    )


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    joined = salted_join(pairs, texts.toDF("line", "first"), ["line"])
    joined = salted_join(joined, texts.toDF("other", "second"), ["other"])
    is_similar = is_word_edit_similar(col("first"), col("second"), percent)
    return joined.filter(is_similar).select("line", "other")


def _drop_removed_lines(rows: DataFrame) -> DataFrame:
    lines = col("parts")
    removed = coalesce("removed", array().cast("array<int>"))
    kept_positions = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
    deduped_text = concat_ws(
        "\n", transform(kept_positions, lambda position: lines[position])
    )
    return rows.withColumn("parts", split("text", "\n")).select(
        "ref.doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        removed.alias("removed"),
        when(col("removed").isNull(), col("text"))
        .otherwise(deduped_text)
        .alias("text"),
    )
