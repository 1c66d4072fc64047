"""Gaps-and-islands operators: find runs of consecutive rows in time and the gaps between them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    timestamp_micros,
    unix_micros,
    when,
)

from linkgauge.functions.time import DAY, MINUTES_PER_DAY, to_micros, time_bucket_number

Combiner = Callable[[str], Column]

_MINUTES_PER_HOUR = 60


def merge_consecutive_minutes(
    minutes: DataFrame,
    keys: Sequence[str],
    *,
    label: str | None = None,
    across_gaps: bool = False,
    combine: Mapping[str, Combiner] | None = None,
) -> DataFrame:
    """Merge each key's consecutive minutes into maximal runs.

    ``minutes`` must have at most one row per key and ``minute``. A run ends when the ``label``
    column changes or, unless ``across_gaps`` is set, when a minute is missing. ``combine`` maps
    additional columns to the associative aggregate (min, max or sum) used to merge them.

    Each output row has the run's ``first`` and ``last`` minute, its ``length`` in rows, and
    ``next_first``, the first minute of the key's next run.
    """
    spans = minutes.withColumns(
        {"first": col("minute"), "last": col("minute"), "length": lit(1)}
    )
    combine = {"length": F.sum, **(combine or {})}
    return _merge_spans(
        spans, keys, label, None if across_gaps else 1, MINUTES_PER_DAY, combine
    )


def find_presence_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs like :func:`merge_consecutive_minutes`, using only the presence of a ``minute``.

    Duplicate rows are allowed. Each key and hour is aggregated to a 60-bit bitmap before the
    shuffle, so far fewer rows are shuffled.
    """
    minute_of_hour = pmod("minute", lit(_MINUTES_PER_HOUR))
    hourly_bitmaps = df.groupBy(
        *keys, (col("minute") - minute_of_hour).alias("_hour")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("bigint"), minute_of_hour)).alias(
            "_covered"
        )
    )

    bitmap, bit = col("_covered"), col("_bit")
    span_starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    shifted_bitmap = call_function("shiftright", bitmap, bit)
    # Adding 1 flips all trailing ones and the lowest zero bit.
    span_length = bit_count(shifted_bitmap.bitwiseXOR(shifted_bitmap + 1)) - 1
    first_minute = col("_hour") + bit
    spans = (
        hourly_bitmaps.withColumn(
            "_bit", explode(sequence(lit(0), lit(_MINUTES_PER_HOUR - 1)))
        )
        .filter(bit_get(span_starts, bit) == 1)
        .select(
            *keys,
            first_minute.alias("first"),
            (first_minute + span_length - 1).alias("last"),
        )
    )
    runs = _merge_spans(spans, keys, None, 1, MINUTES_PER_DAY, {})
    return runs.withColumn("length", col("last") - col("first") + 1)


def find_event_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_threshold: timedelta
) -> DataFrame:
    """Return each key's gaps longer than ``gap_threshold`` as ``last_seen`` and ``next_seen``.

    Every key also gets a row for its latest event, with a null ``next_seen``. No such gap fits in
    a time bucket of ``gap_threshold``, so only each bucket's first and last event are shuffled.
    """
    spans = events.groupBy(*keys, time_bucket_number(time_col, gap_threshold)).agg(
        unix_micros(F.min(time_col)).alias("first"),
        unix_micros(F.max(time_col)).alias("last"),
    )
    return _merge_spans(
        spans, keys, None, to_micros(gap_threshold), to_micros(DAY), {}
    ).select(
        *keys,
        timestamp_micros("last").alias("last_seen"),
        timestamp_micros("next_first").alias("next_seen"),
    )


def _merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    label: str | None,
    max_gap: int | None,
    day_length: int,
    combine: Mapping[str, Combiner],
) -> DataFrame:
    """Merge non-overlapping spans into runs, first within each day and then across days.

    Only a day's first and last run can continue into another day. The second stage therefore
    merges at most two rows per key and day, and no task ever sorts a key's full history.
    """
    label_cols = [label] if label else []
    agg_exprs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        max_by("next_first", "last").alias("next_first"),
        *(combiner(name).alias(name) for name, combiner in combine.items()),
    ]

    def assign_run_id(window: WindowSpec, can_continue: Column) -> Column:
        continues_run = can_continue
        if max_gap is not None:
            continues_run &= col("first") - lag("last").over(window) <= max_gap
        if label:
            continues_run &= col(label).eqNullSafe(lag(label).over(window))
        return F.sum(when(continues_run, 0).otherwise(1)).over(window)

    day_window = Window.partitionBy(*keys, "_day").orderBy("first")
    daily_runs = (
        spans.withColumn("_day", floor(col("first") / day_length))
        .withColumns(
            {
                "_opens_day": lag("last").over(day_window).isNull(),
                "next_first": lead("first").over(day_window),
            }
        )
        .withColumn("_run", assign_run_id(day_window, ~col("_opens_day")))
        .groupBy(*keys, "_day", "_run", *label_cols)
        .agg(*agg_exprs, F.max("_opens_day").alias("_opens_day"))
    )

    is_interior_run = ~col("_opens_day") & col("next_first").isNotNull()
    cross_day_window = Window.partitionBy(*keys, "_finished").orderBy("first")
    return (
        daily_runs.withColumn("_finished", when(is_interior_run, col("first")))
        .withColumn(
            "next_first", coalesce("next_first", lead("first").over(cross_day_window))
        )
        .withColumn("_run", assign_run_id(cross_day_window, col("_opens_day")))
        .groupBy(*keys, "_finished", "_run", *label_cols)
        .agg(*agg_exprs)
        .drop("_finished", "_run")
    )
