"""Rolling windows over per-minute rows, partitioned by key and day."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, floor, sequence, xxhash64

from linkgauge.functions.time import MINUTES_PER_DAY

MAX_ROWS_PER_DAY = 5 * MINUTES_PER_DAY


def with_rolling_windows(
    minutes: DataFrame,
    keys: Sequence[str],
    *steps: Callable[[WindowSpec], Mapping[str, Column]],
    back: int,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``back`` minutes back and ``ahead`` minutes ahead.

    ``minutes`` should have few rows per key and ``minute``; see :func:`has_skewed_day`. Each step
    receives a window spec ordered by minute, applies its own ``rangeBetween`` frames and may use
    columns added by earlier steps. Each window partition holds one day of one key plus boundary
    rows replicated from adjacent days, so its size does not grow with the length of the history.
    """
    minute = col("minute")
    target_days = sequence(
        _minute_to_day(minute - ahead), _minute_to_day(minute + back)
    )
    day_window = Window.partitionBy(*keys, "_day").orderBy("minute")
    windowed_df = minutes.withColumn("_day", explode(target_days))
    for step in steps:
        windowed_df = windowed_df.withColumns(dict(step(day_window)))
    return windowed_df.filter(col("_day") == _minute_to_day(minute)).drop("_day")


def has_skewed_day(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for the top 10,000 keys over ``MAX_ROWS_PER_DAY``, estimated by sampling.

    Pre-aggregate these keys to one row per minute before applying a rolling window.
    """
    key_hash = xxhash64(*keys)
    fraction = min(50 / MAX_ROWS_PER_DAY, 1.0)
    daily_counts = (
        rows.sample(fraction, seed=0)
        .groupBy(key_hash.alias("key"), _minute_to_day(col("minute")))
        .count()
    )
    skewed_days = daily_counts.filter(col("count") > fraction * MAX_ROWS_PER_DAY)
    skewed_keys = (
        skewed_days.groupBy("key")
        .agg(F.max("count").alias("rows"))
        .orderBy(desc("rows"))
    )
    return key_hash.isin([row.key for row in skewed_keys.take(10_000)])


def _minute_to_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)
