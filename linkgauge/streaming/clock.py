"""Event-time transforms, since Spark's watermarks start at 1970 and have millisecond precision."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    make_interval,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
)

from linkgauge.functions.numeric import clamp
from linkgauge.functions.time import add_duration, to_micros

# Shifts year 0 past 1970. Divisible by every integer up to 16, so window boundaries stay aligned.
_EVENT_TIME_OFFSET = timedelta(days=720_720)
# Each microsecond between these years is scaled to a millisecond. A wider range would overflow.
_TIME_SCALE_FACTOR = 1000
_SLOW_FROM, _SLOW_UNTIL = (
    to_micros(datetime(year, 1, 1, tzinfo=UTC) - datetime.fromtimestamp(0, UTC))
    for year in (1900, 2150)
)


def with_shifted_watermark(readings: DataFrame, delay: str) -> DataFrame:
    """Shift ``event_time`` and set a watermark on it. Restore windows with :func:`unshift_window`."""
    shifted_df = readings.withColumn(
        "event_time", add_duration("event_time", _EVENT_TIME_OFFSET)
    )
    return shifted_df.withWatermark("event_time", delay)


def unshift_window(window_col: str) -> Column:
    return struct(
        *(
            add_duration(col(window_col)[bound], -_EVENT_TIME_OFFSET).alias(bound)
            for bound in ("start", "end")
        )
    )


def prepare_session_window(
    readings: DataFrame, gap: timedelta, delay: timedelta
) -> tuple[DataFrame, Column]:
    """Return the watermarked readings and a session window with microsecond precision.

    Session boundaries are exact in any year. While the latest event time is before 1900 or after
    2150, sessions take longer than ``delay`` to close.
    """

    def scale_time(micros: Column) -> Column:
        elapsed_micros = clamp(micros, _SLOW_FROM, _SLOW_UNTIL) - _SLOW_FROM
        return (
            micros
            + to_micros(_EVENT_TIME_OFFSET)
            + elapsed_micros * (_TIME_SCALE_FACTOR - 1)
        )

    event_micros = unix_micros("event_time")
    scaled_gap_secs = (
        scale_time(event_micros + to_micros(gap)) - scale_time(event_micros)
    ).cast("decimal(18, 0)") / 1_000_000
    scaled_df = readings.withColumn(
        "slow_time", timestamp_micros(scale_time(event_micros))
    )
    return (
        scaled_df.withWatermark(
            "slow_time", f"{to_micros(delay) * _TIME_SCALE_FACTOR} microseconds"
        ),
        session_window("slow_time", make_interval(secs=scaled_gap_secs)),
    )
