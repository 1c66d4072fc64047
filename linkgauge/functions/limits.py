"""Service limits and breach checks for measured and forecast values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from linkgauge.functions.numeric import as_column, clamp, finite_or_null
from linkgauge.schema import AVAILABILITY, LATENCY, METRICS, THROUGHPUT, Metric

DIRECTIONS = {"above": operator.gt, "below": operator.lt}


@dataclass(frozen=True)
class Limit:
    """A metric threshold, breached by values strictly above or strictly below it."""

    metric: Metric
    direction: str
    threshold: float

    def __post_init__(self) -> None:
        if self.direction not in DIRECTIONS:
            raise ValueError(
                f"direction must be 'above' or 'below', not {self.direction!r}"
            )

    def broken_by(self, value: Column | str) -> Column:
        """Return whether the value breaches this limit; false for null, NaN and infinite values."""
        is_breached = DIRECTIONS[self.direction](finite_or_null(value), self.threshold)
        return coalesce(is_breached, lit(False))

    def headroom(self, value: Column | str) -> Column:
        """Return the relative distance to the threshold, clamped to [-1, 1]; negative in breach."""
        relative_diff = (as_column(value) - self.threshold) / (
            abs(self.threshold) or 1.0
        )
        return clamp(
            -relative_diff if self.direction == "above" else relative_diff, -1.0, 1.0
        )


# Client SLA thresholds, in milliseconds, Mbit/s and percent.
SERVICE_LIMITS = (
    Limit(LATENCY, "above", 100.0),
    Limit(THROUGHPUT, "below", 50.0),
    Limit(AVAILABILITY, "below", 95.0),
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def breaches_limits(
    metric: Metric, value: Column | str, limits: Sequence[Limit] = SERVICE_LIMITS
) -> Column:
    """Return whether the value breaches any limit defined for its metric."""
    return any_of(limit.broken_by(value) for limit in limits if limit.metric == metric)


def window_breaches(limits: Sequence[Limit] = SERVICE_LIMITS) -> Column:
    """Return whether any metric mean in a Silver row breaches its limit."""
    return any_of(limit.broken_by(limit.metric.mean) for limit in limits)


def forecast_breaches(limits: Sequence[Limit] = SERVICE_LIMITS) -> Column:
    """Return whether any value in a forecast row breaches its limit."""
    return any_of(limit.broken_by(limit.metric.forecast) for limit in limits)


def reading_is_incomplete() -> Column:
    """Return whether any metric in a reading is null, NaN or infinite."""
    return any_of(finite_or_null(metric.reading).isNull() for metric in METRICS)


def reading_is_impossible() -> Column:
    """Return whether a reading has a negative metric or an availability above 100 percent."""
    bounds = [Limit(metric, "below", 0.0) for metric in METRICS]
    bounds.append(Limit(AVAILABILITY, "above", 100.0))
    return any_of(bound.broken_by(bound.metric.reading) for bound in bounds)
