"""Pivot and unpivot between wide (one column per metric) and long (one row per metric) formats."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import any_value, array, col, inline, lit, struct, when

from linkgauge.schema import METRICS, Metric


def unpivot_metrics(get_fields: Callable[[Metric], Mapping[str, Column]]) -> Column:
    """Unpivot a row into one row per metric, with the name in ``metric`` and the given fields."""

    def build_metric_struct(metric: Metric) -> Column:
        fields = (value.alias(name) for name, value in get_fields(metric).items())
        return struct(lit(metric.name).alias("metric"), *fields)

    return inline(array(*map(build_metric_struct, METRICS)))


def pivot_metric(metric: Metric, value: Column) -> Column:
    """Return an aggregate that selects one metric's value from a group with one row per metric."""
    return any_value(when(col("metric") == metric.name, value), True)
