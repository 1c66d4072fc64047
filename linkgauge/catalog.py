"""Registry of the named queries from all packages."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkgauge.forecasting import queries as forecasting
from linkgauge.learning import queries as learning
from linkgauge.outliers import queries as outliers
from linkgauge.plans import queries as plans
from linkgauge.reports import queries as reports
from linkgauge.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, in definition order."""
    return {
        name: query
        for module in (streaming, plans, reports, outliers, forecasting, learning)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }


def get_query_description(query: Query) -> str:
    return query.__doc__.splitlines()[0]
