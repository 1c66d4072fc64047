"""Helpers to compare query results as multisets of rows and run the reference SQL on DuckDB."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from linkgauge.expected import load_expected_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(sql))


def expected_rows(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(load_expected_sql(query_name), data_dir)


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts. Converting via Arrow keeps timestamps in UTC on any machine."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(row.values())
        for row in to_records(selected_df.orderBy(*selected_df.columns))
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffle_records(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_records(actual), _sorted_records(expected)
    ):
        rows_match = all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        )
        assert rows_match, f"{actual_row} != {expected_row}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type) or pa.types.is_nested(data_type):
            return type(data_type).__name__
        return str(data_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_records(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in table.column_names if name not in float_columns]

    def format_value(value: object) -> str:
        return repr(value.timestamp() if hasattr(value, "timestamp") else value)

    def sort_key(row: dict) -> list[str]:
        rounded_floats = (
            "" if row[name] is None else f"{row[name] + 0.0:.7e}"
            for name in float_columns
        )
        return [*(format_value(row[name]) for name in exact_columns), *rounded_floats]

    return sorted(table.to_pylist(), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
