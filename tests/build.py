"""Builders for small test rows and tables. Times are minute offsets from a fixed UTC midnight."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

MIDNIGHT = datetime(2025, 3, 18, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

_TEXT = pa.string()
_REAL = pa.float64()
_COUNT = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_ID_FIELDS = {"client_id": _TEXT, "device_id": _TEXT}
_KPI_FIELDS = {
    "avg_latency": _REAL,
    "avg_throughput": _REAL,
    "avg_availability": _REAL,
    "anomaly_count": _COUNT,
    "reading_count": _COUNT,
}
SCHEMAS = {
    "kpi_messages": {"message_id": _COUNT, "arrived_at": _TIME, "payload": pa.binary()},
    "bronze_readings": {
        "device_id": _TEXT,
        "client_id": _TEXT,
        "latency_ms": _REAL,
        "throughput_mbps": _REAL,
        "availability_pct": _REAL,
        "is_anomaly": pa.bool_(),
        "event_time": _TIME,
        "arrived_at": _TIME,
    },
    "silver_windows": {
        **_ID_FIELDS,
        "time_window": pa.struct({"start": _TIME, "end": _TIME}),
        **_KPI_FIELDS,
    },
    "served_outliers": {
        **_ID_FIELDS,
        **_KPI_FIELDS,
        "is_outlier": pa.bool_(),
        "window_start": _TIME,
    },
    "served_forecasts": {
        **_ID_FIELDS,
        "forecast_time": _TIME,
        "latency_forecast": _REAL,
        "throughput_forecast": _REAL,
        "availability_forecast": _REAL,
    },
    "store_objects": {
        "object_key": _TEXT,
        "layer": _TEXT,
        "modified_at": _TIME,
        "size_bytes": _COUNT,
    },
    "alert_rules": {
        "rule_id": _COUNT,
        "metric": _TEXT,
        "direction": _TEXT,
        "threshold": _REAL,
    },
    "forest_nodes": {
        "node_id": _COUNT,
        "tree_id": _COUNT,
        "node_depth": pa.int32(),
        "sample_count": pa.int32(),
        "feature": _TEXT,
        "cut": _REAL,
        "left_id": _COUNT,
        "right_id": _COUNT,
    },
}


def at(minutes: float, seconds: float = 0) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def window(
    minute,
    latency=20.0,
    throughput=100.0,
    availability=99.0,
    device="d",
    client="c",
    **counts,
) -> dict:
    return {
        "client_id": client,
        "device_id": device,
        "time_window": {"start": at(minute), "end": at(minute + 1)},
        "avg_latency": latency,
        "avg_throughput": throughput,
        "avg_availability": availability,
        "anomaly_count": counts.get("anomalies", 0),
        "reading_count": counts.get("readings", 1),
    }


def reading(
    time,
    latency=20.0,
    throughput=100.0,
    availability=99.0,
    device="d",
    client="c",
    **overrides,
) -> dict:
    return {
        "device_id": device,
        "client_id": client,
        "latency_ms": latency,
        "throughput_mbps": throughput,
        "availability_pct": availability,
        "is_anomaly": overrides.get("label", False),
        "event_time": time,
        "arrived_at": overrides.get("arrived", time),
    }


def payload(time: datetime, **fields) -> bytes:
    defaults = {
        "timestamp": time.isoformat(),
        "client_id": "c",
        "equipement_id": "d",
        "latence_ms": 20.0,
        "debit_mbps": 100.0,
        "disponibilite_pct": 99.0,
        "est_anomalie": False,
    }
    return json.dumps(defaults | fields).encode()


def messages(payloads, first_id: int = 0) -> list[dict]:
    indexed_payloads = enumerate(payloads, first_id)
    return [
        {"message_id": message_id, "arrived_at": at(0), "payload": p}
        for message_id, p in indexed_payloads
    ]


def table(name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in schema column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[name], row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(table(name, rows))


def silver(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, "silver_windows", rows)


def write_dataset(folder: Path, **tables) -> str:
    """Write a Parquet dataset and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


class FileStreamFeed:
    """A streaming file source backed by a directory that tests add Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, name: str) -> None:
        self.folder, self.name = folder / name, name
        self.folder.mkdir()
        schema = make_dataframe(spark, name, []).schema
        self.stream = spark.readStream.schema(schema).parquet(str(self.folder))

    def add(self, rows) -> None:
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(table(self.name, rows), self.folder / f"{file_index}.parquet")
