"""Definitions of the three device metrics, and the schemas and keys of their tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """A device metric and its column names in each layer."""

    name: str
    reading: str

    @property
    def mean(self) -> str:
        return f"avg_{self.name}"

    @property
    def forecast(self) -> str:
        return f"{self.name}_forecast"

    @property
    def alert(self) -> str:
        return f"{self.name}_alert"


LATENCY = Metric("latency", "latency_ms")
THROUGHPUT = Metric("throughput", "throughput_mbps")
AVAILABILITY = Metric("availability", "availability_pct")
METRICS = (LATENCY, THROUGHPUT, AVAILABILITY)

READING_COLUMNS = tuple(metric.reading for metric in METRICS)
MEAN_COLUMNS = tuple(metric.mean for metric in METRICS)
FORECAST_COLUMNS = tuple(metric.forecast for metric in METRICS)

BRONZE_SCHEMA = (
    "device_id string, client_id string, latency_ms double, throughput_mbps double, "
    "availability_pct double, is_anomaly boolean, event_time timestamp, arrived_at timestamp"
)
# Two readings are duplicates when they match on all of these columns.
READING_DEDUP_KEY = (
    "device_id",
    "client_id",
    "event_time",
    *READING_COLUMNS,
    "is_anomaly",
)

SILVER_SCHEMA = (
    "client_id string, device_id string, time_window struct<start: timestamp, end: timestamp>, "
    "avg_latency double, avg_throughput double, avg_availability double, "
    "anomaly_count bigint, reading_count bigint"
)
SILVER_KEY = ("client_id", "device_id", "time_window")
SILVER_VALUES = (*MEAN_COLUMNS, "anomaly_count", "reading_count")

# Device IDs are assumed to be unique across clients. If they are not, add "client_id".
DEVICE_KEY = ("device_id",)

# Minimum number of Silver rows required to forecast a device.
MIN_HISTORY_ROWS = 10
