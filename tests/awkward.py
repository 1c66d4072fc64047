"""Generate a synthetic dataset of edge cases.

Covers null, empty and near-identical IDs; null, NaN, infinite and boundary values; duplicate rows;
data skew (one device has a third of the rows); and consecutive windows that cross midnight. The
malformed messages are also synthetic.
"""

from __future__ import annotations

from random import Random

from tests.build import INF, NAN, at, messages, payload, reading, window

CLIENTS = ["acme", "Acme", "acme ", "café", "café", "\U0001f4e1", "Ａ", "", None]
DEVICES = [
    *(f"mast-{index}" for index in range(14)),
    "MAST-1",
    'a"\\\n',
    "x" * 400,
    "",
    None,
]
EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -1.0,
    0.0,
    50.0,
    95.0,
    100.0,
    100.5,
    0.25,
    0.35,
    1.005,
]


def generate_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    windows = _windows(rng)
    readings = _generate_readings(rng)
    return {
        "silver_windows": windows,
        "bronze_readings": readings,
        "kpi_messages": _generate_messages(rng, readings),
        "served_outliers": [
            row
            | {
                "is_outlier": rng.random() < 0.2,
                "window_start": row["time_window"]["start"],
            }
            for row in [*rng.sample(windows, 400), window(0, 1e20, -1e20)]
        ],
        "served_forecasts": [
            (
                rng.choice([*CLIENTS, "only forecast"]),
                device,
                at(minute),
                *_generate_metrics(rng),
            )
            for device in DEVICES[:-1]
            for minute in range(rng.randint(-20, 0), rng.randint(1, 60))
        ],
        "store_objects": _generate_objects(rng),
        "alert_rules": [
            (1, "latency", "above", 100.0),
            (2, "latency", "above", 100.0),
            (3, "throughput", "below", 50.0),
            (4, "availability", "below", 95.0),
            (5, "availability", "above", 100.0),
            (6, "Latency", "above", 0.0),
            (7, "latency", "over", 0.0),
            (8, "latency", "below", NAN),
            (9, "throughput", "above", -INF),
        ],
        "forest_nodes": [
            (10, 0, 0, 256, "avg_latency", 100.0, 4, 7),
            (4, 0, 1, 255, "avg_throughput", 50.0, 5, 6),
            (5, 0, 2, 2),
            (6, 0, 2, 253),
            (7, 0, 1, 1),
            (1, 5, 0, 256, "avg_availability", 0.25, 3, 2),
            (3, 5, 1, 3),
            (2, 5, 1, 253),
        ],
    }


def _generate_metrics(rng: Random, degraded: bool = False) -> list[float | None]:
    ranges = (
        [(150, 500), (1, 20), (60, 90)]
        if degraded
        else [(10, 99), (51, 200), (96, 100)]
    )
    return [
        (
            rng.choice(EDGE_CASE_VALUES)
            if rng.random() < 0.1
            else round(rng.uniform(*bounds), 2)
        )
        for bounds in ranges
    ]


def _pick_client(rng: Random, device: str | None) -> str | None:
    return (
        rng.choice(CLIENTS)
        if rng.random() < 0.1
        else CLIENTS[DEVICES.index(device) % 3]
    )


def _windows(rng: Random) -> list[dict]:
    incidents = [
        range(-30, -26),
        range(-3, 4),
        range(10, 13),
        range(20, 22),
        range(30, 36),
    ]
    rows = []
    for device in [*DEVICES, *[DEVICES[0]] * 8]:
        degraded_minutes = {
            minute for incident in rng.sample(incidents, 2) for minute in incident
        }
        historical_minutes = [rng.randint(-20_000, -100) for _ in range(3)]
        for minute in [*historical_minutes, *range(-40, rng.randint(25, 40))]:
            if minute in degraded_minutes or rng.random() < 0.9:
                reading_count = rng.randint(1, 20)
                rows.append(
                    window(
                        minute,
                        *_generate_metrics(rng, minute in degraded_minutes),
                        device,
                        _pick_client(rng, device),
                        anomalies=rng.choice(
                            [None, 0, 0, 1, reading_count // 2, reading_count]
                        ),
                        readings=reading_count,
                    )
                )
    rows += [
        window(45, device=None),
        window(3, None, NAN, INF, "blank", "blank", anomalies=None),
    ]
    rows += [window(minute, 100.0, 50.0, 95.0, "on the limits") for minute in range(12)]
    rows += [window(minute, device="nine rows") for minute in range(9)]
    rows += [
        window(0, latency, device="one minute", client=None) for latency in range(10)
    ]
    return rows + rng.choices(rows[:1000], k=60)


def _generate_readings(rng: Random) -> list[dict]:
    rows = []
    for device in [*DEVICES, *[DEVICES[0]] * 8]:
        arrival_second = -600 + rng.randint(0, 60)
        while arrival_second < 590:
            lag = rng.choice(
                [0, 0, 0, 0.25, 1, 45, 130, 200, 700, 9000, -20, 795_000_000]
            )
            label = rng.choice([True, True, False, False, None])
            rows.append(
                reading(
                    at(0, arrival_second - lag) if rng.random() < 0.97 else None,
                    *_generate_metrics(rng, bool(label)),
                    device,
                    _pick_client(rng, device),
                    label=label,
                    arrived=at(0, arrival_second),
                )
            )
            arrival_second += rng.choice(
                [*[0, 3, 7.5, 30] * 10, 60, 60, 61, 300, 300.001, 420]
            )
    redelivered = [
        row | {"arrived_at": at(0, 595)} for row in rng.sample(rows[:100], 15)
    ]
    return [
        *rows,
        *redelivered,
        *[rows[0]] * 200,
        reading(*[None] * 6, label=None, arrived=at(0)),
    ]


def _generate_messages(rng: Random, readings: list[dict]) -> list[dict]:
    well_formed_payloads = [
        payload(
            row["event_time"],
            client_id=row["client_id"],
            equipement_id=row["device_id"],
            latence_ms=row["latency_ms"],
            debit_mbps=row["throughput_mbps"],
            disponibilite_pct=row["availability_pct"],
            est_anomalie=row["is_anomaly"],
        )
        for row in readings
        if row["event_time"]
    ]
    timestamps = [
        "2025-03-18T00:01:02",
        "2025-03-17T20:31:02.5-03:30",
        "2025-02-30T00:00:00Z",
        "n/a",
        5,
    ]
    edge_case_payloads = [
        *(None, b"", b"null", b"[1, 2]", b"{}", b"\xff\xfe", b"probe restarted"),
        *(
            message[: rng.randrange(1, len(message))]
            for message in rng.sample(well_formed_payloads, 40)
        ),
        *(payload(at(1), timestamp=timestamp) for timestamp in timestamps),
        payload(at(1), latence_ms="12.5", est_anomalie=1),
        payload(at(1), debit_mbps="NaN", est_anomalie="true"),
        payload(at(1), equipement_id=17, latence_ms=12, probe={"latence_ms": 1.0}),
        payload(at(1)) + b" trailing",
    ]
    return messages(well_formed_payloads + edge_case_payloads)


def _generate_objects(rng: Random) -> list[tuple]:
    prefixes = [
        "kpi-windows/",
        "kpi-windows/_log/",
        "KPI-Windows/",
        "kpi-windows-trial/",
        "/",
        "",
    ]
    sizes = [0, 1_048_575, 1_048_576, 134_217_728, 134_217_729]
    rows = []
    for layer, intervals in [
        ("silver", [0, 1, 5, 5, 5.01, 700]),
        ("gold", [0, 60, 1440, 1441]),
    ]:
        minute = -9000
        while minute < 800:
            for prefix in rng.sample(prefixes, 4):
                key = f"{prefix}part {len(rows)}{rng.choice(['.parquet', '.json', '.PARQUET'])}"
                rows.append((key, layer, at(minute), rng.choice(sizes)))
            minute += rng.choice(intervals)
    return rows
