"""Test message parsing, validation and serialisation. All corrupted payloads are synthetic."""

from __future__ import annotations

import json
import math
from collections import Counter

from linkgauge.layers.bronze import parse_messages, split_by_validity
from linkgauge.plans.queries import replay_readings_as_messages
from linkgauge.schema import READING_COLUMNS
from linkgauge.sources.dataset import Dataset
from linkgauge.sources.messages import Topic, from_kafka_records
from tests.build import INF, NAN, at, make_dataframe, messages, payload
from tests.compare import get_query_plan, to_records, to_sorted_tuples

VALID_PAYLOAD = payload(at(1))


def parse_payloads(spark, *payloads) -> list[dict]:
    readings_df = parse_messages(
        make_dataframe(spark, "kpi_messages", messages(payloads))
    )
    return to_records(
        readings_df.orderBy("message_id").drop("message_id", "arrived_at")
    )


def test_payloads_other_than_a_single_json_object_parse_to_nulls(spark):
    malformed_payloads = [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"7",
            b'"text"',
            b"[" + VALID_PAYLOAD + b"]",
            b"\xff\xfe",
        ),
        *(VALID_PAYLOAD + suffix for suffix in (b"}", b" x", VALID_PAYLOAD)),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (b',"x":1', b',"closed":true} garbage', b",{}]}", b",5", b",")
        ),
        *(
            prefix + VALID_PAYLOAD
            for prefix in (b'0,"reading":', b"null,", b'],"pair":[')
        ),
        VALID_PAYLOAD + b',{"timestamp":"0"}],"x":[0',
        *(VALID_PAYLOAD[:length] for length in range(1, len(VALID_PAYLOAD))),
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b'"c"', b'"\xc3"'),
    ]
    readings = parse_payloads(spark, *malformed_payloads)
    assert len(readings) == len(malformed_payloads)
    assert {value for row in readings for value in row.values()} == {None}


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_values = [
        "1.5",
        "NaN",
        "-Infinity",
        "timeout",
        "",
        True,
        [1],
        {"latence_ms": 1},
        None,
    ]
    valid_row, *readings = parse_payloads(
        spark,
        VALID_PAYLOAD,
        *(payload(at(1), latence_ms=value) for value in invalid_values),
    )
    assert readings == [valid_row | {"latency_ms": None}] * len(invalid_values)
    invalid_label_rows = parse_payloads(
        spark, payload(at(1), est_anomalie=1), payload(at(1), est_anomalie="true")
    )
    assert invalid_label_rows == [valid_row | {"is_anomaly": None}] * 2


def test_numeric_values_and_ids_are_preserved(spark):
    edge_case_id = '"latence_ms": "NaN" é\U0001f4e1\n'
    fields = {"latence_ms": 7, "debit_mbps": -INF, "disponibilite_pct": NAN}
    [row] = parse_payloads(
        spark, payload(at(1), client_id=edge_case_id, equipement_id=17, **fields)
    )
    assert (row["client_id"], row["device_id"]) == (edge_case_id, "17")
    assert (row["latency_ms"], row["throughput_mbps"]) == (7.0, -INF)
    assert math.isnan(row["availability_pct"])


def test_non_string_ids_preserve_raw_json_text(spark):
    ids = [
        "1.50",
        "1e3",
        "-0",
        "1.5E+2",
        "true",
        "[1.50, 2]",
        '{ "client_id" : 1.0, "a": "}" }',
    ]
    nested_prefix = b'{"x": {"equipement_id": 9.0}, '
    payloads = (
        nested_prefix + VALID_PAYLOAD[1:].replace(b'"d"', text.encode())
        for text in ['"d"', *ids]
    )
    assert [
        (r["client_id"], r["device_id"]) for r in parse_payloads(spark, *payloads)
    ] == [("c", text) for text in ["d", *ids]]


def test_timestamps_are_parsed_as_instants(spark):
    expected_times = {
        "2025-03-18T00:01:02": at(1, 2),
        "2025-03-18T00:01:02Z": at(1, 2),
        "2025-03-18T00:01:02.25": at(1, 2.25),
        "2025-03-18T01:01:02.000001+01:00": at(1, 2.000001),
        "2025-03-17T20:31:02-0330": at(1, 2),
        "2025-03-18T10:30Z": at(630),
        "2025-03-18T10:30:03,25Z": at(630, 3.25),
        "20250318T103003Z": at(630, 3),
        "20250318T1130+0100": at(630),
        "2025-03-18T10:30": at(630),
        "2025-02-30T00:00:00Z": None,
        "2025-03-18T25:00:00": None,
        "2025-03-18": None,
        "2025": None,
        "00:01:02": None,
        "now": None,
        "18/03/2025 00h01": None,
    }
    readings = parse_payloads(
        spark, *(payload(at(0), timestamp=text) for text in expected_times)
    )
    assert {row["time_text"]: row["event_time"] for row in readings} == expected_times


def test_first_failed_check_determines_rejection_reason(spark):
    cases = [
        ("empty", None),
        ("empty", b""),
        ("malformed", b" "),
        ("malformed", VALID_PAYLOAD[:-1]),
        ("bad_time", b"{}"),
        ("bad_time", payload(at(1), timestamp=20250318, client_id="")),
        ("missing_id", payload(at(1), equipement_id="", latence_ms=None)),
        ("bad_metric", payload(at(1), debit_mbps=INF, latence_ms=-1)),
        ("out_of_range", payload(at(1), disponibilite_pct=100.01)),
        (
            None,
            payload(
                at(1),
                client_id=" ",
                latence_ms=0,
                disponibilite_pct=100,
                est_anomalie=3,
            ),
        ),
    ]
    messages_df = make_dataframe(
        spark, "kpi_messages", messages(message for _, message in cases)
    )
    valid_df, invalid_df = split_by_validity(messages_df)
    assert to_sorted_tuples(invalid_df, "message_id", "reason", "payload") == [
        (message_id, *case) for message_id, case in enumerate(cases[:-1])
    ]
    assert to_sorted_tuples(valid_df, "message_id", "client_id") == [(9, " ")]


def test_each_payload_is_parsed_once(spark, awkward_dir):
    for output_df in split_by_validity(Dataset(spark, awkward_dir).messages):
        assert get_query_plan(output_df).count("from_json") == 1


def test_replayed_readings_round_trip(spark, awkward_dir):
    def to_message_values(row: dict) -> tuple:
        timestamp = row["event_time"] and row["event_time"].isoformat(
            timespec="microseconds"
        )
        values = (row[name] for name in READING_COLUMNS)
        metrics = (
            None if value is None or not math.isfinite(value) else value
            for value in values
        )
        return (
            timestamp,
            row["client_id"],
            row["device_id"],
            *metrics,
            row["is_anomaly"],
        )

    expected = Counter(
        map(to_message_values, to_records(Dataset(spark, awkward_dir).readings))
    )
    replayed = to_records(replay_readings_as_messages(spark, awkward_dir))
    decoded_payloads = [json.loads(row.pop("payload")) for row in replayed]
    assert Counter(tuple(row.values()) for row in replayed) == expected
    assert (
        Counter(
            tuple(map(fields.get, json.loads(VALID_PAYLOAD)))
            for fields in decoded_payloads
        )
        == expected
    )


def test_kafka_records_are_parsed_into_readings(spark):
    schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    kafka_df = spark.createDataFrame([(VALID_PAYLOAD, "kpis", 2, 40, at(3))], schema)
    readings_df = parse_messages(from_kafka_records(kafka_df))
    assert to_sorted_tuples(
        readings_df, "partition", "offset", "arrived_at", "event_time"
    ) == [(2, 40, at(3), at(1))]


def test_topic_is_read_from_latest_offset():
    options = Topic(
        "broker.example:9092", "kpis", options={"minPartitions": "3"}
    ).read_options(8)
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "kpis",
        "startingOffsets": "latest",
        "minPartitions": "3",
    }
