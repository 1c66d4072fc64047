"""Bronze layer: parse raw messages into typed readings, and serialise readings into messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, octet_length, when

from linkgauge.functions.limits import reading_is_impossible, reading_is_incomplete
from linkgauge.functions.numeric import zero_if_null
from linkgauge.functions.wire import decode_reading, encode_reading, parse_time


def _decode_messages(messages: DataFrame) -> DataFrame:
    # Wrap the expression in explode so the JSON is parsed once. With a plain column, predicate
    # pushdown would repeat the parsing for every pushed filter.
    decoded = messages.withColumn("reading", explode(array(decode_reading("payload"))))
    return decoded.select("*", "reading.*").withColumn(
        "event_time", parse_time("time_text")
    )


def _to_readings(decoded: DataFrame, messages: DataFrame) -> DataFrame:
    metadata_columns = [name for name in messages.columns if name != "payload"]
    return decoded.select(*metadata_columns, "reading.*", "event_time")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a reading, keeping all input columns except ``payload``.

    No rows are dropped and no errors are raised: a malformed message yields an all-null reading.
    """
    return _to_readings(_decode_messages(messages), messages)


def split_by_validity(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into valid readings and rejected rows with their payload and a ``reason``."""
    validated = (
        _decode_messages(messages)
        .withColumn(
            "payload_bytes", zero_if_null(octet_length("payload")).cast("bigint")
        )
        .withColumn("reason", _rejection_reason())
    )
    is_valid = col("reason").isNull()
    return (
        _to_readings(validated.filter(is_valid), messages),
        validated.filter(~is_valid).select(
            *messages.columns, "reason", "payload_bytes"
        ),
    )


def _rejection_reason() -> Column:
    def is_null_or_empty(name: str) -> Column:
        return coalesce(name, lit("")) == ""

    return (
        when(col("payload_bytes") == 0, "empty")
        .when(col("reading").isNull(), "malformed")
        .when(col("event_time").isNull(), "bad_time")
        .when(
            is_null_or_empty("client_id") | is_null_or_empty("device_id"), "missing_id"
        )
        .when(reading_is_incomplete(), "bad_metric")
        .when(reading_is_impossible(), "out_of_range")
    )


def to_messages(readings: DataFrame) -> DataFrame:
    """Serialise each reading into a wire-format ``payload``."""
    return readings.select(encode_reading().alias("payload"))
