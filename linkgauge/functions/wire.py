"""Decode and encode readings in the JSON wire format that devices send."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from linkgauge.functions.limits import any_of
from linkgauge.functions.numeric import as_column, finite_or_null
from linkgauge.schema import READING_COLUMNS

# Wire format schema: (JSON field name, column name, data type).
WIRE_FIELDS = (
    ("timestamp", "time_text", "string"),
    ("client_id", "client_id", "string"),
    ("equipement_id", "device_id", "string"),
    ("latence_ms", "latency_ms", "double"),
    ("debit_mbps", "throughput_mbps", "double"),
    ("disponibilite_pct", "availability_pct", "double"),
    ("est_anomalie", "is_anomaly", "boolean"),
)
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_WIRE_TYPE = "struct<{}>".format(
    ", ".join(f"`{name}`: {dtype}" for name, _, dtype in WIRE_FIELDS)
)

_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
# Rules that normalise less common ISO-8601 variants: the basic format, a time
# without seconds, and a comma as the decimal separator.
_TIME_NORMALISATION_RULES = (
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6"),
    (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(?!:)", "$1-$2-$3T$4:$5"),
    (r"(T\d\d:\d\d)(?=[Z+-]|\z)", "$1:00"),
    (",", "."),
)

_ID_FIELDS = ("client_id", "equipement_id")
_UNQUOTED_ID_PATTERN = r'_id"\s*:\s*[-\d\[{]'
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_FLAT_JSON_PATTERN = rf'{_JSON_STRING_PATTERN}|[^"\[\]{{}}]++'
_MAX_DEPTH = 32
_NESTED_JSON_PATTERN = (
    rf"[\[{{](?:{_FLAT_JSON_PATTERN}|" * _MAX_DEPTH + "(?!)" + r")*+[\]}]" * _MAX_DEPTH
)

# Spark parses the strings "NaN" and "Infinity" as numbers, but quoted metrics are invalid here.
_NON_FINITE_WORDS = ("NaN", "INF", "Infinity")
_METRIC_KEYS_PATTERN = "|".join(
    name for name, _, dtype in WIRE_FIELDS if dtype == "double"
)
_QUOTED_NON_FINITE_PATTERN = (
    rf'("(?:{_METRIC_KEYS_PATTERN})"\s*:\s*)"[+-]?(?:{"|".join(_NON_FINITE_WORDS)})"'
)


def decode_reading(payload: Column | str) -> Column:
    """Parse the payload into a struct, or null unless it is exactly one UTF-8 JSON object.

    A missing or wrongly typed field becomes null without affecting the others. On its own,
    ``from_json`` returns the same all-null struct for ``{}`` and for a truncated message, and
    ignores anything after the first object. To detect these cases, the payload is parsed as the
    first element of a two-element array. The second is a sentinel holding the payload's hash,
    which the payload cannot forge.
    """
    raw = as_column(payload).cast("string")
    text = try_validate_utf8(raw)
    may_have_non_finite = any_of(raw.contains(f'{word}"') for word in _NON_FINITE_WORDS)
    text = when(
        may_have_non_finite, regexp_replace(text, _QUOTED_NON_FINITE_PATTERN, "$1null")
    ).otherwise(text)
    payload_hash = xxhash64(raw).cast("string")
    envelope = from_json(
        concat(lit("["), text, lit(',{"timestamp":"'), payload_hash, lit('"}]')),
        f"array<{_WIRE_TYPE}>",
        {"allowSingleQuotes": "false"},
    )

    def extract_reading(elements: Column) -> Column:
        message = get(elements, 0)
        sentinel = get(elements, 1)
        has_valid_sentinel = (size(elements) == 2) & (
            sentinel["timestamp"] == payload_hash
        )
        values = {name: message[name] for name, _, _ in WIRE_FIELDS}
        raw_ids = {
            name: coalesce(_extract_unquoted_id(raw, name), values[name])
            for name in _ID_FIELDS
        }
        reading = when(
            raw.rlike(_UNQUOTED_ID_PATTERN), _to_reading_struct(values | raw_ids)
        )
        return when(
            has_valid_sentinel & message.isNotNull(),
            reading.otherwise(_to_reading_struct(values)),
        )

    # Bind the parsed value to a lambda variable so that accessing several fields parses only once.
    return transform(array(envelope), extract_reading)[0]


def _to_reading_struct(values: dict[str, Column]) -> Column:
    return struct(*(values[name].alias(column) for name, column, _ in WIRE_FIELDS))


def _extract_unquoted_id(message: Column, name: str) -> Column:
    """Extract the raw JSON of a number, array or object ID, which Spark would re-serialise."""
    field_pattern = (
        rf'"{name}"\s*:\s*({_JSON_STRING_PATTERN}|{_NESTED_JSON_PATTERN}|[^\s,}}]++)'
    )
    token = regexp_extract(
        message,
        rf"\A\s*\{{(?:{field_pattern}|{_FLAT_JSON_PATTERN}|{_NESTED_JSON_PATTERN})*+\}}",
        1,
    )
    return regexp_substr(token, lit(r"(?s)\A[-\d\[{].*"))


def parse_time(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""

    def ensure_offset(iso_text: Column) -> Column:
        return when(
            iso_text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), iso_text
        ).when(iso_text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(iso_text, lit("Z")))

    normalised = text = as_column(text)
    for pattern, replacement in _TIME_NORMALISATION_RULES:
        normalised = regexp_replace(normalised, pattern, replacement)
    return coalesce(ensure_offset(text), ensure_offset(normalised)).try_cast(
        "timestamp_ltz"
    )


def encode_reading() -> Column:
    """Serialise a Bronze row as one line of JSON, omitting NaN and infinity, which JSON lacks."""
    values = {
        "time_text": col("event_time"),
        **{name: finite_or_null(name) for name in READING_COLUMNS},
    }
    fields = [
        values.get(column, col(column)).alias(name) for name, column, _ in WIRE_FIELDS
    ]
    return to_json(
        struct(*fields), {"timeZone": "UTC", "timestampFormat": WIRE_TIME_FORMAT}
    )
