-- One typed reading per message.
WITH texts AS (
    SELECT message_id, payload, try(decode(payload)) AS text FROM kpi_messages
), objects AS (
    SELECT message_id, payload,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS body
    FROM texts
), fields AS (
    SELECT message_id, payload, body IS NOT NULL AS is_object,
           body ->> '$.timestamp' AS time_text,
           body ->> '$.client_id' AS client_id,
           body ->> '$.equipement_id' AS device_id,
           CASE WHEN json_type(body, '$.latence_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.latence_ms')::DOUBLE END AS latency_ms,
           CASE WHEN json_type(body, '$.debit_mbps') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.debit_mbps')::DOUBLE END AS throughput_mbps,
           CASE WHEN json_type(body, '$.disponibilite_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.disponibilite_pct')::DOUBLE END AS availability_pct,
           CASE WHEN json_type(body, '$.est_anomalie') = 'BOOLEAN'
                THEN (body ->> '$.est_anomalie')::BOOLEAN END AS is_anomaly
    FROM objects
)
SELECT *,
       CASE WHEN regexp_full_match(
                time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time
FROM fields
