WITH readings AS (
    SELECT device_id, client_id, event_time, arrived_at,
           CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency_ms,
           CASE WHEN isfinite(throughput_mbps) THEN throughput_mbps END AS throughput_mbps,
           CASE WHEN isfinite(availability_pct) THEN availability_pct END AS availability_pct
    FROM bronze_readings
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT * EXCLUDE (arrived_at)
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_time DESC, arrived_at DESC, latency_ms DESC NULLS LAST,
             throughput_mbps DESC NULLS LAST, availability_pct DESC NULLS LAST,
             client_id DESC NULLS LAST) = 1
