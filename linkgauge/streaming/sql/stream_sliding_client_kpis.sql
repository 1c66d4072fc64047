WITH placed AS (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest([0, 1, 2, 3, 4])) AS window_start
    FROM bronze_readings
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, client_id,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency,
       avg(throughput_mbps) FILTER (isfinite(throughput_mbps)) AS avg_throughput,
       avg(availability_pct) FILTER (isfinite(availability_pct)) AS avg_availability,
       sum(is_anomaly::INT)::BIGINT AS anomaly_count,
       count(*) AS reading_count
FROM placed
WHERE window_end <= (SELECT max(event_time) - INTERVAL 2 MINUTE FROM bronze_readings)
GROUP BY ALL
