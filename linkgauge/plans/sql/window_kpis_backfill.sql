SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       client_id, device_id,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency,
       avg(throughput_mbps) FILTER (isfinite(throughput_mbps)) AS avg_throughput,
       avg(availability_pct) FILTER (isfinite(availability_pct)) AS avg_availability,
       sum(is_anomaly::INT)::BIGINT AS anomaly_count,
       count(*) AS reading_count
FROM bronze_readings
WHERE event_time IS NOT NULL
GROUP BY ALL
