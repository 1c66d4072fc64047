WITH readings AS (
    SELECT *, epoch_us(arrived_at) // 600000000 AS run FROM bronze_readings
), watermarks AS (
    SELECT run,
           max(max(event_time)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 2 MINUTE AS at_start,
           max(max(event_time)) OVER () - INTERVAL 2 MINUTE AS at_last
    FROM readings
    GROUP BY run
)
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       client_id, device_id,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency,
       avg(throughput_mbps) FILTER (isfinite(throughput_mbps)) AS avg_throughput,
       avg(availability_pct) FILTER (isfinite(availability_pct)) AS avg_availability,
       sum(is_anomaly::INT)::BIGINT AS anomaly_count,
       count(*) AS reading_count
FROM readings JOIN watermarks USING (run)
WHERE window_end <= at_last AND (at_start IS NULL OR window_end > at_start)
GROUP BY ALL
