SELECT device_id, count(*) AS reading_count,
       count(*) FILTER (event_time IS NULL) AS untimed_count,
       count(*) FILTER (
           (isfinite(latency_ms) AND isfinite(throughput_mbps) AND isfinite(availability_pct))
           IS NOT TRUE) AS incomplete_count,
       count(*) FILTER (
           isfinite(latency_ms) AND latency_ms < 0
           OR isfinite(throughput_mbps) AND throughput_mbps < 0
           OR isfinite(availability_pct) AND availability_pct NOT BETWEEN 0 AND 100)
           AS out_of_range_count,
       count(*) FILTER (is_anomaly IS NULL) AS unlabelled_count,
       count(*) - count(DISTINCT (
           client_id, event_time, latency_ms, throughput_mbps, availability_pct, is_anomaly))
           AS repeat_count,
       median((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6) AS median_lag_seconds
FROM bronze_readings
GROUP BY device_id
