-- The readings that the classifier uses, and whether it learns from each or classifies it.
SELECT device_id, arrived_at, latency_ms, throughput_mbps, availability_pct, is_anomaly,
       is_anomaly IS NOT NULL
           AND arrived_at <= (SELECT max(arrived_at) - INTERVAL 10 MINUTE FROM bronze_readings)
           AS teaches
FROM bronze_readings
WHERE isfinite(latency_ms) AND isfinite(throughput_mbps) AND isfinite(availability_pct)
