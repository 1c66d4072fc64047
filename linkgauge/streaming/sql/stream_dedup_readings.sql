SELECT DISTINCT device_id, client_id, event_time, latency_ms, throughput_mbps, availability_pct,
       is_anomaly
FROM bronze_readings
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
