-- The rows that are scored against their own client's forest.
SELECT * EXCLUDE (anomaly_count, reading_count)
FROM {{flat_windows}}
WHERE client_id IS NOT NULL
  AND isfinite(avg_latency) AND isfinite(avg_throughput) AND isfinite(avg_availability)
