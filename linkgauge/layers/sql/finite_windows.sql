-- Silver with its window start, non-finite means as null, and whether the row breaks a limit.
SELECT *,
       coalesce(avg_latency > 100 OR avg_throughput < 50 OR avg_availability < 95, false)
           AS breaches
FROM (
    SELECT client_id, device_id, time_window.start AS window_start,
           epoch_us(time_window.start) // 60000000 AS minute_no,
           CASE WHEN isfinite(avg_latency) THEN avg_latency END AS avg_latency,
           CASE WHEN isfinite(avg_throughput) THEN avg_throughput END AS avg_throughput,
           CASE WHEN isfinite(avg_availability) THEN avg_availability END AS avg_availability,
           anomaly_count, reading_count
    FROM silver_windows
)
