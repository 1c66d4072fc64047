-- The rows and columns that outlier detection passes through unchanged.
SELECT client_id, device_id, time_window.start AS window_start,
       avg_latency, avg_throughput, avg_availability, anomaly_count, reading_count
FROM silver_windows
