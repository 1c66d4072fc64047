SELECT row_number() OVER (
           ORDER BY time_window.start, client_id NULLS LAST, device_id NULLS LAST,
                    avg_latency NULLS LAST, avg_throughput NULLS LAST, avg_availability NULLS LAST,
                    anomaly_count NULLS LAST, reading_count) AS seq_no,
       time_window.start AS window_start, time_window."end" AS window_end, client_id, device_id,
       avg_latency, avg_throughput, avg_availability, anomaly_count, reading_count
FROM silver_windows
QUALIFY seq_no <= 10
