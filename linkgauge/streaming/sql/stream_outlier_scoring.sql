SELECT client_id, device_id, time_window.start AS window_start,
       avg_latency, avg_throughput, avg_availability, score
FROM silver_windows
JOIN {{forest_scores}} USING (avg_latency, avg_throughput, avg_availability)
WHERE score > 0.6
