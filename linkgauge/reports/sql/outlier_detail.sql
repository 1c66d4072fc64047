SELECT client_id, device_id, window_start,
       CASE WHEN isfinite(avg_latency)
            THEN round_even((avg_latency::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10
       END AS avg_latency,
       CASE WHEN isfinite(avg_throughput)
            THEN round_even((avg_throughput::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10
       END AS avg_throughput,
       CASE WHEN isfinite(avg_availability)
            THEN round_even((avg_availability::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10
       END AS avg_availability,
       anomaly_count
FROM served_outliers
WHERE is_outlier
