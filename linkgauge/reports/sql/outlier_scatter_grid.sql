SELECT 5 * floor(avg_latency / 5) AS latency_from,
       5 * floor(avg_throughput / 5) AS throughput_from,
       is_outlier, count(*) AS window_count
FROM served_outliers
WHERE isfinite(avg_latency) AND isfinite(avg_throughput)
GROUP BY ALL
