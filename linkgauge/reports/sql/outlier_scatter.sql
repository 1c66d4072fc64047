SELECT CASE WHEN isfinite(avg_latency) THEN avg_latency END AS avg_latency,
       CASE WHEN isfinite(avg_throughput) THEN avg_throughput END AS avg_throughput,
       is_outlier
FROM served_outliers
