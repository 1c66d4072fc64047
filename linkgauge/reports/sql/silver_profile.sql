WITH numbers AS (
    SELECT avg_latency, avg_throughput, avg_availability,
           anomaly_count::DOUBLE AS anomaly_count, reading_count::DOUBLE AS reading_count
    FROM {{finite_windows}}
), profiled(column_name) AS (
    VALUES ('avg_latency'), ('avg_throughput'), ('avg_availability'), ('anomaly_count'),
           ('reading_count')
)
SELECT column_name, (SELECT count(*) FROM silver_windows) AS row_count,
       count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM profiled
LEFT JOIN (UNPIVOT numbers ON COLUMNS(*) INTO NAME column_name VALUE x) USING (column_name)
GROUP BY column_name
