WITH baselines AS (
    SELECT device_id, window_start, avg_latency,
           count(*) OVER half_hour AS baseline_count,
           avg(avg_latency) OVER half_hour AS baseline_mean,
           stddev_samp(avg_latency) OVER half_hour AS baseline_stddev
    FROM {{finite_windows}}
    WHERE device_id IS NOT NULL AND avg_latency IS NOT NULL
    WINDOW half_hour AS (
        PARTITION BY device_id ORDER BY minute_no RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT *,
       baseline_count >= 10
           AND avg_latency - (baseline_mean + 3 * baseline_stddev) > 1e-9 AS is_spike
FROM baselines
