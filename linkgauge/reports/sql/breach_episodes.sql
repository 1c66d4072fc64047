WITH breaching AS (
    SELECT *, minute_no - dense_rank() OVER (PARTITION BY device_id ORDER BY minute_no) AS run
    FROM {{finite_windows}}
    WHERE breaches AND device_id IS NOT NULL
)
SELECT device_id, min(window_start) AS episode_start,
       max(window_start) + INTERVAL 1 MINUTE AS episode_end,
       count(DISTINCT minute_no) AS duration_minutes,
       max(avg_latency) AS peak_latency, min(avg_throughput) AS least_throughput,
       min(avg_availability) AS least_availability
FROM breaching
GROUP BY device_id, run
