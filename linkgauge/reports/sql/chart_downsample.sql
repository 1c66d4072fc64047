WITH sized AS (
    SELECT device_id, minute_no, avg_latency,
           min(minute_no) OVER device AS origin,
           (max(minute_no) OVER device - min(minute_no) OVER device + 100) // 100 AS bucket_minutes
    FROM {{finite_windows}}
    WHERE device_id IS NOT NULL AND avg_latency IS NOT NULL
    WINDOW device AS (PARTITION BY device_id)
)
SELECT device_id,
       to_timestamp(60 * (origin + (minute_no - origin) // bucket_minutes * bucket_minutes))
           AS bucket_start,
       bucket_minutes, count(*) AS window_count,
       min(avg_latency) AS min_latency, avg(avg_latency) AS mean_latency,
       max(avg_latency) AS max_latency
FROM sized
GROUP BY ALL
