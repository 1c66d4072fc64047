WITH reported AS (
    SELECT DISTINCT device_id, window_start, minute_no FROM {{finite_windows}}
), gaps AS (
    SELECT *, max(minute_no) OVER () AS newest,
           coalesce(minute_no - lag(minute_no) OVER in_order - 1, 0) AS gap
    FROM reported
    WINDOW in_order AS (PARTITION BY device_id ORDER BY minute_no)
)
SELECT device_id, max(window_start) AS last_window_start,
       min(newest - minute_no) AS age_minutes,
       CASE WHEN age_minutes > 5 THEN 'stale' ELSE 'fresh' END AS status,
       count(*) AS reported_minutes, sum(gap)::BIGINT AS missing_minutes,
       max(gap) AS longest_gap_minutes
FROM gaps
WHERE device_id IS NOT NULL
GROUP BY device_id
