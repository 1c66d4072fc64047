WITH reported AS (
    SELECT device_id, minute_no, bool_or(breaches) AS down
    FROM {{finite_windows}}
    WHERE device_id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, minute_no - row_number() OVER (PARTITION BY device_id, down ORDER BY minute_no) AS run
    FROM reported
)
SELECT device_id,
       count(*) FILTER (NOT down) AS up_minutes,
       count(*) FILTER (down) AS down_minutes,
       count(DISTINCT run) FILTER (down) AS failure_count,
       up_minutes / nullif(failure_count, 0) AS mtbf_minutes,
       down_minutes / nullif(failure_count, 0) AS mttr_minutes
FROM runs
GROUP BY device_id
