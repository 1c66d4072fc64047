WITH arrivals AS (
    SELECT DISTINCT device_id, arrived_at FROM bronze_readings WHERE device_id IS NOT NULL
), gaps AS (
    SELECT device_id, arrived_at AS silent_since,
           lead(arrived_at) OVER (PARTITION BY device_id ORDER BY arrived_at) AS resumed_at,
           max(arrived_at) OVER () AS newest
    FROM arrivals
)
SELECT device_id, silent_since, resumed_at,
       (epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_since)) / 6e7 AS silent_minutes
FROM gaps
WHERE silent_minutes > 5
