WITH reported AS (
    SELECT * FROM {{finite_windows}} WHERE client_id IS NOT NULL AND device_id IS NOT NULL
), affected AS (
    SELECT client_id, minute_no, count(DISTINCT device_id) FILTER (breaches) AS down_devices,
           minute_no - row_number() OVER (PARTITION BY client_id ORDER BY minute_no) AS run
    FROM reported
    GROUP BY client_id, minute_no
    HAVING down_devices >= 2 AND 2 * down_devices >= count(DISTINCT device_id)
)
SELECT client_id, min(window_start) AS incident_start,
       max(window_start) + INTERVAL 1 MINUTE AS incident_end,
       count(DISTINCT minute_no) AS duration_minutes,
       max(down_devices) AS peak_devices, count(DISTINCT device_id) AS affected_devices
FROM affected JOIN reported USING (client_id, minute_no)
WHERE breaches
GROUP BY client_id, run
