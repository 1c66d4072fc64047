WITH readings AS (
    SELECT client_id, device_id, date_trunc('minute', event_time) AS window_start,
           window_start + INTERVAL 3 MINUTE <= max(event_time) OVER () AS closed
    FROM {{parsed_messages}}
)
SELECT window_start, count(*) AS bronze_readings,
       count(*) FILTER (closed) AS silver_readings,
       count(DISTINCT (client_id, device_id)) FILTER (closed) AS silver_windows
FROM readings
GROUP BY window_start
