WITH window_keys AS (
    SELECT time_window.start::DATE AS window_date, count(*) AS copies, max(reading_count) AS fullest
    FROM silver_windows
    GROUP BY time_window, client_id, device_id
)
SELECT window_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_keys, sum(fullest)::BIGINT AS total_readings
FROM window_keys
GROUP BY window_date
