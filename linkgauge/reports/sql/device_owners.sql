SELECT device_id,
       first(client_id ORDER BY time_window.start, client_id NULLS LAST) AS client_id,
       min(time_window.start) AS first_window_start, max(time_window.start) AS last_window_start,
       count(*) AS window_count, count(*) >= 10 AS can_forecast
FROM silver_windows
WHERE device_id IS NOT NULL
GROUP BY device_id
