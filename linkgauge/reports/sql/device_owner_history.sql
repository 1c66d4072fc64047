WITH owners AS (
    SELECT device_id, time_window.start AS window_start, min(client_id) AS client_id
    FROM silver_windows
    WHERE silver_windows.client_id IS NOT NULL AND device_id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY device_id ORDER BY window_start)
               - row_number() OVER (PARTITION BY device_id, client_id ORDER BY window_start) AS run
    FROM owners
)
SELECT device_id, client_id, min(window_start) AS valid_from,
       lead(min(window_start)) OVER (PARTITION BY device_id ORDER BY min(window_start)) AS valid_to,
       count(*) AS reported_minutes
FROM runs
GROUP BY device_id, client_id, run
