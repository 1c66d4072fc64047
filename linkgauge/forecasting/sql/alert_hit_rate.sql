WITH observed AS (
    SELECT device_id, window_start AS forecast_time, bool_or(breaches) AS breached
    FROM {{finite_windows}}
    GROUP BY ALL
)
SELECT client_id,
       count(*) FILTER (alerts AND breached) AS hits,
       count(*) FILTER (alerts AND NOT breached) AS false_alarms,
       count(*) FILTER (NOT alerts AND breached) AS misses,
       count(*) FILTER (NOT alerts AND NOT breached) AS quiet,
       count(*) FILTER (breached IS NULL) AS unobserved,
       hits / nullif(hits + false_alarms, 0) AS precision_rate,
       hits / nullif(hits + misses, 0) AS recall_rate
FROM {{finite_forecasts}} LEFT JOIN observed USING (device_id, forecast_time)
GROUP BY client_id
