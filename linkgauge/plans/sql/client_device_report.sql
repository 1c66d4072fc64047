WITH busiest AS (
    SELECT client_id FROM silver_windows WHERE client_id IS NOT NULL
    GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1
), facts AS (
    SELECT client_id, device_id, window_start, avg_latency FROM {{finite_windows}}
    UNION ALL BY NAME
    SELECT client_id, device_id, is_outlier FROM served_outliers
    UNION ALL BY NAME
    SELECT client_id, device_id, forecast_time, latency FROM {{finite_forecasts}}
), own AS (
    SELECT *, max(window_start) FILTER (avg_latency IS NOT NULL) OVER (PARTITION BY device_id)
                  AS latest
    FROM facts JOIN busiest USING (client_id)
    WHERE device_id IS NOT NULL
)
SELECT client_id, device_id,
       count(window_start) AS window_count,
       count(*) FILTER (is_outlier) AS outlier_count,
       avg(avg_latency) AS mean_value,
       max(latest) AS latest_time,
       avg(avg_latency) FILTER (window_start = latest) AS latest_value,
       max(latency) AS worst_forecast,
       count(*) FILTER (latency > 100) AS alert_count,
       min(forecast_time) FILTER (latency > 100) AS first_alert_time
FROM own
GROUP BY client_id, device_id
