SELECT device_id, count(*) AS forecast_count,
       count(*) FILTER (alerts) AS alert_count,
       min(forecast_time) FILTER (alerts) AS first_alert_time,
       min(step_no) FILTER (alerts) AS first_alert_step
FROM {{finite_forecasts}}
GROUP BY device_id
