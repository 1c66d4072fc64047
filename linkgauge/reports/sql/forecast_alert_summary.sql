SELECT count(*) AS forecast_count,
       count(*) FILTER (alerts) AS alert_count,
       count(*) FILTER (latency > 100) AS latency_alerts,
       count(*) FILTER (throughput < 50) AS throughput_alerts,
       count(*) FILTER (availability < 95) AS availability_alerts,
       count(*) FILTER (alerts) > 0 AS has_alert
FROM {{finite_forecasts}}
