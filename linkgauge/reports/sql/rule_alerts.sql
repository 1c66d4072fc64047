SELECT rule_id, device_id, count(*) AS alert_count,
       min(forecast_time) AS first_alert_time, max(forecast_time) AS last_alert_time,
       CASE WHEN direction = 'above' THEN max(forecast) ELSE min(forecast) END AS worst_value
FROM (UNPIVOT {{finite_forecasts}} ON latency, throughput, availability
      INTO NAME metric VALUE forecast)
JOIN alert_rules USING (metric)
WHERE isfinite(threshold)
  AND (direction = 'above' AND forecast > threshold OR direction = 'below' AND forecast < threshold)
GROUP BY rule_id, device_id, direction
