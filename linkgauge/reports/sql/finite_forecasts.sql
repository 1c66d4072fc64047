-- The stored forecasts with non-finite values as null, their step and whether the row alerts.
SELECT *,
       row_number() OVER (PARTITION BY device_id ORDER BY forecast_time) AS step_no,
       coalesce(latency > 100 OR throughput < 50 OR availability < 95, false) AS alerts
FROM (
    SELECT client_id, device_id, forecast_time,
           CASE WHEN isfinite(latency_forecast) THEN latency_forecast END AS latency,
           CASE WHEN isfinite(throughput_forecast) THEN throughput_forecast END AS throughput,
           CASE WHEN isfinite(availability_forecast) THEN availability_forecast END AS availability
    FROM served_forecasts
)
