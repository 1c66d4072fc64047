SELECT device_id, forecast_time, latency_forecast, throughput_forecast, availability_forecast,
       any_alert
FROM {{forecast_linear}}
QUALIFY forecast_time = max(forecast_time) OVER (PARTITION BY device_id)
