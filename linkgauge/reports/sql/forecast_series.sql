SELECT client_id, device_id, forecast_time, step_no AS seq_no, throughput AS forecast_value
FROM {{finite_forecasts}}
