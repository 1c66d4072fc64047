WITH errors AS (
    SELECT device_id, step_no,
           any_value(latency) - avg(avg_latency) AS latency,
           any_value(throughput) - avg(avg_throughput) AS throughput,
           any_value(availability) - avg(avg_availability) AS availability
    FROM {{finite_forecasts}}
    JOIN (SELECT *, window_start AS forecast_time FROM {{finite_windows}})
        USING (device_id, forecast_time)
    GROUP BY device_id, step_no
)
SELECT metric, step_no, count(*) AS pair_count, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM (UNPIVOT errors ON latency, throughput, availability INTO NAME metric VALUE error)
GROUP BY metric, step_no
