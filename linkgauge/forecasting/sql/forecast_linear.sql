WITH history AS (
    SELECT *, minute_no - max(minute_no) OVER (PARTITION BY device_id) AS x
    FROM {{finite_windows}}
    WHERE device_id IS NOT NULL
), fitted AS (
    SELECT device_id, first(client_id ORDER BY x, client_id NULLS LAST) AS client_id,
           max(window_start) AS last_start,
           CASE WHEN count(DISTINCT x) FILTER (avg_latency IS NOT NULL) < 2 THEN NULL
                WHEN min(avg_latency) = max(avg_latency) THEN [min(avg_latency), 0]
                ELSE [regr_intercept(avg_latency, x), regr_slope(avg_latency, x)]
           END AS latency,
           CASE WHEN count(DISTINCT x) FILTER (avg_throughput IS NOT NULL) < 2 THEN NULL
                WHEN min(avg_throughput) = max(avg_throughput) THEN [min(avg_throughput), 0]
                ELSE [regr_intercept(avg_throughput, x), regr_slope(avg_throughput, x)]
           END AS throughput,
           CASE WHEN count(DISTINCT x) FILTER (avg_availability IS NOT NULL) < 2 THEN NULL
                WHEN min(avg_availability) = max(avg_availability) THEN [min(avg_availability), 0]
                ELSE [regr_intercept(avg_availability, x), regr_slope(avg_availability, x)]
           END AS availability
    FROM history
    GROUP BY device_id
    HAVING count(*) >= 10
)
SELECT client_id, device_id, last_start + to_minutes(step) AS forecast_time,
       latency[1] + latency[2] * step AS latency_forecast,
       coalesce(latency_forecast > 100, false) AS latency_alert,
       throughput[1] + throughput[2] * step AS throughput_forecast,
       coalesce(throughput_forecast < 50, false) AS throughput_alert,
       availability[1] + availability[2] * step AS availability_forecast,
       coalesce(availability_forecast < 95, false) AS availability_alert,
       latency_alert OR throughput_alert OR availability_alert AS any_alert
FROM (SELECT *, unnest(generate_series(1, 30)) AS step FROM fitted)
