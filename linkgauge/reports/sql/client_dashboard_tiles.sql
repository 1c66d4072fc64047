WITH history AS (
    SELECT client_id, count(*) AS windows, count(DISTINCT device_id) AS devices,
           sum(reading_count) AS readings, sum(anomaly_count) AS anomalies
    FROM silver_windows GROUP BY client_id
), verdicts AS (
    SELECT client_id, count(*) AS analysed, count(*) FILTER (is_outlier) AS flagged
    FROM served_outliers GROUP BY client_id
), alerting AS (
    SELECT client_id, count(*) FILTER (alerts) AS alerts
    FROM {{finite_forecasts}} GROUP BY client_id
)
SELECT client_id,
       coalesce(windows, 0) AS window_count,
       coalesce(devices, 0) AS device_count,
       coalesce(readings, 0)::BIGINT AS total_readings,
       coalesce(anomalies, 0)::BIGINT AS total_anomalies,
       coalesce(analysed, 0) AS analysed_count,
       coalesce(flagged, 0) AS outlier_count,
       coalesce(100 * flagged / analysed, 0) AS outlier_pct,
       coalesce(alerts, 0) AS alert_count
FROM history FULL JOIN verdicts USING (client_id) FULL JOIN alerting USING (client_id)
WHERE client_id IS NOT NULL
