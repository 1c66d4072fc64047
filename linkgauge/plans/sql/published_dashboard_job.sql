WITH gold AS MATERIALIZED {{client_summary}}, choices AS (
    SELECT 'client' AS selection, client_id AS chosen FROM gold WHERE client_id IS NOT NULL
    UNION ALL
    SELECT 'all', NULL
)
SELECT selection, chosen AS client_id, overview.*, devices.*, verdicts.*, alerts.*
FROM choices, (
    SELECT round_even((avg(avg_latency)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_latency,
           round_even((avg(avg_throughput)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_throughput,
           round_even((avg(avg_availability)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10
               AS avg_availability,
           coalesce(sum(total_anomalies), 0)::BIGINT AS total_anomalies
    FROM gold WHERE chosen IS NULL OR client_id = chosen
) overview, (
    SELECT count(DISTINCT device_id) AS device_count
    FROM silver_windows WHERE chosen IS NULL OR client_id = chosen
) devices, (
    SELECT count(*) AS analysed_count, count(*) FILTER (is_outlier) AS outlier_count,
           coalesce(100 * avg(is_outlier::INT), 0) AS outlier_pct
    FROM served_outliers WHERE chosen IS NULL OR client_id = chosen
) verdicts, (
    SELECT count(*) FILTER (alerts) AS alert_count
    FROM {{finite_forecasts}} WHERE chosen IS NULL OR client_id = chosen
) alerts
