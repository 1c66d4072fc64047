WITH counts(table_name, row_count) AS (
    SELECT 'silver_kpis', count(*) FROM silver_windows
    UNION ALL SELECT 'gold_resume_client', count(*) FROM {{client_summary}}
    UNION ALL SELECT 'ml_anomalies', count(*) FROM served_outliers
    UNION ALL SELECT 'ml_predictions', count(*) FROM served_forecasts
)
SELECT * FROM counts
UNION ALL SELECT 'total', sum(row_count)::BIGINT FROM counts
