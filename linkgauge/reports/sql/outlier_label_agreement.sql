SELECT client_id,
       CASE WHEN anomaly_count IS NULL THEN 'unlabelled'
            WHEN anomaly_count <= 0 THEN 'none'
            WHEN 2 * anomaly_count < reading_count THEN 'minority'
            ELSE 'majority' END AS label_band,
       count(*) AS window_count,
       count(*) FILTER (is_outlier) AS outlier_count,
       100 * count(*) FILTER (is_outlier) / count(*) AS outlier_pct
FROM served_outliers
GROUP BY ALL
