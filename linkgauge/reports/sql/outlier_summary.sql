SELECT count(*) FILTER (is_outlier) AS outlier_count,
       count(*) AS window_count,
       coalesce(100 * count(*) FILTER (is_outlier) / nullif(count(*), 0), 0) AS outlier_pct
FROM served_outliers
