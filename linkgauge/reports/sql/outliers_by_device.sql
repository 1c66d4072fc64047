SELECT device_id, count(*) AS outlier_count,
       row_number() OVER (ORDER BY count(*), device_id) AS rank_no
FROM served_outliers
WHERE is_outlier AND device_id IS NOT NULL
GROUP BY device_id
