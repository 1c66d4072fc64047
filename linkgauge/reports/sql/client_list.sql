SELECT client_id,
       row_number() OVER (ORDER BY client_id) AS seq_no,
       count(DISTINCT device_id) AS device_count
FROM silver_windows
WHERE client_id IS NOT NULL
GROUP BY client_id
