SELECT client_id, device_id,
       row_number() OVER (
           PARTITION BY device_id ORDER BY window_start, avg_latency NULLS LAST) AS seq_no,
       window_start, avg_latency AS metric_value
FROM {{finite_windows}}
WHERE device_id IS NOT NULL
  AND client_id = (
      SELECT client_id FROM silver_windows WHERE client_id IS NOT NULL
      GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1)
