WITH devices AS (
    SELECT client_id, device_id,
           sum(anomaly_count)::BIGINT AS anomalies, sum(reading_count)::BIGINT AS readings
    FROM silver_windows
    WHERE client_id IS NOT NULL AND device_id IS NOT NULL AND anomaly_count IS NOT NULL
    GROUP BY client_id, device_id
)
SELECT client_id,
       row_number() OVER (
           PARTITION BY client_id
           ORDER BY anomalies / readings DESC, anomalies DESC, device_id) AS rank_no,
       device_id, anomalies AS anomaly_count, readings AS reading_count,
       anomalies / readings AS anomaly_rate
FROM devices
WHERE anomalies > 0 AND readings > 0
QUALIFY rank_no <= 3
