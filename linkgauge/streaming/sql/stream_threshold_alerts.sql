WITH readings AS (
    SELECT device_id, event_time, date_trunc('minute', event_time) AS window_start,
           latency_ms AS latency, throughput_mbps AS throughput, availability_pct AS availability
    FROM bronze_readings
    WHERE device_id IS NOT NULL
), means AS (
    SELECT device_id, window_start, metric,
           avg(x)::DECIMAL(38, 9)::DOUBLE AS mean_value, count(*) AS value_count
    FROM (UNPIVOT readings ON latency, throughput, availability INTO NAME metric VALUE x)
    WHERE isfinite(x) AND window_start <= (SELECT max(event_time) - INTERVAL 3 MINUTE FROM readings)
    GROUP BY ALL
)
SELECT rule_id, device_id, window_start, mean_value, value_count
FROM means JOIN alert_rules USING (metric)
WHERE isfinite(threshold)
  AND (direction = 'above' AND mean_value > threshold
       OR direction = 'below' AND mean_value < threshold)
