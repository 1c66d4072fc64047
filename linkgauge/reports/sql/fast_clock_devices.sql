WITH timed AS (
    SELECT device_id, (epoch_us(event_time) - epoch_us(arrived_at)) / 1e6 AS ahead
    FROM bronze_readings
    WHERE event_time IS NOT NULL
)
SELECT device_id, count(*) AS timed_count, count(*) FILTER (ahead > 0) AS early_count,
       avg(ahead) FILTER (ahead > 0) AS mean_lead_seconds, max(ahead) AS max_lead_seconds
FROM timed
GROUP BY device_id
HAVING early_count > 0
