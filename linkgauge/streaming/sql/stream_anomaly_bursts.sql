WITH labelled AS (
    SELECT device_id, event_time, latency_ms,
           event_time > lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time)
               + INTERVAL 1 MINUTE AS after_pause
    FROM bronze_readings
    WHERE is_anomaly AND device_id IS NOT NULL AND event_time IS NOT NULL
), bursts AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY event_time) AS burst
    FROM labelled
)
SELECT device_id, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS anomaly_count, max(latency_ms) FILTER (isfinite(latency_ms)) AS peak_latency
FROM bursts
GROUP BY device_id, burst
HAVING last_event_time <= (SELECT max(event_time) - INTERVAL 3 MINUTE FROM labelled)
