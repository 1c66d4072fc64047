WITH readings AS (
    SELECT client_id, event_time, epoch_us(arrived_at) // 30000000 AS batch
    FROM bronze_readings
    WHERE event_time IS NOT NULL
), batches AS (
    SELECT batch,
           max(max(event_time)) OVER (
               ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM readings
    GROUP BY batch
), delayed AS (
    SELECT *, unnest([1, 2, 5, 10, 30]) AS delay_minutes FROM readings JOIN batches USING (batch)
)
SELECT client_id, delay_minutes, count(*) AS reading_count,
       count(*) FILTER (date_trunc('minute', event_time) + INTERVAL 1 MINUTE
                        <= newest - to_minutes(delay_minutes)) AS lost_count,
       100 * lost_count / reading_count AS lost_pct
FROM delayed
GROUP BY client_id, delay_minutes
