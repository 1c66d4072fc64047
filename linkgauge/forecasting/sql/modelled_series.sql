-- The series that get a model: their minutes and values in order, and their device's last minute.
WITH history AS (
    SELECT device_id, minute_no, max(minute_no) OVER device AS newest,
           avg_latency AS latency, avg_throughput AS throughput, avg_availability AS availability
    FROM {{finite_windows}}
    WHERE device_id IS NOT NULL
    WINDOW device AS (PARTITION BY device_id)
    QUALIFY count(*) OVER device >= 10
)
SELECT device_id, metric,
       list(minute_no ORDER BY minute_no, y) AS minutes,
       list(y ORDER BY minute_no, y) AS measured,
       newest
FROM (UNPIVOT history ON latency, throughput, availability INTO NAME metric VALUE y)
GROUP BY device_id, metric, newest
HAVING count(DISTINCT minute_no) > 1
