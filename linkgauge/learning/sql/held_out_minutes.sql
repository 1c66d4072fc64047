-- The healthy device minutes that get a risk, with their outcome and their mean latency.
WITH windows AS {{finite_windows}}
SELECT device_id, window_start,
       bool_or(bool_or(breaches)) OVER (
           PARTITION BY device_id ORDER BY minute_no RANGE BETWEEN 1 FOLLOWING AND 30 FOLLOWING
       ) AS breached_next,
       avg(avg_latency) AS latency
FROM windows
WHERE device_id IS NOT NULL
GROUP BY device_id, window_start, minute_no
QUALIFY breached_next IS NOT NULL AND NOT bool_or(breaches)
    AND (SELECT max(minute_no) FROM windows) - minute_no BETWEEN 30 AND 59
