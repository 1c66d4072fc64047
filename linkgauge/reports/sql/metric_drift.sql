WITH measured AS (
    SELECT client_id, max(minute_no) OVER () - minute_no < 60 AS is_recent,
           unnest(['latency', 'throughput', 'availability']) AS metric,
           unnest([avg_latency, avg_throughput, avg_availability]) AS value
    FROM {{finite_windows}}
), compared AS (
    SELECT *,
           abs(sum(is_recent::INT) OVER up_to / nullif(sum(is_recent::INT) OVER series, 0)
               - sum(1 - is_recent::INT) OVER up_to
                   / nullif(sum(1 - is_recent::INT) OVER series, 0)) AS gap
    FROM measured
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY client_id, metric),
           up_to AS (PARTITION BY client_id, metric ORDER BY value)
)
SELECT client_id, metric,
       count(*) FILTER (NOT is_recent) AS history_count,
       count(*) FILTER (is_recent) AS recent_count,
       avg(value) FILTER (NOT is_recent) AS history_mean,
       avg(value) FILTER (is_recent) AS recent_mean,
       max(gap) AS distance
FROM compared
GROUP BY client_id, metric
