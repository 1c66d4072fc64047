SELECT client_id, window_start::DATE AS service_date, count(*) AS window_count,
       count(*) FILTER (avg_latency > 100) AS latency_breaches,
       count(*) FILTER (avg_throughput < 50) AS throughput_breaches,
       count(*) FILTER (avg_availability < 95) AS availability_breaches,
       count(*) FILTER (breaches) AS breach_count,
       100 * count(*) FILTER (NOT breaches) / count(*) AS compliance_pct,
       weighted_avg(avg_availability, reading_count) AS weighted_availability
FROM {{finite_windows}}
GROUP BY client_id, service_date
