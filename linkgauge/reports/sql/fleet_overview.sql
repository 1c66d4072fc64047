SELECT round_even((avg(avg_latency)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_latency,
       round_even((avg(avg_throughput)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_throughput,
       round_even((avg(avg_availability)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_availability,
       coalesce(sum(total_anomalies), 0)::BIGINT AS total_anomalies,
       count(*) AS client_count
FROM {{client_summary}}
