SELECT device_id,
       round_even((avg(avg_latency)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_latency,
       round_even((avg(avg_throughput)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_throughput,
       round_even((avg(avg_availability)::DECIMAL(37, 9) * 10)::DOUBLE, 0) / 10 AS avg_availability,
       coalesce(sum(anomaly_count), 0)::BIGINT AS anomaly_count
FROM {{finite_windows}}
WHERE device_id IS NOT NULL
GROUP BY device_id
