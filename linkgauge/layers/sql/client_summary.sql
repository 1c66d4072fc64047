-- Gold. Casting to nine decimals first makes the rounding exact and independent of row order.
SELECT client_id,
       round(avg(avg_latency)::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency,
       round(avg(avg_throughput)::DECIMAL(38, 9), 2)::DOUBLE AS avg_throughput,
       round(avg(avg_availability)::DECIMAL(38, 9), 2)::DOUBLE AS avg_availability,
       sum(anomaly_count)::BIGINT AS total_anomalies,
       sum(reading_count)::BIGINT AS total_readings
FROM {{finite_windows}}
GROUP BY client_id
