SELECT grain, date_trunc(grain, window_start) AS period_start, client_id, device_id,
       weighted_avg(windows.avg_latency, windows.reading_count) AS avg_latency,
       weighted_avg(windows.avg_throughput, windows.reading_count) AS avg_throughput,
       weighted_avg(windows.avg_availability, windows.reading_count) AS avg_availability,
       max(windows.avg_latency) AS peak_latency,
       sum(anomaly_count)::BIGINT AS anomaly_count,
       sum(reading_count)::BIGINT AS reading_count,
       count(*) AS window_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {{finite_windows}}) AS windows
GROUP BY grain, period_start, client_id, device_id
