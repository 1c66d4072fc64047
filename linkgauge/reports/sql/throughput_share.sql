SELECT client_id, avg_throughput,
       100 * avg_throughput / nullif(sum(avg_throughput::DECIMAL(38, 2)) OVER (), 0) AS share_pct
FROM {{client_summary}}
