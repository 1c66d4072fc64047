WITH judged AS (
    SELECT message_id,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                WHEN NOT is_object THEN 'malformed'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN coalesce(client_id, '') = '' OR coalesce(device_id, '') = '' THEN 'missing_id'
                WHEN (isfinite(latency_ms) AND isfinite(throughput_mbps)
                      AND isfinite(availability_pct)) IS NOT TRUE THEN 'bad_metric'
                WHEN least(latency_ms, throughput_mbps, availability_pct) < 0
                     OR availability_pct > 100 THEN 'out_of_range'
           END AS reason,
           coalesce(octet_length(payload), 0) AS payload_bytes
    FROM {{parsed_messages}}
)
SELECT * FROM judged WHERE reason IS NOT NULL
