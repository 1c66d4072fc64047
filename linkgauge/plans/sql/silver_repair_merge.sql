WITH candidates AS (
    SELECT time_window.start AS window_start, * EXCLUDE (time_window), false AS recomputed
    FROM silver_windows
    UNION ALL BY NAME
    SELECT * EXCLUDE (window_end), true AS recomputed FROM {{window_kpis_backfill}}
), compared AS (
    SELECT *,
           max(reading_count) FILTER (NOT recomputed) OVER same_key AS stored_count,
           max(reading_count) FILTER (recomputed) OVER same_key AS new_count
    FROM candidates
    WINDOW same_key AS (PARTITION BY window_start, client_id, device_id)
)
SELECT * EXCLUDE (recomputed, stored_count, new_count),
       CASE WHEN stored_count IS NULL THEN 'inserted'
            WHEN new_count > stored_count THEN 'replaced'
            ELSE 'kept' END AS merge_action
FROM compared
WHERE recomputed = (merge_action <> 'kept')
