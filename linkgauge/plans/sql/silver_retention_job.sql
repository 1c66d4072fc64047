WITH split AS (
    SELECT client_id,
           count(*) FILTER (is_kept) AS kept_count,
           count(*) FILTER (NOT is_kept) AS archived_count,
           min(time_window.start) FILTER (is_kept) AS oldest_kept
    FROM (SELECT *, time_window.start::DATE >= DATE '2025-03-18' - 7 AS is_kept FROM silver_windows)
    GROUP BY client_id
)
SELECT split.*, gold.* EXCLUDE (client_id)
FROM split JOIN {{client_summary}} gold ON split.client_id IS NOT DISTINCT FROM gold.client_id
