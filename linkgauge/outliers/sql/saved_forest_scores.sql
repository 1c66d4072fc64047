-- Scores are cut to 13 decimals, so that the order of summing cannot break a tie at the cutoff.
WITH scored AS (
    SELECT client_id, device_id, time_window.start AS window_start, round(score, 13) AS score
    FROM silver_windows
    LEFT JOIN {{forest_scores}} USING (avg_latency, avg_throughput, avg_availability)
)
SELECT *,
       coalesce(score > (SELECT quantile_cont(score, 0.95) FROM scored) + 1e-15, false)
           AS is_outlier
FROM scored
