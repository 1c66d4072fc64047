-- The saved forest's score for each distinct triple of finite means, by walking every tree.
WITH RECURSIVE nodes AS (
    SELECT *,
           feature IS NULL OR cut IS NULL OR left_id IS NULL OR right_id IS NULL AS is_leaf,
           node_depth + CASE
               WHEN sample_count > 2
               THEN 2 * (ln(sample_count - 1) + 0.5772156649)
                   - 2 * (sample_count - 1) / sample_count
               WHEN sample_count = 2 THEN 1
               ELSE 0 END AS path_length
    FROM forest_nodes
), points AS (
    SELECT DISTINCT avg_latency, avg_throughput, avg_availability
    FROM silver_windows
    WHERE isfinite(avg_latency) AND isfinite(avg_throughput) AND isfinite(avg_availability)
), walk AS (
    SELECT *, unnest((SELECT list(node_id) FROM nodes WHERE node_depth = 0)) AS node_id FROM points
    UNION ALL
    SELECT avg_latency, avg_throughput, avg_availability,
           CASE WHEN CASE feature WHEN 'avg_latency' THEN avg_latency
                                  WHEN 'avg_throughput' THEN avg_throughput
                                  ELSE avg_availability END <= cut
                THEN left_id ELSE right_id END
    FROM walk JOIN nodes USING (node_id)
    WHERE NOT is_leaf
)
SELECT avg_latency, avg_throughput, avg_availability,
       pow(2, -favg(path_length) / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS score
FROM walk JOIN nodes USING (node_id)
WHERE is_leaf
GROUP BY ALL
