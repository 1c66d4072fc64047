SELECT layer,
       CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) ELSE '' END
           AS folder,
       modified_at::DATE AS write_date,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_count,
       greatest((sum(size_bytes) + 134217727) // 134217728, 1)::BIGINT AS target_file_count
FROM store_objects
WHERE ends_with(object_key, '.parquet')
GROUP BY ALL
