WITH newest AS (
    SELECT count(*) AS object_count,
           first(object_key ORDER BY modified_at DESC, object_key DESC) AS newest_key,
           max(modified_at) AS newest_modified_at,
           (epoch_us(TIMESTAMPTZ '2025-03-18 11:30:00+00') - epoch_us(max(modified_at))) / 3.6e9
               AS age_hours
    FROM store_objects
    WHERE layer = 'gold'
)
SELECT 'gold' AS layer, *,
       CASE WHEN object_count = 0 THEN 'missing' WHEN age_hours > 24 THEN 'stale' ELSE 'fresh' END
           AS status
FROM newest
