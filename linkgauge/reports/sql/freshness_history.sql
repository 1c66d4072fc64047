WITH writes AS (
    SELECT DISTINCT layer, modified_at AS last_write, TIMESTAMPTZ '2025-03-18 11:30:00+00' AS as_of
    FROM store_objects
    WHERE layer = 'gold' OR layer = 'silver' AND starts_with(object_key, 'kpi-windows/')
), periods AS (
    SELECT *,
           last_write + CASE layer WHEN 'gold' THEN INTERVAL 24 HOUR ELSE INTERVAL 5 MINUTE END
               AS stale_from,
           lead(last_write) OVER (PARTITION BY layer ORDER BY last_write) AS next_write
    FROM writes
    WHERE last_write <= as_of
)
SELECT layer, last_write, stale_from, next_write,
       (epoch_us(coalesce(next_write, as_of)) - epoch_us(stale_from)) / 6e7 AS stale_minutes
FROM periods
WHERE coalesce(next_write, as_of) > stale_from
