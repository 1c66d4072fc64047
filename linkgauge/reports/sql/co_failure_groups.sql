WITH RECURSIVE breaching AS (
    SELECT client_id, device_id, minute_no,
           minute_no - dense_rank() OVER (
               PARTITION BY client_id, device_id ORDER BY minute_no) AS run
    FROM {{finite_windows}}
    WHERE breaches AND client_id IS NOT NULL AND device_id IS NOT NULL
), spokes AS (
    SELECT client_id, device_id,
           min(device_id) OVER (PARTITION BY client_id, min(minute_no), max(minute_no)) AS hub
    FROM breaching
    GROUP BY client_id, device_id, run
    HAVING max(minute_no) - min(minute_no) >= 2
), links AS (
    SELECT client_id, device_id AS here, hub AS there FROM spokes WHERE device_id <> hub
    UNION
    SELECT client_id, hub, device_id FROM spokes WHERE device_id <> hub
), reached AS (
    SELECT client_id, here AS device_id, least(here, there) AS origin FROM links
    UNION
    SELECT links.client_id, there, origin
    FROM reached JOIN links ON links.client_id = reached.client_id AND here = device_id
    WHERE origin < there
)
SELECT client_id, device_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY client_id, min(origin)) AS group_size
FROM reached
GROUP BY client_id, device_id
