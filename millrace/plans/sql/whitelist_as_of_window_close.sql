WITH pairs AS (SELECT equipment, unique_id, min(epoch_ms(polled_at)) AS since FROM whitelist_polls
          WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> '' GROUP BY equipment, unique_id),
devices AS (SELECT equipment, min(since) AS listed_since FROM pairs GROUP BY equipment),
rows AS (SELECT row_number() OVER () AS rid, uuid, "timestamp", metrics, CASE WHEN tags IS NULL THEN '' ELSE map_extract_value(tags, 'device_eam_code') END AS device,
                "timestamp" - ("timestamp" % 30000) + 40000 AS c
         FROM grouped_readings),
listed AS (SELECT rows.* FROM rows JOIN devices d ON rows.device = d.equipment WHERE d.listed_since <= rows.c),
groups AS (SELECT rid, unnest(map_entries(metrics)) AS ge FROM listed),
entries AS (SELECT rid, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT rid, me.key AS name, me.value AS val FROM entries)
SELECT l.uuid, l.device, m.name AS metric,
       CASE WHEN p.unique_id IS NOT NULL THEN m.val ELSE '' END AS "value"
FROM listed l JOIN merged m ON l.rid = m.rid
LEFT JOIN pairs p ON p.equipment = l.device AND p.unique_id = upper(m.name) AND p.since <= l.c
