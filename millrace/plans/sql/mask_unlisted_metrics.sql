WITH pairs AS (SELECT DISTINCT equipment, unique_id FROM whitelist_polls
               WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> ''),
one AS (SELECT uuid, first(tags ORDER BY received_at) AS tags, first(metrics ORDER BY received_at) AS metrics
        FROM grouped_readings GROUP BY uuid),
listed AS (SELECT uuid, map_extract_value(tags, 'device_eam_code') AS device, metrics FROM one
           WHERE map_extract_value(tags, 'device_eam_code') IN (SELECT equipment FROM pairs)),
groups AS (SELECT uuid, device, unnest(map_entries(metrics)) AS ge FROM listed),
entries AS (SELECT uuid, device, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT uuid, any_value(device) AS device, me.key AS name, first(me.value ORDER BY grp DESC) AS val
           FROM entries GROUP BY uuid, me.key),
masked AS (SELECT m.uuid, m.device, m.name, CASE WHEN p.unique_id IS NOT NULL THEN m.val ELSE '' END AS val,
                  p.unique_id AS hit
           FROM merged m LEFT JOIN pairs p ON p.equipment = m.device AND p.unique_id = upper(m.name)),
maps AS (SELECT uuid, map_from_entries(list({'key': name, 'value': val})) AS metric_map,
                list_sort(list_distinct(list(hit) FILTER (WHERE hit IS NOT NULL))) AS points
         FROM masked GROUP BY uuid)
SELECT l.uuid, l.device, coalesce(m.metric_map, MAP {}) AS metric_map, coalesce(m.points, []) AS points
FROM listed l LEFT JOIN maps m ON l.uuid = m.uuid
