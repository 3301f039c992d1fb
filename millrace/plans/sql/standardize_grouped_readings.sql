WITH rows AS (SELECT row_number() OVER () AS rid, uuid, "timestamp", tags, metrics FROM grouped_readings),
groups AS (SELECT rid, unnest(map_entries(metrics)) AS ge FROM rows),
entries AS (SELECT rid, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT rid, me.key AS name, first(me.value ORDER BY grp DESC) AS val FROM entries GROUP BY rid, me.key),
maps AS (SELECT rid, map_from_entries(list({'key': name, 'value': val})) AS metric_map,
                list_sort(list_distinct(list(upper(name)))) AS points
         FROM merged GROUP BY rid)
SELECT r.uuid, r."timestamp",
       CASE WHEN r.tags IS NULL THEN '' ELSE map_extract_value(r.tags, 'device_eam_code') END AS device,
       coalesce(r.tags, MAP {}) AS tag_map,
       coalesce(m.metric_map, MAP {}) AS metric_map,
       coalesce(m.points, []) AS points
FROM rows r LEFT JOIN maps m ON r.rid = m.rid
