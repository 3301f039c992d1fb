WITH arrivals AS (SELECT received_at, uuid, max("timestamp") AS ts FROM grouped_readings GROUP BY received_at, uuid),
prior AS (SELECT received_at, uuid, ts,
                 max(ts) OVER (ORDER BY received_at, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM arrivals),
marks AS (SELECT received_at, uuid, prior_max IS NOT NULL AND ts - (ts % 30000) + 40000 <= prior_max AS late FROM prior),
pairs AS (SELECT equipment, unique_id, min(epoch_ms(polled_at)) AS since FROM whitelist_polls
          WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> ''
          GROUP BY equipment, unique_id),
devices AS (SELECT equipment, min(since) AS listed_since FROM pairs GROUP BY equipment),
rows AS (SELECT row_number() OVER () AS rid, g.uuid, g."timestamp", g.metrics,
                CASE WHEN g.tags IS NULL THEN '' ELSE map_extract_value(g.tags, 'device_eam_code') END AS device,
                g."timestamp" - (g."timestamp" % 30000) AS w
         FROM grouped_readings g JOIN marks m ON g.received_at = m.received_at AND g.uuid = m.uuid
         WHERE NOT m.late),
listed AS (SELECT rows.* FROM rows JOIN devices d ON rows.device = d.equipment WHERE d.listed_since <= rows.w + 40000),
groups AS (SELECT rid, unnest(map_entries(metrics)) AS ge FROM listed),
entries AS (SELECT rid, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT rid, me.key AS name, first(me.value ORDER BY grp DESC) AS val FROM entries GROUP BY rid, me.key),
masked AS (SELECT m.rid, m.name, CASE WHEN p.unique_id IS NOT NULL THEN m.val ELSE '' END AS val, p.unique_id AS hit
           FROM merged m JOIN listed l ON l.rid = m.rid
           LEFT JOIN pairs p ON p.equipment = l.device AND p.unique_id = upper(m.name) AND p.since <= l.w + 40000),
maps AS (SELECT rid, map_from_entries(list({'key': name, 'value': val})) AS metric_map,
                list_sort(list_distinct(list(hit) FILTER (WHERE hit IS NOT NULL))) AS points
         FROM masked GROUP BY rid)
SELECT l.device, CAST(epoch_ms(l.w) AS TIMESTAMPTZ) AS window_start,
       CAST(row_number() OVER (PARTITION BY l.device, l.w ORDER BY l."timestamp", l.uuid) AS INTEGER) AS seq,
       l.uuid, coalesce(m.metric_map, MAP {}) AS metric_map, coalesce(m.points, []) AS points
FROM listed l LEFT JOIN maps m ON l.rid = m.rid
