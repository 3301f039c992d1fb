WITH arrivals AS (SELECT received_at, uuid, max("timestamp") AS ts FROM grouped_readings GROUP BY received_at, uuid),
prior AS (SELECT received_at, uuid, ts,
                 max(ts) OVER (ORDER BY received_at, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM arrivals),
marks AS (SELECT received_at, uuid, prior_max,
                 prior_max IS NOT NULL AND ts - (ts % 30000) + 40000 <= prior_max AS late
          FROM prior),
pairs AS (SELECT equipment, unique_id, min(epoch_ms(polled_at)) AS since FROM whitelist_polls
          WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> '' GROUP BY equipment, unique_id),
devices AS (SELECT equipment, min(since) AS listed_since FROM pairs GROUP BY equipment),
rows AS (SELECT row_number() OVER () AS rid, g.uuid, g."timestamp", g.tags, g.metrics,
                CASE WHEN g.tags IS NULL THEN '' ELSE map_extract_value(g.tags, 'device_eam_code') END AS device, g."timestamp" - (g."timestamp" % 30000) + 40000 AS c
         FROM grouped_readings g JOIN marks m ON g.received_at = m.received_at AND g.uuid = m.uuid
         WHERE NOT m.late),
listed AS (SELECT rows.* FROM rows JOIN devices d ON rows.device = d.equipment WHERE d.listed_since <= rows.c),
groups AS (SELECT rid, unnest(map_entries(metrics)) AS ge FROM listed),
entries AS (SELECT rid, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT rid, me.key AS name, first(me.value ORDER BY grp DESC) AS val FROM entries GROUP BY rid, me.key),
masked AS (SELECT m.rid, m.name, CASE WHEN p.unique_id IS NOT NULL THEN m.val ELSE '' END AS val
           FROM merged m JOIN listed l ON l.rid = m.rid
           LEFT JOIN pairs p ON p.equipment = l.device AND p.unique_id = upper(m.name) AND p.since <= l.c),
tag_entries AS (SELECT rid, unnest(map_entries(tags)) AS te FROM listed),
attr_entries AS (
    SELECT rid, 'UUID' AS attr, uuid AS val, 0 AS kind, 'UUID' AS orig FROM listed
    UNION ALL SELECT rid, 'TIMESTAMP', strftime(epoch_ms("timestamp"), '%Y-%m-%d %H:%M:%S'), 0, 'TIMESTAMP' FROM listed
    UNION ALL SELECT rid, upper(replace(name, '_', '')), val, 1, name FROM masked
    UNION ALL SELECT rid, upper(replace(te.key, '_', '')), te.value, 2, te.key FROM tag_entries),
attrs AS (SELECT rid, attr, first(val ORDER BY kind DESC, orig DESC) AS val FROM attr_entries GROUP BY rid, attr),
wide AS (SELECT a.rid, upper(substr(md5(coalesce(max(CASE WHEN attr = 'DEVICECODE' THEN val END), 'null')), 1, 6)) || '|' || CAST(any_value(l."timestamp") AS VARCHAR) AS rowkey, coalesce(max(CASE WHEN attr = 'UUID' THEN val END), '') AS UUID, coalesce(max(CASE WHEN attr = 'TIMESTAMP' THEN val END), '') AS TIMESTAMP, coalesce(max(CASE WHEN attr = 'DEVICEEAMCODE' THEN val END), '') AS DEVICEEAMCODE, coalesce(max(CASE WHEN attr = 'DEVICECODE' THEN val END), '') AS DEVICECODE, coalesce(max(CASE WHEN attr = 'PLANTCODE' THEN val END), '') AS PLANTCODE, coalesce(max(CASE WHEN attr = 'SHOPCODE' THEN val END), '') AS SHOPCODE, coalesce(max(CASE WHEN attr = 'PROLINECODE' THEN val END), '') AS PROLINECODE, coalesce(max(CASE WHEN attr = 'STATIONCODE' THEN val END), '') AS STATIONCODE, coalesce(max(CASE WHEN attr = 'OPCODE' THEN val END), '') AS OPCODE, coalesce(max(CASE WHEN attr = 'MACHINETYPECODE' THEN val END), '') AS MACHINETYPECODE, coalesce(max(CASE WHEN attr = 'MACHINESTATUS' THEN val END), '') AS MACHINESTATUS, coalesce(max(CASE WHEN attr = 'USERSTATUS' THEN val END), '') AS USERSTATUS, coalesce(max(CASE WHEN attr = 'ACTIVEENERGY' THEN val END), '') AS ACTIVEENERGY, coalesce(max(CASE WHEN attr = 'APPARENTENERGY' THEN val END), '') AS APPARENTENERGY, coalesce(max(CASE WHEN attr = 'PRODUCTION' THEN val END), '') AS PRODUCTION
         FROM attrs a JOIN listed l ON a.rid = l.rid GROUP BY a.rid),
best AS (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY UUID DESC) AS rn FROM wide)
SELECT rowkey, UUID, TIMESTAMP, DEVICEEAMCODE, DEVICECODE, PLANTCODE, SHOPCODE, PROLINECODE, STATIONCODE, OPCODE, MACHINETYPECODE, MACHINESTATUS, USERSTATUS, ACTIVEENERGY, APPARENTENERGY, PRODUCTION FROM best WHERE rn = 1
