WITH pairs AS (SELECT equipment, unique_id, min(epoch_ms(polled_at)) AS since FROM whitelist_polls
          WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> '' GROUP BY equipment, unique_id),
devices AS (SELECT equipment, min(since) AS listed_since FROM pairs GROUP BY equipment),
rows AS (SELECT row_number() OVER () AS rid, uuid, "timestamp", received_at, tags, metrics, CASE WHEN tags IS NULL THEN '' ELSE map_extract_value(tags, 'device_eam_code') END AS device
         FROM grouped_readings),
listed AS (SELECT rows.* FROM rows WHERE device IN (SELECT equipment FROM devices)),
groups AS (SELECT rid, unnest(map_entries(metrics)) AS ge FROM listed),
entries AS (SELECT rid, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT rid, me.key AS name, first(me.value ORDER BY grp DESC) AS val FROM entries GROUP BY rid, me.key),
masked AS (SELECT m.rid, m.name, CASE WHEN p.unique_id IS NOT NULL THEN m.val ELSE '' END AS val
           FROM merged m JOIN listed l ON l.rid = m.rid
           LEFT JOIN pairs p ON p.equipment = l.device AND p.unique_id = upper(m.name)),
tag_entries AS (SELECT rid, unnest(map_entries(tags)) AS te FROM listed),
attr_entries AS (
    SELECT rid, 'UUID' AS attr, uuid AS val, 0 AS kind, 'UUID' AS orig FROM listed
    UNION ALL SELECT rid, 'TIMESTAMP', strftime(epoch_ms("timestamp"), '%Y-%m-%d %H:%M:%S'), 0, 'TIMESTAMP' FROM listed
    UNION ALL SELECT rid, upper(replace(name, '_', '')), val, 1, name FROM masked
    UNION ALL SELECT rid, upper(replace(te.key, '_', '')), te.value, 2, te.key FROM tag_entries),
attrs AS (SELECT rid, attr, first(val ORDER BY kind DESC, orig DESC) AS val FROM attr_entries GROUP BY rid, attr),
wide AS (SELECT a.rid, any_value(l.received_at) AS received_at, upper(substr(md5(coalesce(max(CASE WHEN attr = 'DEVICECODE' THEN val END), 'null')), 1, 6)) || '|' || CAST(any_value(l."timestamp") AS VARCHAR) AS rowkey,
                coalesce(max(CASE WHEN attr = 'UUID' THEN val END), '') AS UUID, coalesce(max(CASE WHEN attr = 'TIMESTAMP' THEN val END), '') AS TIMESTAMP, coalesce(max(CASE WHEN attr = 'DEVICEEAMCODE' THEN val END), '') AS DEVICEEAMCODE, coalesce(max(CASE WHEN attr = 'DEVICECODE' THEN val END), '') AS DEVICECODE, coalesce(max(CASE WHEN attr = 'MACHINESTATUS' THEN val END), '') AS MACHINESTATUS, coalesce(max(CASE WHEN attr = 'ACTIVEENERGY' THEN val END), '') AS ACTIVEENERGY, coalesce(max(CASE WHEN attr = 'PRODUCTION' THEN val END), '') AS PRODUCTION, coalesce(max(CASE WHEN attr = 'OPCODE' THEN val END), '') AS OPCODE
         FROM attrs a JOIN listed l ON a.rid = l.rid GROUP BY a.rid),
b2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY UUID DESC) AS rn FROM wide
                      WHERE received_at >= TIMESTAMPTZ '2026-03-02 06:20:00+00') WHERE rn = 1),
b1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY UUID DESC) AS rn FROM wide
                      WHERE received_at < TIMESTAMPTZ '2026-03-02 06:40:00+00') WHERE rn = 1)
SELECT rowkey, UUID, TIMESTAMP, DEVICEEAMCODE, DEVICECODE, MACHINESTATUS, ACTIVEENERGY, PRODUCTION, OPCODE FROM b2
UNION ALL
SELECT rowkey, UUID, TIMESTAMP, DEVICEEAMCODE, DEVICECODE, MACHINESTATUS, ACTIVEENERGY, PRODUCTION, OPCODE FROM b1 WHERE rowkey NOT IN (SELECT rowkey FROM b2)
