WITH one AS (SELECT uuid AS rid, uuid, first("timestamp" ORDER BY received_at) AS "timestamp",
                    first(tags ORDER BY received_at) AS tags, first(metrics ORDER BY received_at) AS metrics
             FROM grouped_readings GROUP BY uuid),
groups AS (SELECT rid, unnest(map_entries(metrics)) AS ge FROM one),
entries AS (SELECT rid, ge.key AS grp, unnest(map_entries(ge.value)) AS me FROM groups),
merged AS (SELECT rid, me.key AS name, first(me.value ORDER BY grp DESC) AS val FROM entries GROUP BY rid, me.key),
tag_entries AS (SELECT rid, unnest(map_entries(tags)) AS te FROM one),
attr_entries AS (
    SELECT rid, 'UUID' AS attr, uuid AS val, 0 AS kind, 'UUID' AS orig FROM one
    UNION ALL SELECT rid, 'TIMESTAMP', strftime(epoch_ms("timestamp"), '%Y-%m-%d %H:%M:%S'), 0, 'TIMESTAMP' FROM one
    UNION ALL SELECT rid, upper(replace(name, '_', '')), val, 1, name FROM merged
    UNION ALL SELECT rid, upper(replace(te.key, '_', '')), te.value, 2, te.key FROM tag_entries),
attrs AS (SELECT rid, attr, first(val ORDER BY kind DESC, orig DESC) AS val FROM attr_entries GROUP BY rid, attr)
SELECT rid AS uuid, attr, val AS "value" FROM attrs
