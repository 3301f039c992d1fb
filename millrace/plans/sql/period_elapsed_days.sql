WITH f AS (
    SELECT snapshot_id, hash_key,
           max(CASE WHEN field = 'startTime' THEN value END) AS st,
           max(CASE WHEN field = 'endTime' THEN value END) AS et
    FROM hash_exports WHERE field IN ('startTime', 'endTime') GROUP BY snapshot_id, hash_key),
p AS (SELECT *,
             CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN epoch_ms(try_strptime(st, '%Y-%m-%d %H:%M:%S')) END AS s_ms,
             CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN epoch_ms(try_strptime(et, '%Y-%m-%d %H:%M:%S')) END AS e_ms
      FROM f WHERE st IS NOT NULL AND et IS NOT NULL)
SELECT snapshot_id, hash_key,
       CAST(CASE WHEN s_ms <= e_ms THEN (e_ms - s_ms) // 86400000 END AS INTEGER) AS days
FROM p
