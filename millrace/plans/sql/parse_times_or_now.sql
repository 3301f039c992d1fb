WITH s AS (SELECT snapshot_id, hash_key, max(value) FILTER (WHERE field = 'startTime') AS value
           FROM hash_exports GROUP BY ALL)
SELECT snapshot_id, hash_key,
       CASE WHEN coalesce(value, '') = '' THEN '1772434800000'
            WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN CAST(epoch_ms(try_strptime(value, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) END AS start_ms
FROM s
