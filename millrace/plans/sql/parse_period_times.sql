WITH s AS (SELECT DISTINCT snapshot_id, hash_key, value FROM hash_exports WHERE field = 'startTime'),
p AS (SELECT *, CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END AS t
      FROM s)
SELECT snapshot_id, hash_key,
       coalesce(CAST(epoch_ms(t) AS VARCHAR), '') AS start_ms,
       coalesce(CAST(epoch_ms(t) // 1000 AS VARCHAR), '') AS start_s
FROM p
