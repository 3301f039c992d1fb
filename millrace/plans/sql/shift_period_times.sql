WITH f AS (
    SELECT snapshot_id, hash_key,
           max(CASE WHEN field = 'startTime' THEN value END) AS st,
           max(CASE WHEN field = 'endTime' THEN value END) AS et
    FROM hash_exports WHERE field IN ('startTime', 'endTime') GROUP BY snapshot_id, hash_key),
p AS (SELECT *, CASE WHEN regexp_full_match(st, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(st, '%Y-%m-%d %H:%M:%S') END AS t
      FROM f)
SELECT snapshot_id, hash_key,
       strftime(t + INTERVAL 600 MINUTE, '%Y-%m-%d %H:%M:%S') AS end_10h,
       strftime(t - INTERVAL 150 MINUTE, '%Y-%m-%d %H:%M:%S') AS back_2_5h,
       coalesce(et = strftime(t + INTERVAL 600 MINUTE, '%Y-%m-%d %H:%M:%S'), false) AS end_matches
FROM p WHERE t IS NOT NULL
