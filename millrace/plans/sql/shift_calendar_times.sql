WITH s AS (SELECT DISTINCT snapshot_id, hash_key, value FROM hash_exports WHERE field = 'startTime'),
p AS (SELECT *, CASE WHEN regexp_full_match(value, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(value, '%Y-%m-%d %H:%M:%S') END AS t
      FROM s)
SELECT snapshot_id, hash_key,
       strftime(t + INTERVAL 1 MONTH, '%Y-%m-%d %H:%M:%S') AS plus_1_month,
       strftime(t - INTERVAL 1 YEAR, '%Y-%m-%d %H:%M:%S') AS minus_1_year,
       strftime(t + INTERVAL 3 DAY, '%Y-%m-%d %H:%M:%S') AS plus_3_days,
       strftime(t + INTERVAL 12 HOUR, '%Y-%m-%d %H:%M:%S') AS plus_12_hours
FROM p
