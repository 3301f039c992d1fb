WITH k AS (SELECT DISTINCT uuid, coalesce(map_extract_value(tags, 'device_code'), 'null') AS device_code,
                  upper(substr(md5(coalesce(map_extract_value(tags, 'device_code'), 'null')), 1, 6)) || '|'
                  || CAST("timestamp" AS VARCHAR) AS rowkey
           FROM grouped_readings)
SELECT rowkey, count(DISTINCT uuid) AS readings, count(DISTINCT device_code) AS devices,
       min(uuid) AS first_uuid, max(uuid) AS last_uuid
FROM k GROUP BY rowkey HAVING count(DISTINCT uuid) >= 2
