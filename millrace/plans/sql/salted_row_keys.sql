WITH one AS (
    SELECT uuid,
           first(map_extract_value(tags, 'device_code') ORDER BY received_at) AS device_code,
           first("timestamp" ORDER BY received_at) AS ts
    FROM grouped_readings GROUP BY uuid)
SELECT uuid, device_code,
       upper(substr(md5(coalesce(device_code, 'null')), 1, 6)) || '|' || CAST(ts AS VARCHAR) AS rowkey
FROM one
