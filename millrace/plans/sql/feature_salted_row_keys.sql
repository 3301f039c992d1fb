SELECT uuid,
       upper(substr(md5(CASE
           WHEN point.collection_point_code IS NULL OR regexp_full_match(point.collection_point_code, '\s*')
               THEN coalesce(device.device_code, 'null')
           ELSE coalesce(device.device_code, 'null') || '|' || point.collection_point_code END), 1, 6))
       || '|' || CAST("timestamp" AS VARCHAR) AS rowkey
FROM point_readings
