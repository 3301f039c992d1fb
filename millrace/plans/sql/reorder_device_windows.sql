WITH r AS (SELECT uuid, "timestamp", CASE WHEN tags IS NULL THEN '' ELSE map_extract_value(tags, 'device_eam_code') END AS device, "timestamp" - ("timestamp" % 30000) AS w
           FROM grouped_readings)
SELECT device, CAST(epoch_ms(w) AS TIMESTAMPTZ) AS window_start,
       CAST(row_number() OVER (PARTITION BY device, w ORDER BY "timestamp", uuid) AS INTEGER) AS seq,
       uuid, "timestamp"
FROM r
