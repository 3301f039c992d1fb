WITH r AS (SELECT uuid, CASE WHEN tags IS NULL THEN '' ELSE map_extract_value(tags, 'device_eam_code') END AS device, "timestamp" - ("timestamp" % 30000) AS w FROM grouped_readings)
SELECT uuid, device, CAST(epoch_ms(w) AS TIMESTAMPTZ) AS window_start,
       CAST(epoch_ms(w + 30000) AS TIMESTAMPTZ) AS window_end,
       count(*) OVER (PARTITION BY device, w) AS rows_in_window
FROM r
