WITH pairs AS (SELECT equipment, unique_id, min(epoch_ms(polled_at)) AS since FROM whitelist_polls
          WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> '' GROUP BY equipment, unique_id),
devices AS (SELECT equipment, min(since) AS listed_since FROM pairs GROUP BY equipment)
SELECT g.uuid, CASE WHEN g.tags IS NULL THEN '' ELSE map_extract_value(g.tags, 'device_eam_code') END AS device, g.received_at
FROM grouped_readings g
WHERE CASE WHEN g.tags IS NULL THEN '' ELSE map_extract_value(g.tags, 'device_eam_code') END IN (SELECT equipment FROM devices)
