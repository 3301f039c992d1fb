WITH arrivals AS (SELECT received_at, uuid, max("timestamp") AS ts FROM grouped_readings GROUP BY received_at, uuid),
prior AS (SELECT received_at, uuid, ts,
                 max(ts) OVER (ORDER BY received_at, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM arrivals),
marks AS (SELECT received_at, uuid, prior_max,
                 prior_max IS NOT NULL AND ts - (ts % 30000) + 40000 <= prior_max AS late
          FROM prior),
kept AS (SELECT g.*, CASE WHEN g.tags IS NULL THEN '' ELSE map_extract_value(g.tags, 'device_eam_code') END AS device, g."timestamp" - (g."timestamp" % 30000) AS w
         FROM grouped_readings g JOIN marks m ON g.received_at = m.received_at AND g.uuid = m.uuid
         WHERE NOT m.late)
SELECT device, CAST(epoch_ms(w) AS TIMESTAMPTZ) AS window_start, count(*) AS rows
FROM kept
WHERE w + 40000 > (SELECT max("timestamp") FROM grouped_readings)
GROUP BY device, w
