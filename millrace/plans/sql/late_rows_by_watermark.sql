WITH arrivals AS (SELECT received_at, uuid, max("timestamp") AS ts FROM grouped_readings GROUP BY received_at, uuid),
prior AS (SELECT received_at, uuid, ts,
                 max(ts) OVER (ORDER BY received_at, uuid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM arrivals),
marks AS (SELECT received_at, uuid, prior_max,
                 prior_max IS NOT NULL AND ts - (ts % 30000) + 40000 <= prior_max AS late
          FROM prior)
SELECT g.uuid, g.received_at, g."timestamp", m.prior_max - 10000 AS watermark,
       g."timestamp" - (g."timestamp" % 30000) + 30000 AS window_end
FROM grouped_readings g JOIN marks m ON g.received_at = m.received_at AND g.uuid = m.uuid
WHERE m.late
