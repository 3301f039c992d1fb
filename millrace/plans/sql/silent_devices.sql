WITH s AS (
    SELECT tags['device_code'] AS device_code, "timestamp" AS at_ms FROM grouped_readings
    UNION SELECT i.tags.device_code, i."timestamp" FROM (SELECT unnest(items) AS i FROM meter_batches)
    UNION SELECT device.device_code, "timestamp" FROM point_readings),
h AS (SELECT DISTINCT device_code, at_ms FROM s WHERE device_code IS NOT NULL AND at_ms IS NOT NULL),
n AS (SELECT *, lead(at_ms) OVER (PARTITION BY device_code ORDER BY at_ms) AS next_ms FROM h)
SELECT device_code, CAST(epoch_ms(at_ms) AS TIMESTAMPTZ) AS silent_from, CAST(epoch_ms(next_ms) AS TIMESTAMPTZ) AS silent_to
FROM n WHERE coalesce(next_ms, (SELECT max(at_ms) FROM h)) - at_ms >= 300000
