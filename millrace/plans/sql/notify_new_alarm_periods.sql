WITH RECURSIVE v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, poll_id
                                     ORDER BY updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST,
                                              threshold DESC NULLS LAST, alarm_level DESC NULLS LAST,
                                              alarm_name DESC NULLS LAST, alarm_system DESC NULLS LAST) AS rn
        FROM alarm_rule_polls WHERE point_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT uuid, "timestamp", broker_time, point.collection_point_code AS code,
             device.device_eam_code || '|' || point.collection_point_code AS rule_key, point."value" AS "value"
      FROM point_readings WHERE length(coalesce(point.collection_point_set, '')) < 2),
m AS (SELECT c.*, v.point_id, v.alarm_system, v.alarm_id, v.alarm_name, v.alarm_level, v.threshold
      FROM c ASOF JOIN v ON c.rule_key = v.point_id AND c.broker_time >= v.polled_at),
a AS (SELECT broker_time, point_id AS ruleRowkey, uuid AS recordId, alarm_system AS alarmSystem,
             strftime(epoch_ms("timestamp"), '%Y-%m-%d %H:%M:%S') AS alarmTime, code AS keycode,
             alarm_id AS alarmId, coalesce(alarm_name, '') AS alarmIdName,
             CAST(alarm_level AS VARCHAR) AS alarmLevel, printf('%.3f', "value") AS currentValue
      FROM m WHERE "value" IS NOT NULL AND threshold IS NOT NULL AND "value" > threshold),
o AS (SELECT *, row_number() OVER (PARTITION BY recordId ORDER BY broker_time, ruleRowkey) AS rn FROM a),
t AS (SELECT ruleRowkey, recordId, alarmSystem, alarmTime, keycode, alarmId, alarmIdName, alarmLevel, currentValue
FROM o WHERE rn = 1),
k AS (SELECT hash_key, max(try_strptime(value, '%Y-%m-%d %H:%M:%S')) AS ends FROM hash_exports
      WHERE snapshot_id = (SELECT min(snapshot_id) FROM hash_exports) AND field = 'endTime'
        AND regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY hash_key),
h AS (SELECT 'alarm:' || ruleRowkey AS hash_key, recordId AS UUID, CAST(alarmTime AS TIMESTAMP) AS alarmed
      FROM t LEFT JOIN k ON k.hash_key = 'alarm:' || ruleRowkey WHERE ends IS NULL OR CAST(alarmTime AS TIMESTAMP) >= ends),
p AS (SELECT hash_key, min(alarmed) AS start FROM h GROUP BY hash_key
      UNION ALL
      SELECT hash_key, (SELECT min(alarmed) FROM h WHERE h.hash_key = p.hash_key AND alarmed >= p.start + INTERVAL 10 HOUR)
      FROM p WHERE start IS NOT NULL)
SELECT p.hash_key, min(h.UUID) FILTER (h.alarmed = p.start) AS UUID, strftime(p.start, '%Y-%m-%d %H:%M:%S') AS startTime,
       strftime(p.start + INTERVAL 10 HOUR, '%Y-%m-%d %H:%M:%S') AS endTime, count(*) - 1 AS silenced
FROM p JOIN h ON h.hash_key = p.hash_key AND h.alarmed >= p.start AND h.alarmed < p.start + INTERVAL 10 HOUR
GROUP BY p.hash_key, p.start
