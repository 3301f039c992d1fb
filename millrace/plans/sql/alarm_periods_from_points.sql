WITH v AS (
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
alarms AS (SELECT ruleRowkey, recordId, alarmSystem, alarmTime, keycode, alarmId, alarmIdName, alarmLevel, currentValue
            FROM o WHERE rn = 1),
periods AS (SELECT ruleRowkey AS hash_key, recordId AS UUID, alarmTime AS startTime,
                   strftime(strptime(alarmTime, '%Y-%m-%d %H:%M:%S') + INTERVAL 600 MINUTE, '%Y-%m-%d %H:%M:%S') AS endTime,
                   alarmSystem, alarmId, alarmIdName
            FROM alarms)
SELECT * FROM periods
