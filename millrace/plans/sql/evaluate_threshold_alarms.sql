WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id
                                     ORDER BY poll_id DESC, updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST,
                                              threshold DESC NULLS LAST, alarm_level DESC NULLS LAST,
                                              alarm_name DESC NULLS LAST, alarm_system DESC NULLS LAST) AS rn
        FROM alarm_rule_polls WHERE point_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT uuid, "timestamp", broker_time, point.collection_point_code AS code,
             device.device_eam_code || '|' || point.collection_point_code AS rule_key, point."value" AS "value"
      FROM point_readings WHERE length(coalesce(point.collection_point_set, '')) < 2),
a AS (SELECT c.uuid, c.broker_time,
             r.point_id AS ruleRowkey, c.uuid AS recordId, r.alarm_system AS alarmSystem,
             strftime(epoch_ms(c."timestamp"), '%Y-%m-%d %H:%M:%S') AS alarmTime, c.code AS keycode,
             r.alarm_id AS alarmId, coalesce(r.alarm_name, '') AS alarmIdName,
             CAST(r.alarm_level AS VARCHAR) AS alarmLevel, printf('%.3f', c."value") AS currentValue
      FROM c JOIN r ON c.rule_key = r.point_id
      WHERE c."value" IS NOT NULL AND r.threshold IS NOT NULL AND c."value" > r.threshold),
o AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY broker_time, ruleRowkey) AS rn FROM a)
SELECT recordId,
       to_json({'ruleRowkey': ruleRowkey, 'recordId': recordId, 'alarmSystem': alarmSystem,
                'alarmTime': alarmTime, 'keycode': keycode, 'alarmId': alarmId, 'alarmIdName': alarmIdName,
                'alarmLevel': alarmLevel, 'currentValue': currentValue})::VARCHAR AS alarm_text
FROM o WHERE rn = 1
