WITH alarms AS (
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
o AS (SELECT *, row_number() OVER (PARTITION BY recordId ORDER BY broker_time, ruleRowkey) AS rn FROM a)
SELECT ruleRowkey, recordId, alarmSystem, alarmTime, keycode, alarmId, alarmIdName, alarmLevel, currentValue
FROM o WHERE rn = 1),
readings AS (
WITH e AS (SELECT topic_partition, topic_offset, broker_time, unnest(items) AS i FROM meter_batches),
p AS (SELECT topic_partition, topic_offset, broker_time,
             i.uuid AS uuid, i.tags.device_code AS device_code,
             i.metrics.status.machinestatus AS ms, i.metrics.production AS production,
             i.metrics.meters[1].energy.activeEnergy AS ae, i."timestamp" AS ts, i.metrics.meters AS meters,
             i.tags.device_eam_code AS eam
      FROM e),
v AS (SELECT *, row_number() OVER (PARTITION BY uuid
                                   ORDER BY broker_time DESC, topic_partition DESC, topic_offset DESC) AS rn
      FROM p
      WHERE meters IS NOT NULL AND len(meters) > 0
        AND uuid IS NOT NULL AND ts IS NOT NULL AND ms IS NOT NULL AND production IS NOT NULL AND ae IS NOT NULL)
SELECT uuid AS UUID, device_code AS DEVICE_CODE, CAST(ms AS VARCHAR) AS MACHINE_STATE,
       ae AS ACTIVE_ENERGY, production AS PRODUCTION, CAST(epoch_ms(ts) AS TIMESTAMPTZ) AS CREATETIME, eam
FROM v WHERE rn = 1),
a AS (SELECT *, left(ruleRowkey, length(ruleRowkey) - length(keycode) - 1) AS device,
             CAST(alarmTime || '+00' AS TIMESTAMPTZ) AS alarmed FROM alarms),
m AS (SELECT a.*, r.MACHINE_STATE, r.CREATETIME,
             row_number() OVER (PARTITION BY recordId ORDER BY r.CREATETIME DESC NULLS LAST, r.UUID DESC) AS place
      FROM a LEFT JOIN readings r ON r.eam = a.device AND r.CREATETIME <= a.alarmed)
SELECT recordId, ruleRowkey, alarmTime, device, MACHINE_STATE, CREATETIME AS state_at FROM m WHERE place = 1
