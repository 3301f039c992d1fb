WITH v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id, poll_id
                                     ORDER BY updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST,
                                              threshold DESC NULLS LAST, alarm_level DESC NULLS LAST,
                                              alarm_name DESC NULLS LAST, alarm_system DESC NULLS LAST) AS rn
        FROM alarm_rule_polls WHERE point_id IS NOT NULL) WHERE rn = 1),
polls AS (SELECT poll_id, max(polled_at) AS polled_at FROM alarm_rule_polls GROUP BY poll_id),
c AS (SELECT uuid, broker_time, device.device_eam_code || '|' || point.collection_point_code AS rule_key,
             point."value" AS "value"
      FROM point_readings WHERE length(coalesce(point.collection_point_set, '')) < 2),
t AS (SELECT c.*, polls.poll_id FROM c ASOF JOIN polls ON c.broker_time >= polls.polled_at),
a AS (SELECT t.uuid, t.broker_time, v.point_id, v.alarm_id, v.poll_id
      FROM t JOIN v ON t.rule_key = v.point_id AND t.poll_id = v.poll_id
      WHERE t."value" IS NOT NULL AND v.threshold IS NOT NULL AND t."value" > v.threshold),
o AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY broker_time, poll_id) AS rn FROM a)
SELECT uuid AS recordId, point_id AS ruleRowkey, alarm_id AS alarmId, poll_id FROM o WHERE rn = 1
