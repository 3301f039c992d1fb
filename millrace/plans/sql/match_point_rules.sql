WITH r AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY point_id
                                     ORDER BY poll_id DESC, updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST,
                                              threshold DESC NULLS LAST, alarm_level DESC NULLS LAST,
                                              alarm_name DESC NULLS LAST, alarm_system DESC NULLS LAST) AS rn
        FROM alarm_rule_polls WHERE point_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT uuid, device.device_eam_code || '|' || point.collection_point_code AS rule_key, point."value" AS "value"
      FROM point_readings WHERE length(coalesce(point.collection_point_set, '')) < 2)
SELECT c.uuid, c.rule_key, r.alarm_id, r.threshold, c."value"
FROM c JOIN r ON c.rule_key = r.point_id
