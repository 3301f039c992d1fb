SELECT uuid, device.device_eam_code AS device_eam_code, point.collection_point_code AS collection_point_code,
       point."value" AS "value", device.device_eam_code || '|' || point.collection_point_code AS rule_key
FROM point_readings
WHERE length(coalesce(point.collection_point_set, '')) < 2
