SELECT uuid, "timestamp",
       device.device_eam_code AS device_eam_code, device.device_code AS device_code, device.plant_code AS plant_code,
       point.collection_point_code AS collection_point_code, point.collection_point_set AS collection_point_set,
       point.unit AS unit, point.quality AS quality,
       samples[1].offset_ms AS offset_ms, samples[1]."value" AS "value"
FROM point_readings
