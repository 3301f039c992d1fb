SELECT DISTINCT device.device_code AS device_code, upper(md5(device.device_code)) AS fingerprint
FROM point_readings
WHERE device.device_code IS NOT NULL
