SELECT uuid, '1772434800' AS stamp FROM point_readings
