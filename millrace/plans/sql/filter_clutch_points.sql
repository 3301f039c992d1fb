SELECT uuid, point.collection_point_set AS collection_point_set
FROM point_readings
WHERE length(coalesce(point.collection_point_set, '')) < 2
