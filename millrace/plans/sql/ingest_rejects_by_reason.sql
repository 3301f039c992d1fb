WITH m AS (SELECT topic_partition, topic_offset, any_value(broker_time) AS broker_time, any_value(items) AS items
           FROM meter_batches GROUP BY topic_partition, topic_offset),
e AS (SELECT topic_partition, topic_offset, broker_time, len(items) AS items, unnest(items) AS i FROM m),
p AS (SELECT *, CASE WHEN i.metrics.meters IS NULL OR len(i.metrics.meters) = 0 THEN 'no_meters'
                     WHEN i.uuid IS NULL OR i."timestamp" IS NULL OR i.metrics.status.machinestatus IS NULL
                          OR i.metrics.production IS NULL OR i.metrics.meters[1].energy.activeEnergy IS NULL
                          THEN 'null_field' END AS reason
      FROM e)
SELECT topic_partition, topic_offset, broker_time, reason, count(*) AS rejected, any_value(items) AS items,
       coalesce(list(DISTINCT i.tags.device_eam_code ORDER BY i.tags.device_eam_code)
                FILTER (WHERE i.tags.device_eam_code IS NOT NULL), []) AS devices
FROM p WHERE reason IS NOT NULL GROUP BY topic_partition, topic_offset, broker_time, reason
