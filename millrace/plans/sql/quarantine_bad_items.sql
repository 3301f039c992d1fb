WITH e AS (
    SELECT topic_partition, topic_offset, unnest(items) AS i, generate_subscripts(items, 1) - 1 AS position
    FROM meter_batches),
p AS (SELECT topic_partition, topic_offset, CAST(position AS INTEGER) AS position, i.uuid AS uuid,
             CASE WHEN i.metrics.meters IS NULL OR len(i.metrics.meters) = 0 THEN 'no_meters'
                  WHEN i.uuid IS NULL OR i."timestamp" IS NULL OR i.metrics.status.machinestatus IS NULL
                       OR i.metrics.production IS NULL OR i.metrics.meters[1].energy.activeEnergy IS NULL
                       THEN 'null_field' END AS reason
      FROM e)
SELECT * FROM p WHERE reason IS NOT NULL
