WITH e AS (SELECT topic_partition, topic_offset, broker_time, unnest(items) AS i FROM meter_batches),
p AS (SELECT topic_partition, topic_offset, broker_time,
             i.uuid AS uuid, i.tags.device_code AS device_code,
             i.metrics.status.machinestatus AS ms, i.metrics.production AS production,
             i.metrics.meters[1].energy.activeEnergy AS ae, i."timestamp" AS ts, i.metrics.meters AS meters,
             i.tags.proline_code AS line
      FROM e),
v AS (SELECT *, row_number() OVER (PARTITION BY uuid
                                   ORDER BY broker_time DESC, topic_partition DESC, topic_offset DESC) AS rn
      FROM p
      WHERE meters IS NOT NULL AND len(meters) > 0
        AND uuid IS NOT NULL AND ts IS NOT NULL AND ms IS NOT NULL AND production IS NOT NULL AND ae IS NOT NULL),
r AS (SELECT uuid AS UUID, device_code AS DEVICE_CODE, CAST(ms AS VARCHAR) AS MACHINE_STATE,
       ae AS ACTIVE_ENERGY, production AS PRODUCTION, CAST(epoch_ms(ts) AS TIMESTAMPTZ) AS CREATETIME, line AS proline_code
FROM v WHERE rn = 1),
u AS (SELECT *, greatest(0, coalesce(ACTIVE_ENERGY - lag(ACTIVE_ENERGY) OVER (PARTITION BY DEVICE_CODE ORDER BY CREATETIME, UUID), 0)) AS used
      FROM r WHERE DEVICE_CODE IS NOT NULL AND isfinite(ACTIVE_ENERGY))
SELECT proline_code, to_timestamp(floor(epoch(CREATETIME) / 900) * 900) AS slot_start, sum(used) AS energy_used,
       count(DISTINCT DEVICE_CODE) AS devices
FROM u GROUP BY ALL
