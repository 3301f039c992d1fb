WITH e AS (SELECT topic_partition, topic_offset, broker_time, unnest(items) AS i FROM meter_batches),
p AS (SELECT topic_partition, topic_offset, broker_time,
             i.uuid AS uuid, i.tags.device_code AS device_code,
             i.metrics.status.machinestatus AS ms, i.metrics.production AS production,
             i.metrics.meters[1].energy.activeEnergy AS ae, i."timestamp" AS ts, i.metrics.meters AS meters
      FROM e),
v AS (SELECT *, row_number() OVER (PARTITION BY uuid
                                   ORDER BY broker_time DESC, topic_partition DESC, topic_offset DESC) AS rn
      FROM p
      WHERE meters IS NOT NULL AND len(meters) > 0
        AND uuid IS NOT NULL AND ts IS NOT NULL AND ms IS NOT NULL AND production IS NOT NULL AND ae IS NOT NULL),
r AS (SELECT uuid AS UUID, device_code AS DEVICE_CODE, CAST(ms AS VARCHAR) AS MACHINE_STATE,
       ae AS ACTIVE_ENERGY, production AS PRODUCTION, CAST(epoch_ms(ts) AS TIMESTAMPTZ) AS CREATETIME
FROM v WHERE rn = 1),
o AS (SELECT *, lag(MACHINE_STATE) OVER w IS DISTINCT FROM MACHINE_STATE AS starts
      FROM r WHERE DEVICE_CODE IS NOT NULL WINDOW w AS (PARTITION BY DEVICE_CODE ORDER BY CREATETIME, UUID)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY DEVICE_CODE ORDER BY CREATETIME, UUID) AS seq FROM o),
g AS (SELECT DEVICE_CODE, seq, any_value(MACHINE_STATE) AS MACHINE_STATE, min(CREATETIME) AS started_at,
             max(CREATETIME) AS last_at, count(*) AS readings FROM n GROUP BY DEVICE_CODE, seq)
SELECT DEVICE_CODE, CAST(seq AS INT) AS seq, MACHINE_STATE, started_at,
       coalesce(lead(started_at) OVER (PARTITION BY DEVICE_CODE ORDER BY seq), last_at) AS ended_at, readings
FROM g
