WITH e AS (SELECT unnest(items) AS i FROM meter_batches),
p AS (SELECT i.uuid AS uuid, i.tags.device_code AS device_code,
             i.metrics.status.machinestatus AS ms, i.metrics.production AS production,
             i.metrics.meters[1].energy.activeEnergy AS ae, i."timestamp" AS ts,
             i.metrics.meters AS meters
      FROM e)
SELECT uuid, device_code, CAST(ms AS VARCHAR) AS machinestatus, production, ae AS activeEnergy, ts AS "timestamp"
FROM p
WHERE meters IS NOT NULL AND len(meters) > 0
  AND uuid IS NOT NULL AND ts IS NOT NULL AND ms IS NOT NULL AND production IS NOT NULL AND ae IS NOT NULL
