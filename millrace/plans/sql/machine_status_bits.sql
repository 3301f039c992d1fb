WITH e AS (SELECT unnest(items) AS i FROM meter_batches),
b AS (SELECT i.uuid AS uuid, i.metrics.status.machinestatus AS machinestatus,
             bin(CAST(i.metrics.status.machinestatus AS BIGINT) & 4294967295) AS raw
      FROM e)
SELECT uuid, machinestatus,
       CASE WHEN machinestatus IS NULL THEN NULL ELSE lpad(raw, CAST(greatest(length(raw), 8) AS INTEGER), '0') END AS bits
FROM b
