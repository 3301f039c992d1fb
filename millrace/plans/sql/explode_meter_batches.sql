WITH e AS (
    SELECT topic_partition, topic_offset, broker_time,
           unnest(items) AS i, generate_subscripts(items, 1) - 1 AS position
    FROM meter_batches)
SELECT topic_partition, topic_offset, broker_time, CAST(position AS INTEGER) AS position,
       i.uuid AS uuid, i."timestamp" AS "timestamp"
FROM e
