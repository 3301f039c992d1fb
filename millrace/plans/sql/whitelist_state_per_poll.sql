WITH v AS (SELECT DISTINCT equipment, unique_id, poll_id FROM whitelist_polls
           WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> ''),
f AS (SELECT equipment, unique_id, min(poll_id) AS first_poll FROM v GROUP BY equipment, unique_id),
p AS (SELECT DISTINCT poll_id FROM whitelist_polls),
c AS (SELECT p.poll_id,
             (SELECT count(*) FROM f WHERE f.first_poll <= p.poll_id) AS known,
             (SELECT count(*) FROM f WHERE f.first_poll = p.poll_id) AS added,
             (SELECT count(*) FROM v WHERE v.poll_id = p.poll_id) AS present
      FROM p)
SELECT poll_id, CAST(known AS BIGINT) AS known, CAST(added AS BIGINT) AS added,
       CAST(known - present AS BIGINT) AS stale
FROM c
