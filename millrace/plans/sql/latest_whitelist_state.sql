WITH v AS (SELECT equipment, unique_id, poll_id, coalesce(name, '') AS name FROM whitelist_polls
           WHERE equipment IS NOT NULL AND equipment <> '' AND unique_id IS NOT NULL AND unique_id <> ''),
k AS (SELECT equipment, unique_id, max(poll_id) AS last_poll_id FROM v GROUP BY equipment, unique_id)
SELECT k.equipment, k.unique_id,
       (SELECT max(v.name) FROM v WHERE v.equipment = k.equipment AND v.unique_id = k.unique_id
                                   AND v.poll_id = k.last_poll_id) AS name,
       k.last_poll_id,
       k.last_poll_id = (SELECT max(poll_id) FROM whitelist_polls) AS in_final_poll
FROM k
