WITH v AS (
    SELECT * FROM (
        SELECT point_id, poll_id, threshold, alarm_level, alarm_id, alarm_name, alarm_system,
               row_number() OVER (PARTITION BY point_id, poll_id
                                  ORDER BY updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST,
                                           threshold DESC NULLS LAST, alarm_level DESC NULLS LAST,
                                           alarm_name DESC NULLS LAST, alarm_system DESC NULLS LAST) AS rn
        FROM alarm_rule_polls WHERE point_id IS NOT NULL) WHERE rn = 1),
l AS (SELECT *,
             lag(poll_id) OVER w AS prev_poll,
             lag(threshold) OVER w AS p_threshold, lag(alarm_level) OVER w AS p_level,
             lag(alarm_id) OVER w AS p_id, lag(alarm_name) OVER w AS p_name, lag(alarm_system) OVER w AS p_system
      FROM v WINDOW w AS (PARTITION BY point_id ORDER BY poll_id)),
f AS (SELECT point_id, min(poll_id) AS first_poll FROM v GROUP BY point_id),
p AS (SELECT DISTINCT poll_id FROM alarm_rule_polls)
SELECT p.poll_id,
       CAST((SELECT count(*) FROM f WHERE f.first_poll <= p.poll_id) AS BIGINT) AS known,
       CAST((SELECT count(*) FROM f WHERE f.first_poll = p.poll_id) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM l WHERE l.poll_id = p.poll_id AND l.prev_poll IS NOT NULL
               AND (threshold IS DISTINCT FROM p_threshold OR alarm_level IS DISTINCT FROM p_level
                    OR alarm_id IS DISTINCT FROM p_id OR alarm_name IS DISTINCT FROM p_name
                    OR alarm_system IS DISTINCT FROM p_system)) AS BIGINT) AS changed,
       CAST((SELECT count(*) FROM f WHERE f.first_poll <= p.poll_id)
            - (SELECT count(*) FROM v WHERE v.poll_id = p.poll_id) AS BIGINT) AS stale
FROM p
