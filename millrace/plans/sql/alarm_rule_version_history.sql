WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY point_id, poll_id
                                 ORDER BY updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST, threshold DESC NULLS LAST,
                                          alarm_level DESC NULLS LAST, alarm_name DESC NULLS LAST) AS rn
    FROM alarm_rule_polls WHERE point_id IS NOT NULL),
v AS (SELECT point_id, poll_id, lag(poll_id) OVER w AS before,
             lag(threshold) OVER w AS old_threshold, threshold AS new_threshold,
             lag(alarm_level) OVER w AS old_level, alarm_level AS new_level,
             lag(alarm_name) OVER w AS old_name, alarm_name AS new_name
      FROM r WHERE rn = 1 WINDOW w AS (PARTITION BY point_id ORDER BY poll_id))
SELECT * EXCLUDE (before) FROM v
WHERE before IS NOT NULL AND (old_threshold IS DISTINCT FROM new_threshold OR old_level IS DISTINCT FROM new_level
                              OR old_name IS DISTINCT FROM new_name)
