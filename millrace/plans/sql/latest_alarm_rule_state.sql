WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY point_id
                                 ORDER BY poll_id DESC, updated_at DESC NULLS LAST, alarm_id DESC NULLS LAST,
                                          threshold DESC NULLS LAST, alarm_level DESC NULLS LAST,
                                          alarm_name DESC NULLS LAST, alarm_system DESC NULLS LAST) AS rn
    FROM alarm_rule_polls WHERE point_id IS NOT NULL)
SELECT point_id, poll_id, threshold, alarm_level, alarm_id, alarm_name, alarm_system,
       poll_id = (SELECT max(poll_id) FROM alarm_rule_polls) AS in_final_poll
FROM r WHERE rn = 1
