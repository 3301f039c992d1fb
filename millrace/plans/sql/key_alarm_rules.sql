SELECT poll_id, coalesce(point_id, '') AS rule_key, alarm_id, threshold FROM alarm_rule_polls
