SELECT poll_id,
       'rule:' || coalesce(equipment, '') || ':' || coalesce(unique_id, '') || ':' || coalesce(name, '') AS rule_key
FROM whitelist_polls
