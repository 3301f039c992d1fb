SELECT poll_id, 'whiteList:' || coalesce(equipment, '') || ':' || coalesce(unique_id, '') AS rule_key,
       coalesce(equipment, '') AS equipment, coalesce(unique_id, '') AS unique_id
FROM whitelist_polls
