SELECT poll_id,
       MAP {'EQUIPMENT': coalesce(equipment, ''), 'UNIQUE_ID': coalesce(unique_id, ''), 'NAME': coalesce(name, '')}
           AS attrs
FROM whitelist_polls
