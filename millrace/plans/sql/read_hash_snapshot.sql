WITH rows AS (SELECT DISTINCT snapshot_id, hash_key, taken_at, field, "value" FROM hash_exports)
SELECT snapshot_id, hash_key, max(taken_at) AS taken_at, CAST(count(*) AS INTEGER) AS field_count,
       map_from_entries(list({'key': field, 'value': "value"})) AS fields
FROM rows GROUP BY snapshot_id, hash_key
