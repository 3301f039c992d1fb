WITH one AS (SELECT uuid, first("timestamp" ORDER BY received_at) AS ts FROM grouped_readings GROUP BY uuid)
SELECT uuid,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S.%g') AS time_text_ms
FROM one
