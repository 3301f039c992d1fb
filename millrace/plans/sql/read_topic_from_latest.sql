SELECT topic_partition, topic_offset, broker_time, CAST(len(items) AS INTEGER) AS item_count
FROM meter_batches
WHERE broker_time >= TIMESTAMPTZ '2026-03-02 06:30:00+00'
