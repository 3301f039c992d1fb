"""Lateness on a known arrival sequence, per arrival and with Spark's watermark.

Made-up readings of one device, arriving in micro-batches of event times
[5, 1, 29] [45] [20] [21, 31] [200] [400] (seconds).
"""

from __future__ import annotations

import datetime as dt

from millrace.streaming.standardize import REORDERED, StandardizeJob
from millrace.streaming.watermark import WatermarkWindowJob
from tests.streams_support import file_stream, scratch

BATCHES = [[5, 1, 29], [45], [20], [21, 31], [200], [400]]
SCHEMA = ("uuid string, received_at timestamp, timestamp long, tags map<string,string>, "
          "metrics map<string,map<string,string>>")


def write_batches(spark, folder):
    start = dt.datetime(2026, 3, 2, 6, 0, tzinfo=dt.timezone.utc)
    n = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for seconds in batch:
            n += 1
            rows.append((f"r{n:02d}", start + dt.timedelta(seconds=n), seconds * 1000,
                         {"device_eam_code": "EAM1"}, {"status": {"machinestatus": "1"}}))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:05d}")


def windows_of(rows):
    out = {}
    for r in rows:
        out.setdefault(r["window_start"], []).append((r["seq"], r["timestamp"] // 1000))
    return sorted([s for _, s in sorted(v)] for v in out.values())


def test_per_arrival_lateness(spark):
    run = scratch("semantics")
    write_batches(spark, f"{run}/topic")
    schema = spark.read.parquet(f"{run}/topic/00000").schema
    job = StandardizeJob(spark, f"{run}/job", lambda: None, (REORDERED,))
    job.run_to_end(file_stream(spark, f"{run}/topic", schema), f"{run}/checkpoint")
    assert windows_of(job.reordered_rows().collect()) == [[1, 5, 29], [31, 45], [200], [400]]


def test_spark_watermark_moves_per_micro_batch(spark):
    run = scratch("semantics")
    write_batches(spark, f"{run}/topic")
    schema = spark.read.parquet(f"{run}/topic/00000").schema
    job = WatermarkWindowJob(spark, f"{run}/windows")
    job.start(file_stream(spark, f"{run}/topic", schema), f"{run}/checkpoint").awaitTermination()
    assert windows_of(job.rows().collect()) == [[1, 5, 20, 29], [31, 45], [200]]
