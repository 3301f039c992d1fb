"""The streaming jobs equal their batch forms, survive replays and restarts."""

from __future__ import annotations

from millrace.plans.alarm import detect_point_alarms_batch
from millrace.plans.ingest import ingest_readings_batch
from millrace.plans.standardize import (
    masked_standard_records_batch,
    polls_of,
    readings_of,
    reorder_with_late_drop_batch,
    standardize_wide_rows_batch,
)
from millrace.sources.tables import METER_BATCHES, read_table
from millrace.streaming.ingest import IngestJob
from millrace.streaming.standardize import MASKED, REORDERED, WIDE, StandardizeJob
from tests.compare import diff, spark_rows
from tests.streams_support import arrival_parts, file_stream, scratch, write_parts

COLS = ["uuid", "received_at", "timestamp", "tags", "metrics"]


def assert_same(got, expected):
    g, e = spark_rows(got), spark_rows(expected)
    assert g == e, diff(g, e)


def test_standardize_stream_equals_batch(spark, sf0001):
    readings = readings_of(spark, sf0001, COLS)
    polls = polls_of(spark, sf0001)
    run = scratch("std")
    write_parts(arrival_parts(readings, "received_at", 4), f"{run}/topic")
    job = StandardizeJob(spark, run, lambda: polls, (REORDERED, MASKED, WIDE))
    job.run_to_end(file_stream(spark, f"{run}/topic", readings.schema), f"{run}/checkpoint")
    assert job.last_batch == 4
    assert_same(job.wide_rows(), standardize_wide_rows_batch(readings, polls))
    assert_same(job.reordered_rows(), reorder_with_late_drop_batch(readings))
    assert_same(job.masked_rows(), masked_standard_records_batch(readings, polls))


def test_standardize_replayed_batch_changes_nothing(spark, odd):
    readings = readings_of(spark, odd, COLS)
    polls = polls_of(spark, odd)
    parts = arrival_parts(readings, "received_at", 3)
    job = StandardizeJob(spark, scratch("replay"), lambda: polls, (WIDE, REORDERED))
    job.process(parts[0], 0)
    job.process(parts[1], 1)
    job.process(parts[1], 1)
    job.process(parts[2], 2)
    job.process(parts[2], 2)
    job.flush()
    assert_same(job.wide_rows(), standardize_wide_rows_batch(readings, polls))
    assert_same(job.reordered_rows(), reorder_with_late_drop_batch(readings))


def test_standardize_restart_from_checkpoint(spark, sf0001):
    readings = readings_of(spark, sf0001, COLS)
    polls = polls_of(spark, sf0001)
    run = scratch("restart")
    parts = arrival_parts(readings, "received_at", 4)
    write_parts(parts[:2], f"{run}/topic")
    first = StandardizeJob(spark, run, lambda: polls)
    first.start(file_stream(spark, f"{run}/topic", readings.schema), f"{run}/checkpoint").awaitTermination()
    write_parts(parts[2:], f"{run}/topic", start=2)
    second = StandardizeJob(spark, run, lambda: polls)
    second.run_to_end(file_stream(spark, f"{run}/topic", readings.schema), f"{run}/checkpoint")
    assert_same(second.wide_rows(), standardize_wide_rows_batch(readings, polls))
    assert_same(second.reordered_rows(), reorder_with_late_drop_batch(readings))
    assert_same(second.masked_rows(), masked_standard_records_batch(readings, polls))


def test_ingest_stream_equals_batch_and_restarts(spark, odd):
    batches = read_table(spark, odd, METER_BATCHES)
    run = scratch("ingest")
    parts = arrival_parts(batches.withColumn("uuid", batches["topic_offset"].cast("string")), "broker_time", 3)
    parts = [p.drop("uuid") for p in parts]
    write_parts(parts[:2], f"{run}/topic")
    job = IngestJob(spark, f"{run}/readings", f"{run}/rejects")
    job.start(file_stream(spark, f"{run}/topic", batches.schema), f"{run}/checkpoint").awaitTermination()
    write_parts(parts[2:], f"{run}/topic", start=2)
    again = IngestJob(spark, f"{run}/readings", f"{run}/rejects")
    again.start(file_stream(spark, f"{run}/topic", batches.schema), f"{run}/checkpoint").awaitTermination()
    again.process(parts[2], 2)
    assert_same(again.readings(), ingest_readings_batch(batches))


def test_prepared_whitelist_is_reused_while_the_polls_are_unchanged(spark, sf0001):
    readings = readings_of(spark, sf0001, COLS)
    polls = polls_of(spark, sf0001)
    calls = []

    def read_polls():
        calls.append(1)
        return polls

    parts = arrival_parts(readings, "received_at", 3)
    job = StandardizeJob(spark, scratch("cache"), read_polls, (WIDE,), state_version=lambda: "v1")
    for i, part in enumerate(parts):
        job.process(part, i)
    job.flush()
    assert len(calls) == 1
    assert_same(job.wide_rows(), standardize_wide_rows_batch(readings, polls))
