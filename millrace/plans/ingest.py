"""Ingest: batch messages of meter readings -> the readings table.

Every item of every message becomes one typed machine reading; items without
meters or with a missing required field are quarantined with the reason. The
readings table holds one row per reading UUID.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.batches import (
    explode_batches,
    item_leaves,
    latest_per_reading,
    project_readings,
    quarantined_items,
    readings_rows,
    rejects_by_reason,
    with_projection,
)
from millrace.operators.sequences import counter_use, state_runs
from millrace.operators.widen import widen_by_schema
from millrace.session import run_folder
from millrace.sinks.batches import BatchFolder
from millrace.sources.avro import METER_BATCH_SCHEMA_TEXT, resolve_schema
from millrace.sources.tables import METER_BATCHES, read_table
from millrace.sources.topic import folder_topic
from millrace.streaming.ingest import IngestJob, readings_of_batch, readings_table

UTC = dt.timezone.utc
# A quarter of an hour.
SLOT_SECONDS = 900
# Default cut-offs of the two overlapping batches of upsert_readings_table.
FIRST_BATCH_BEFORE = dt.datetime(2026, 3, 2, 6, 40, tzinfo=UTC)
SECOND_BATCH_FROM = dt.datetime(2026, 3, 2, 6, 20, tzinfo=UTC)
# Default start instant of read_topic_from_latest.
TOPIC_START = dt.datetime(2026, 3, 2, 6, 30, tzinfo=UTC)


def batches_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, METER_BATCHES)


def explode_meter_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading inside each batch message."""
    items = explode_batches(batches_of(spark, data_dir))
    return items.select("topic_partition", "topic_offset", "broker_time", "position",
                        F.col("item")["uuid"].alias("uuid"), F.col("item")["timestamp"].alias("timestamp"))


def flatten_batch_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch item's leaves under bare names, first meter only."""
    return item_leaves(explode_batches(batches_of(spark, data_dir)))


def project_machine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reading fields of every item that can be cast."""
    return project_readings(explode_batches(batches_of(spark, data_dir)))


def quarantine_bad_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items the projection rejects, with their message coordinates and reason."""
    return quarantined_items(explode_batches(batches_of(spark, data_dir)))


def ingest_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, how many items the projection rejects and why, with their devices."""
    return rejects_by_reason(batches_of(spark, data_dir))


def ingest_readings_batch(batches: DataFrame) -> DataFrame:
    """The readings table computed in one batch: one row per UUID."""
    return latest_per_reading(readings_rows(explode_batches(batches)))


def machine_state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's machine states over time, without gaps: one row per run of equal states."""
    readings = ingest_readings_batch(batches_of(spark, data_dir))
    return state_runs(readings, "DEVICE_CODE", "MACHINE_STATE", "CREATETIME", "UUID")


def energy_use_by_production_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each production line used per quarter of an hour, from its machines' running counters."""
    line = {"proline_code": F.col("item")["tags"]["proline_code"]}
    readings = latest_per_reading(readings_rows(explode_batches(batches_of(spark, data_dir)), more=line))
    used = counter_use(readings, "DEVICE_CODE", "ACTIVE_ENERGY", "CREATETIME", "UUID")
    slot = F.timestamp_seconds(F.floor(F.unix_seconds("CREATETIME") / SLOT_SECONDS) * SLOT_SECONDS)
    return used.groupBy("proline_code", slot.alias("slot_start")).agg(
        F.sum("used").alias("energy_used"), F.count_distinct("DEVICE_CODE").alias("devices"))


def widen_batches_by_schema(spark: SparkSession, data_dir: str, schema_text: str = METER_BATCH_SCHEMA_TEXT) -> DataFrame:
    """Wide rows of every batch item, with one column for each field of the message schema."""
    return widen_by_schema(explode_batches(batches_of(spark, data_dir)), resolve_schema(schema_text))


def ingest_machine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ingest job as a stream over the batch-message topic folder and
    return the readings table it leaves."""
    run = run_folder(spark, "ingest")
    job = IngestJob(spark, f"{run}/readings", f"{run}/rejects")
    messages = folder_topic(spark, data_dir, METER_BATCHES, start_at=dt.datetime(1970, 1, 1, tzinfo=UTC))
    job.start(messages, f"{run}/checkpoint").awaitTermination()
    return job.readings()


def upsert_readings_table(spark: SparkSession, data_dir: str,
                          first_before: dt.datetime = FIRST_BATCH_BEFORE,
                          second_from: dt.datetime = SECOND_BATCH_FROM) -> DataFrame:
    """Merge two overlapping batches of readings into the readings table (the
    second twice, as a replay) and return the table."""
    run = run_folder(spark, "readings-upsert")
    table = readings_table(spark, f"{run}/readings", later_batch_wins=True)
    batches = batches_of(spark, data_dir)
    rows = readings_of_batch(with_projection(explode_batches(batches))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table.write(rows.where(F.col("broker_time") < F.lit(first_before)), 0)
        second = rows.where(F.col("broker_time") >= F.lit(second_from))
        table.write(second, 1)
        table.write(second, 1)
    finally:
        rows.unpersist()
    return table.read().select("UUID", "DEVICE_CODE", "MACHINE_STATE", "ACTIVE_ENERGY", "PRODUCTION", "CREATETIME")


def read_topic_from_latest(spark: SparkSession, data_dir: str, start_at: dt.datetime = TOPIC_START) -> DataFrame:
    """Consume the batch-message topic from its latest offset at ``start_at``;
    returns what the stream read, one row per message."""
    run = run_folder(spark, "topic-latest")
    out = BatchFolder(spark, f"{run}/messages")
    messages = folder_topic(spark, data_dir, METER_BATCHES, start_at=start_at).select(
        "topic_partition", "topic_offset", "broker_time", F.size("items").alias("item_count"))
    query = (messages.writeStream.foreachBatch(out.write).option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return out.read(messages.schema).drop("batch_id")
