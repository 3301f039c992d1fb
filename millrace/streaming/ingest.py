"""Ingest job as a stream: batch messages -> readings table keyed by UUID.

Each micro-batch explodes its messages, quarantines items that cannot become
readings (with the reason), and appends the rest to the readings table. The
table holds, per UUID, the copy with the latest broker time, then the highest
partition and offset, so a redelivered message or a replayed batch changes
nothing, and a restart from the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.batches import MESSAGE_COLUMNS, READING_COLUMNS, explode_batches, with_projection
from millrace.schemas import ddl_schema
from millrace.sinks.batches import BatchFolder, KeyedRows

READINGS_SCHEMA_DDL = (
    "UUID string, DEVICE_CODE string, MACHINE_STATE string, ACTIVE_ENERGY double, PRODUCTION int, "
    "CREATETIME timestamp, broker_time timestamp, topic_partition int, topic_offset long")
REJECTS_SCHEMA_DDL = (
    "topic_partition int, topic_offset long, position int, uuid string, reason string")


def readings_table(spark: SparkSession, path: str, later_batch_wins: bool = False) -> KeyedRows:
    """The readings table: one row per UUID, latest message copy wins."""
    return KeyedRows(spark, path, ["UUID"], ddl_schema(READINGS_SCHEMA_DDL),
                      order=["broker_time", "topic_partition", "topic_offset"], later_batch_wins=later_batch_wins)


def readings_of_batch(projected: DataFrame) -> DataFrame:
    valid = projected.where(F.col("reason").isNull())
    return valid.select(
        F.col("uuid").alias("UUID"), F.col("device_code").alias("DEVICE_CODE"),
        F.col("machinestatus").alias("MACHINE_STATE"), F.col("activeEnergy").alias("ACTIVE_ENERGY"),
        F.col("production").alias("PRODUCTION"), F.timestamp_millis("timestamp").alias("CREATETIME"),
        *MESSAGE_COLUMNS)


def rejects_of_batch(projected: DataFrame) -> DataFrame:
    bad = projected.where(F.col("reason").isNotNull())
    return bad.select("topic_partition", "topic_offset", "position", F.col("item")["uuid"].alias("uuid"), "reason")


class IngestJob:
    """Writes each micro-batch of batch messages to the readings table and the rejects folder.

    With ``strict`` a batch holding any item that cannot become a reading fails
    instead, so nothing is quarantined silently.
    """

    def __init__(self, spark: SparkSession, table_path: str, rejects_path: str, strict: bool = False):
        self.table = readings_table(spark, table_path)
        self.rejects = BatchFolder(spark, rejects_path)
        self.strict = strict

    def process(self, batch: DataFrame, batch_id: int) -> None:
        projected = with_projection(explode_batches(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = rejects_of_batch(projected)
            if self.strict and not rejects.isEmpty():
                raise ValueError(f"batch {batch_id} holds items that cannot become readings")
            self.rejects.write(rejects, batch_id)
            self.table.write(readings_of_batch(projected), batch_id)
        finally:
            projected.unpersist()

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = messages.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="100 seconds")
        return writer.start()

    def readings(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS)

    def rejected(self) -> DataFrame:
        return self.rejects.read(ddl_schema(REJECTS_SCHEMA_DDL)).drop("batch_id")
