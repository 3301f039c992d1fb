"""Standardize's window stage on Spark's own event-time watermark.

``withWatermark`` + a 30-second tumbling window aggregation in append mode:
Spark emits a device window once the watermark (the highest event time seen
in earlier micro-batches, minus 10 s) passes the window's end, and drops
input rows for windows that are already closed. The watermark advances once
per micro-batch, so which readings count as late depends on where the batch
boundaries fall; windows still open when the input ends are never emitted.
Each emitted window's rows are sorted by (timestamp, uuid) and numbered.

The window state lives in the state store (RocksDB for large state:
``spark.sql.streaming.stateStore.providerClass``), keyed by device and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.standard import device_of
from millrace.schemas import ddl_schema
from millrace.sinks.batches import BatchFolder

WINDOW_ROWS_DDL = "device string, window_start timestamp, seq int, uuid string, timestamp long"


def watermark_windows(readings: DataFrame, delay: str = "10 seconds", length: str = "30 seconds") -> DataFrame:
    """Closed device windows of a reading stream, one row per window (append mode)."""
    timed = readings.select("uuid", "timestamp", device_of(F.col("tags")).alias("device"),
                            F.timestamp_millis("timestamp").alias("event_time"))
    grouped = (timed.withWatermark("event_time", delay)
               .groupBy("device", F.window("event_time", length).alias("w"))
               .agg(F.collect_list(F.struct("timestamp", "uuid")).alias("rows")))
    return grouped.select("device", F.col("w")["start"].alias("window_start"), "rows")


def numbered_rows(windows: DataFrame) -> DataFrame:
    """Each emitted window's rows in (timestamp, uuid) order, numbered from 1."""
    exploded = windows.select("device", "window_start",
                              F.posexplode(F.sort_array("rows")).alias("pos", "r"))
    return exploded.select("device", "window_start", (F.col("pos") + 1).cast("int").alias("seq"),
                           F.col("r")["uuid"].alias("uuid"), F.col("r")["timestamp"].alias("timestamp"))


class WatermarkWindowJob:
    """Writes each micro-batch's newly closed windows, numbered, under its batch id."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out = BatchFolder(spark, out_dir)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.out.write(numbered_rows(batch), batch_id)

    def start(self, readings: DataFrame, checkpoint: str) -> StreamingQuery:
        return (watermark_windows(readings).writeStream.outputMode("append").foreachBatch(self.process)
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

    def rows(self) -> DataFrame:
        """(micro_batch, device, window_start, seq, uuid, timestamp) of every emitted row."""
        out = self.out.read(ddl_schema(WINDOW_ROWS_DDL))
        return out.select(F.col("batch_id").alias("micro_batch"), "device", "window_start", "seq", "uuid", "timestamp")
