"""Standardize job as a stream, with exact per-arrival lateness.

A reading is late when its window's close (start + 40 s) is at or behind the
largest timestamp that arrived strictly before it. Spark's built-in watermark
moves once per micro-batch, so late decisions would depend on where batch
boundaries fall; this job keeps the decision per arrival instead. Each
micro-batch:

1. marks late readings against the running maximum of earlier arrivals
   (copies arrive together), starting from the high-water mark carried from
   earlier batches;
2. adds the accepted readings to the rows of still-open windows;
3. emits every window whose close the new high-water mark has reached: rows
   numbered in event-time order, whitelist applied as of the window close,
   metrics masked, wide rows upserted by row key (greatest UUID wins);
4. stores the still-open rows and the new high-water mark as version
   ``batch_id`` of its state tables.

State versions are keyed by batch id, so a replayed batch reads the same
state and rewrites the same outputs; a restart continues from the last
version. ``flush`` emits the windows still open when the input ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.standard import WIDE_FIELDS
from millrace.operators.whitelist import prepared_allowances
from millrace.operators.windows import flag_late, window_close, window_start
from millrace.plans.standardize import (
    instant,
    masked_as_of_close,
    number_masked,
    reorder_accepted,
    shape_wide,
    with_device,
)
from millrace.schemas import ddl_schema
from millrace.sinks.batches import BatchFolder, KeyedRows

READING_COLUMNS = ["uuid", "received_at", "timestamp", "tags", "metrics"]
OPEN_SCHEMA_DDL = (
    "uuid string, received_at timestamp, timestamp long, tags map<string,string>, "
    "metrics map<string,map<string,string>>")
HIGH_WATER_SCHEMA_DDL = "high_water long"
REORDERED_SCHEMA_DDL = "device string, window_start timestamp, seq int, uuid string, timestamp long"
MASKED_SCHEMA_DDL = (
    "device string, window_start timestamp, seq int, uuid string, "
    "metric_map map<string,string>, points array<string>")

# Upper bound of batch ids, to find the latest state version.
LAST_VERSION = 2**62

REORDERED = "reordered"
MASKED = "masked"
WIDE = "wide"


def wide_schema(fields: list[str]) -> StructType:
    return ddl_schema(", ".join(["rowkey string", *[f"{f} string" for f in fields]]))


class StandardizeJob:
    """Per-micro-batch Standardize with carried high-water mark and open windows."""

    def __init__(self, spark: SparkSession, run_dir: str, whitelist_polls: Callable[[], DataFrame],
                 outputs: tuple[str, ...] = (REORDERED, MASKED, WIDE), wide_fields: list[str] | None = None,
                 state_version: Callable[[], object] | None = None):
        self.spark = spark
        self.whitelist_polls = whitelist_polls
        self.state_version = state_version
        self._allowances: DataFrame | None = None
        self._allowances_version: object = None
        self.outputs = outputs
        self.wide_fields = wide_fields or WIDE_FIELDS
        self.high_water = BatchFolder(spark, f"{run_dir}/state/high_water")
        self.open_rows = BatchFolder(spark, f"{run_dir}/state/open_windows")
        self.reordered = BatchFolder(spark, f"{run_dir}/{REORDERED}")
        self.masked = BatchFolder(spark, f"{run_dir}/{MASKED}")
        self.wide = KeyedRows(spark, f"{run_dir}/{WIDE}", ["rowkey"], wide_schema(self.wide_fields), order=["UUID"])
        self.last_batch = -1
        self._last_state: tuple[int, int | None] | None = None

    # ------------------------------------------------------------ state

    def _state_before(self, batch_id: int) -> tuple[int | None, int | None]:
        """(version, high-water mark) of the latest state written before ``batch_id``.

        The version this job wrote last is remembered, so a running stream
        never lists its state folders; after a restart, or when a batch is
        replayed, the folders are listed once.
        """
        if self._last_state is not None and batch_id == self._last_state[0] + 1:
            return self._last_state
        rows = (self.high_water.read(ddl_schema(HIGH_WATER_SCHEMA_DDL)).where(F.col("batch_id") < batch_id)
                .orderBy(F.col("batch_id").desc()).limit(1).collect())
        if not rows:
            return None, None
        return rows[0]["batch_id"], rows[0]["high_water"]

    def _open_before(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], ddl_schema(OPEN_SCHEMA_DDL))
        return self.open_rows.read_batch(ddl_schema(OPEN_SCHEMA_DDL), version)

    # ------------------------------------------------------------ batches

    def process(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch.select(*READING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)  # read several times below
        version, carried = self._state_before(batch_id)
        carried_col = None if carried is None else F.lit(carried).cast("long")
        marked = flag_late(readings, carried_max=carried_col)
        kept = marked.where(~F.col("late")).select(*[F.col(f.name).cast(f.dataType) for f in ddl_schema(OPEN_SCHEMA_DDL).fields])
        still_open = self._open_before(version).unionByName(kept)
        still_open = still_open.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The new high-water mark needs no second pass over the batch: a late
            # reading's timestamp is below an earlier arrival's, so the maximum
            # over the open rows (cached) and the carried mark covers the batch.
            batch_max = still_open.agg(F.max("timestamp")).first()[0]
            known = [v for v in (carried, batch_max) if v is not None]
            high = max(known) if known else None
            if high is None:
                closed = still_open.limit(0)
                remaining = still_open
            else:
                is_closed = window_close(F.col("timestamp")) <= F.lit(high)
                closed = still_open.where(is_closed)
                remaining = still_open.where(~is_closed)
            self.open_rows.write(remaining, batch_id)
            self.high_water.write(self.spark.createDataFrame([(high,)], ddl_schema(HIGH_WATER_SCHEMA_DDL)), batch_id)
            self._last_state = (batch_id, high)
            self._emit(closed, batch_id)
        finally:
            still_open.unpersist()
            readings.unpersist()
        self.last_batch = max(self.last_batch, batch_id)

    def flush(self) -> None:
        """Emit the windows still open when the input has ended."""
        version, high = self._state_before(LAST_VERSION)
        if version is None:
            return
        batch_id = version + 1
        remaining = self._open_before(version)
        self._emit(remaining, batch_id)
        self.open_rows.write(remaining.limit(0), batch_id)
        self.high_water.write(self.spark.createDataFrame([(high,)], ddl_schema(HIGH_WATER_SCHEMA_DDL)), batch_id)
        self._last_state = (batch_id, high)
        self.last_batch = batch_id

    def _prepared_allowances(self) -> DataFrame:
        """Device allowances from the whitelist polls, reused across batches while
        ``state_version`` is unchanged (rebuilt every batch without one)."""
        version = self.state_version() if self.state_version is not None else None
        if self._allowances is None or self.state_version is None or version != self._allowances_version:
            if self._allowances is not None:
                self._allowances.unpersist()
            self._allowances = prepared_allowances(self.whitelist_polls())
            self._allowances_version = version
        return self._allowances

    def _emit(self, closed: DataFrame, batch_id: int) -> None:
        closed = with_device(closed).withColumn("window_start_ms", window_start(F.col("timestamp")))
        if REORDERED in self.outputs:
            self.reordered.write(reorder_accepted(closed), batch_id)
        if MASKED in self.outputs or WIDE in self.outputs:
            masked = masked_as_of_close(closed, None, self._prepared_allowances())
            both = MASKED in self.outputs and WIDE in self.outputs
            if both:  # a single output masks its readings as it is written, and only the columns it needs
                masked = masked.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if MASKED in self.outputs:
                    numbered = number_masked(masked).select(
                        "device", instant(F.col("window_start_ms")).alias("window_start"), "seq", "uuid",
                        "metric_map", "points")
                    self.masked.write(numbered, batch_id)
                if WIDE in self.outputs:
                    rows = masked.select("uuid", "timestamp", "tags", F.col("masked_map").alias("metric_map"))
                    self.wide.write(shape_wide(rows, self.wide_fields), batch_id)
            finally:
                if both:
                    masked.unpersist()

    # ------------------------------------------------------------ running

    def start(self, readings: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = readings.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def run_to_end(self, readings: DataFrame, checkpoint: str) -> None:
        """Process everything available, then flush the open windows."""
        self.start(readings, checkpoint).awaitTermination()
        self.flush()

    def reordered_rows(self) -> DataFrame:
        return self.reordered.read(ddl_schema(REORDERED_SCHEMA_DDL)).drop("batch_id")

    def masked_rows(self) -> DataFrame:
        return self.masked.read(ddl_schema(MASKED_SCHEMA_DDL)).drop("batch_id")

    def wide_rows(self) -> DataFrame:
        return self.wide.read()
