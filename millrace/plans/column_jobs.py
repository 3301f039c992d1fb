"""Column jobs: one derived column (or a few) over a whole table.

Each job reads only the columns it needs; Parquet prunes the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import (
    AFTER,
    BEFORE,
    WALL_CLOCK,
    WALL_CLOCK_MS,
    elapsed_days,
    fingerprint,
    format_epoch_ms,
    format_epoch_text,
    parse_epoch_ms,
    parse_epoch_ms_or_now,
    parse_epoch_text,
    processing_stamp,
    salted_row_key,
    shift_by_hours,
    shift_calendar,
    status_bits,
)
from millrace.operators.batches import explode_batches
from millrace.operators.periods import period_fields
from millrace.sources.tables import GROUPED_READINGS, HASH_EXPORTS, METER_BATCHES, POINT_READINGS, read_table

# Default processing clock of stamp_processing_time: the end of the sample hour.
DEFAULT_CLOCK = dt.datetime(2026, 3, 2, 7, 0, 0, tzinfo=dt.timezone.utc)

# Default instant that a missing period start stands for.
PERIOD_CLOCK = dt.datetime(2026, 3, 2, 7, 0, 0, 789_000, tzinfo=dt.timezone.utc)


def first_arrival_per_uuid(readings: DataFrame, cols: list[str]) -> DataFrame:
    """One row per uuid of grouped readings: the earliest-arriving copy."""
    best = readings.groupBy("uuid").agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("r"))
    return best.select("uuid", *[F.col("r")[c].alias(c) for c in cols])


def salted_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide-table row key of every reading: device-code MD5 salt, bar, timestamp."""
    readings = read_table(spark, data_dir, GROUPED_READINGS).select(
        "uuid", "received_at", "timestamp", F.try_element_at("tags", F.lit("device_code")).alias("device_code"))
    one = first_arrival_per_uuid(readings, ["device_code", "timestamp"])
    return one.select("uuid", "device_code", salted_row_key(F.col("device_code"), F.col("timestamp")).alias("rowkey"))


def feature_salted_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys salted by device and the collection point as feature."""
    points = read_table(spark, data_dir, POINT_READINGS)
    key = salted_row_key(F.col("device")["device_code"], F.col("timestamp"), F.col("point")["collection_point_code"])
    return points.select("uuid", key.alias("rowkey"))


def device_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full upper-case MD5 of every distinct device code."""
    codes = (read_table(spark, data_dir, POINT_READINGS)
             .select(F.col("device")["device_code"].alias("device_code"))
             .where(F.col("device_code").isNotNull()).distinct())
    return codes.select("device_code", fingerprint(F.col("device_code")).alias("fingerprint"))


def format_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times as UTC wall-clock text, default layout and with milliseconds."""
    readings = read_table(spark, data_dir, GROUPED_READINGS).select("uuid", "received_at", "timestamp")
    one = first_arrival_per_uuid(readings, ["timestamp"])
    return one.select("uuid", format_epoch_ms(F.col("timestamp"), WALL_CLOCK).alias("time_text"),
                      format_epoch_text(F.col("timestamp").cast("string"), WALL_CLOCK_MS).alias("time_text_ms"))


def start_times(exports: DataFrame) -> DataFrame:
    """(snapshot_id, hash_key, value) of every stored period start, once each."""
    return (exports.where(F.col("field") == "startTime")
            .select("snapshot_id", "hash_key", "value").distinct())


def parse_period_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored period starts back to epoch milliseconds and seconds ('' if unparseable)."""
    starts = start_times(read_table(spark, data_dir, HASH_EXPORTS))
    return starts.select("snapshot_id", "hash_key",
                         parse_epoch_text(F.col("value")).alias("start_ms"),
                         parse_epoch_text(F.col("value"), seconds=True).alias("start_s"))


def parse_times_or_now(spark: SparkSession, data_dir: str, clock: dt.datetime = PERIOD_CLOCK) -> DataFrame:
    """Stored period start of every key as epoch milliseconds; a missing or empty one means ``clock``."""
    is_start = F.col("field") == "startTime"
    starts = (read_table(spark, data_dir, HASH_EXPORTS).groupBy("snapshot_id", "hash_key")
              .agg(F.max(F.when(is_start, F.col("value"))).alias("value")))
    return starts.select("snapshot_id", "hash_key",
                         parse_epoch_ms_or_now(F.col("value"), clock).cast("string").alias("start_ms"))


def shift_period_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period starts shifted 10 h later and 2.5 h earlier; checks the stored end."""
    fields = period_fields(read_table(spark, data_dir, HASH_EXPORTS), ["startTime", "endTime"])
    parsed = fields.select("*", parse_epoch_ms(F.col("startTime")).alias("start_ms")).where(F.col("start_ms").isNotNull())
    end_10h = format_epoch_ms(shift_by_hours(F.col("start_ms"), 10, AFTER))
    return parsed.select(
        "snapshot_id", "hash_key", end_10h.alias("end_10h"),
        format_epoch_ms(shift_by_hours(F.col("start_ms"), 2.5, BEFORE)).alias("back_2_5h"),
        F.coalesce(F.col("endTime") == end_10h, F.lit(False)).alias("end_matches"))


def shift_calendar_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period starts moved by calendar units, clamped to month end; NULL if unparseable."""
    starts = start_times(read_table(spark, data_dir, HASH_EXPORTS))
    ms = parse_epoch_ms(F.col("value"))
    shifted = {"plus_1_month": ("MONTH", 1), "minus_1_year": ("YEAR", -1),
               "plus_3_days": ("DAY", 3), "plus_12_hours": ("HOUR", 12)}
    return starts.select("snapshot_id", "hash_key", *[
        F.date_format(shift_calendar(ms, unit, n), WALL_CLOCK).alias(name) for name, (unit, n) in shifted.items()])


def period_elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole 24-hour periods between each stored period's start and end."""
    fields = period_fields(read_table(spark, data_dir, HASH_EXPORTS), ["startTime", "endTime"])
    both = fields.where(F.col("startTime").isNotNull() & F.col("endTime").isNotNull())
    days = elapsed_days(parse_epoch_ms(F.col("startTime")), parse_epoch_ms(F.col("endTime")))
    return both.select("snapshot_id", "hash_key", days.alias("days"))


def machine_status_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch item's machine status as 8-digit (or longer) binary text."""
    items = explode_batches(read_table(spark, data_dir, METER_BATCHES))
    status = F.col("item")["metrics"]["status"]["machinestatus"]
    return items.select(F.col("item")["uuid"].alias("uuid"), status.alias("machinestatus"),
                        status_bits(status).alias("bits"))


def stamp_processing_time(spark: SparkSession, data_dir: str, clock: dt.datetime | None = DEFAULT_CLOCK) -> DataFrame:
    """Every point reading stamped with the processing time in epoch seconds."""
    points = read_table(spark, data_dir, POINT_READINGS)
    return points.select("uuid", processing_stamp(clock).alias("stamp"))
