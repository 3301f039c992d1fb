"""Standardize: grouped readings -> ordered, whitelisted, masked wide rows.

The job keys readings by device, orders each 30-second event-time window once
a 10-second watermark closes it (dropping readings that arrive after that),
keeps devices on the metric whitelist, blanks metrics the whitelist does not
approve and upserts one wide row per salted row key.

The functions here are the batch forms; ``millrace.streaming.standardize``
runs the same steps per micro-batch with the high-water mark and open windows
carried between batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import salted_row_key
from millrace.operators.standard import (
    WIDE_FIELDS,
    attribute_entries,
    attribute_map,
    device_of,
    merged_metrics,
    upper_names,
    latest_first,
    latest_value,
    wide_columns,
)
from millrace.operators.whitelist import allowed_at, approved_points, join_allowances, listed_at, mask_metrics
from millrace.operators.windows import (
    COPIES,
    expand_with_seq,
    flag_late,
    null_safe_on,
    number_in_windows,
    ordered_windows,
    window_close,
    window_start,
)
from millrace.sources.tables import GROUPED_READINGS, WHITELIST_POLLS, read_table, spread

# Wide columns the batch shaping writes.
BATCH_WIDE_FIELDS = ["UUID", "TIMESTAMP", "DEVICEEAMCODE", "DEVICECODE", "MACHINESTATUS",
                     "ACTIVEENERGY", "PRODUCTION", "OPCODE"]


def readings_of(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    df = read_table(spark, data_dir, GROUPED_READINGS)
    return df.select(*(cols or df.columns))


def polls_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WHITELIST_POLLS)


def with_device(readings: DataFrame) -> DataFrame:
    return readings.withColumn("device", device_of(F.col("tags")))


def instant(ms: Column) -> Column:
    return F.timestamp_millis(ms)


# ---------------------------------------------------------------- records

def standard_records(readings: DataFrame) -> DataFrame:
    """Each reading as a standard record: tag map, merged metric map, upper-cased point list."""
    merged = merged_metrics(F.col("metrics"))
    return readings.select(
        "uuid", "timestamp", device_of(F.col("tags")).alias("device"),
        F.coalesce(F.col("tags"), F.create_map().cast("map<string,string>")).alias("tag_map"),
        merged.alias("metric_map")).withColumn("points", upper_names(F.col("metric_map")))


def standardize_grouped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grouped reading as a standard record."""
    return standard_records(spread(readings_of(spark, data_dir, ["uuid", "timestamp", "tags", "metrics"])))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per uuid (copies hold the same content): the earliest arrival."""
    others = [c for c in readings.columns if c not in ("uuid", "received_at")]
    best = readings.groupBy("uuid").agg(F.min_by(F.struct(*others), F.col("received_at")).alias("r"))
    return best.select("uuid", *[F.col("r")[c].alias(c) for c in others])


def merge_record_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's attribute map as (uuid, attr, value) rows."""
    readings = distinct_readings(readings_of(spark, data_dir, ["uuid", "received_at", "timestamp", "tags", "metrics"]))
    attrs = attribute_map(F.col("uuid"), F.col("timestamp"), merged_metrics(F.col("metrics")), F.col("tags"))
    return readings.select("uuid", F.explode(attrs).alias("attr", "value"))


def pivot_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's attribute map spread over the wide-table columns."""
    readings = distinct_readings(readings_of(spark, data_dir, ["uuid", "received_at", "timestamp", "tags", "metrics"]))
    entries = attribute_entries(F.col("uuid"), F.col("timestamp"), merged_metrics(F.col("metrics")), F.col("tags"))
    return (readings.select(entries.alias("_entries")).select(latest_first(F.col("_entries")).alias("_latest"))
            .select(*wide_columns(F.col("_latest"), WIDE_FIELDS)))


# ---------------------------------------------------------------- whitelist (final state)

def whitelisted_device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose device has any whitelist entry in any poll."""
    readings = with_device(readings_of(spark, data_dir, ["uuid", "received_at", "tags"]))
    joined = join_allowances(readings, polls_of(spark, data_dir))
    return joined.select("uuid", "device", "received_at")


def mask_unlisted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per whitelisted reading: metrics blanked unless approved, and the approved point ids."""
    readings = distinct_readings(readings_of(spark, data_dir, ["uuid", "received_at", "tags", "metrics"]))
    records = with_device(readings).withColumn("metric_map", merged_metrics(F.col("metrics")))
    joined = join_allowances(records, polls_of(spark, data_dir))
    return joined.select("uuid", "device",
                         mask_metrics(F.col("metric_map"), F.col("allowed")).alias("metric_map"),
                         approved_points(F.col("metric_map"), F.col("allowed")).alias("points"))


def rowkey_of(latest: Column, timestamp: Column) -> Column:
    """Salted key from the merged DEVICECODE attribute and the raw timestamp."""
    return salted_row_key(latest_value(latest, "DEVICECODE"), timestamp)


def shape_wide(masked: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """(rowkey, *fields, *keep) for masked records carrying uuid, timestamp, metric_map and tags."""
    entries = attribute_entries(F.col("uuid"), F.col("timestamp"), F.col("metric_map"), F.col("tags"))
    looked_up = masked.withColumn("_entries", entries).withColumn("_latest", latest_first(F.col("_entries")))
    return looked_up.select(rowkey_of(F.col("_latest"), F.col("timestamp")).alias("rowkey"),
                            *wide_columns(F.col("_latest"), fields), *(keep or []))


def masked_final(readings: DataFrame, polls: DataFrame) -> DataFrame:
    """Readings of listed devices with metrics masked by the final whitelist."""
    records = with_device(readings).withColumn("metric_map", merged_metrics(F.col("metrics")))
    joined = join_allowances(records, polls)
    return joined.withColumn("metric_map", mask_metrics(F.col("metric_map"), F.col("allowed")))


def whitelisted_wide_rows(readings: DataFrame, polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every whitelisted reading (repeats included) masked by the final
    whitelist and widened under its row key, plus the ``keep`` columns. Row
    by row after one broadcast (or shuffle) join: no shuffle of the readings
    otherwise."""
    return shape_wide(masked_final(readings, polls), BATCH_WIDE_FIELDS, keep)


def whitelisted_wide_rows_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitelisted reading (repeats included) masked and widened under its row key."""
    readings = spread(readings_of(spark, data_dir, ["uuid", "received_at", "timestamp", "tags", "metrics"]))
    return whitelisted_wide_rows(readings, polls_of(spark, data_dir))


def rowkey_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys that more than one distinct reading maps to."""
    readings = readings_of(spark, data_dir, ["uuid", "timestamp", "tags"])
    device = F.try_element_at(F.col("tags"), F.lit("device_code"))
    keyed = readings.select("uuid", F.coalesce(device, F.lit("null")).alias("device_code"),
                            salted_row_key(device, F.col("timestamp")).alias("rowkey")).distinct()
    report = keyed.groupBy("rowkey").agg(
        F.count_distinct("uuid").alias("readings"), F.count_distinct("device_code").alias("devices"),
        F.min("uuid").alias("first_uuid"), F.max("uuid").alias("last_uuid"))
    return report.where(F.col("readings") >= 2)


# ---------------------------------------------------------------- windows, no late drop

def window_columns(readings: DataFrame) -> DataFrame:
    return with_device(readings).withColumn("window_start_ms", window_start(F.col("timestamp")))


def device_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's device window and how many rows share it."""
    rows = window_columns(readings_of(spark, data_dir, ["uuid", "timestamp", "tags"])).drop("tags")
    counts = rows.groupBy("device", "window_start_ms").agg(F.count(F.lit(1)).alias("rows_in_window"))
    joined = rows.alias("r").join(counts.alias("c"), null_safe_on("r", "c", ["device", "window_start_ms"]), "inner")
    return joined.select(
        "r.uuid", "r.device", instant(F.col("r.window_start_ms")).alias("window_start"),
        instant(F.col("r.window_start_ms") + 30_000).alias("window_end"), "c.rows_in_window")


def reorder_device_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading numbered within its device window by timestamp, then uuid."""
    rows = window_columns(readings_of(spark, data_dir, ["uuid", "timestamp", "tags"])).drop("tags")
    ordered = ordered_windows(rows, ["device", "window_start_ms"])
    return ordered.select("device", instant(F.col("window_start_ms")).alias("window_start"), "seq", "uuid", "timestamp")


# ---------------------------------------------------------------- late drop

def late_marked(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Readings collapsed by arrival key, with prior_max, window_start_ms and late."""
    readings = readings_of(spark, data_dir, ["uuid", "received_at", "timestamp", *cols])
    return flag_late(readings)


def late_rows_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings a 10 s watermark drops: their window had closed when they arrived."""
    marked = late_marked(spark, data_dir, [])
    return marked.where(F.col("late")).select(
        "uuid", "received_at", "timestamp",
        (F.col("prior_max") - 10_000).alias("watermark"),
        (F.col("window_start_ms") + 30_000).alias("window_end"))


def accepted(marked: DataFrame) -> DataFrame:
    """Readings that are not late, with their device."""
    return with_device(marked.where(~F.col("late")))


def open_windows_at_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device windows still open when the input ends: never emitted by an
    append-only stream without a final flush."""
    readings = readings_of(spark, data_dir, ["uuid", "received_at", "timestamp", "tags"])
    high = readings.select(F.max("timestamp")).scalar()
    kept = accepted(flag_late(readings))
    open_rows = kept.where(window_close(F.col("timestamp")) > high)
    counts = open_rows.groupBy("device", "window_start_ms").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("device", instant(F.col("window_start_ms")).alias("window_start"),
                         F.col("rows").cast("long"))


def reorder_accepted(kept: DataFrame) -> DataFrame:
    """Accepted readings numbered within (device, window)."""
    keyed = kept.select("device", "window_start_ms", "timestamp", "uuid")
    ordered = ordered_windows(keyed, ["device", "window_start_ms"])
    return ordered.select("device", instant(F.col("window_start_ms")).alias("window_start"), "seq", "uuid", "timestamp")


def reorder_with_late_drop_batch(readings: DataFrame) -> DataFrame:
    return reorder_accepted(accepted(flag_late(readings)))


# ---------------------------------------------------------------- whitelist as of window close

def masked_as_of_close(kept: DataFrame, polls: DataFrame | None, allowances: DataFrame | None = None) -> DataFrame:
    """Accepted readings of devices listed when their window closed, with
    metric_map masked and points approved as of that close."""
    records = kept.withColumn("metric_map", merged_metrics(F.col("metrics")))
    joined = join_allowances(records, polls, allowances=allowances)
    close = window_close(F.col("timestamp"))
    listed = joined.where(listed_at(F.col("listed_since"), close))
    return listed.select(
        "*", mask_metrics(F.col("metric_map"), F.col("allowed"), close).alias("masked_map"),
        approved_points(F.col("metric_map"), F.col("allowed"), close).alias("points"))


def whitelist_as_of_window_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metric of every group of every reading (repeats included)
    of a device listed when the reading's window closed; unapproved values blanked."""
    readings = spread(readings_of(spark, data_dir, ["uuid", "timestamp", "tags", "metrics"]))
    joined = join_allowances(with_device(readings), polls_of(spark, data_dir))
    close = window_close(F.col("timestamp"))
    listed = joined.where(listed_at(F.col("listed_since"), close))
    entries = F.flatten(F.transform(F.filter(F.map_values("metrics"), F.isnotnull), F.map_entries))
    rows = listed.select("uuid", "device", "allowed", close.alias("close"), F.explode(entries).alias("e"))
    value = F.when(allowed_at(F.col("allowed"), F.upper(F.col("e.key")), F.col("close")), F.col("e.value"))
    return rows.select("uuid", "device", F.col("e.key").alias("metric"), value.otherwise(F.lit("")).alias("value"))


def number_masked(masked: DataFrame) -> DataFrame:
    """Masked accepted readings numbered within (device, window), one row per copy."""
    keyed = masked.groupBy("device", "window_start_ms", "timestamp", "uuid").agg(
        F.any_value(F.struct("masked_map", "points", "tags")).alias("_r"), F.count(F.lit(1)).alias(COPIES))
    keyed = keyed.select("device", "window_start_ms", "timestamp", "uuid",
                         F.col("_r")["masked_map"].alias("metric_map"), F.col("_r")["points"].alias("points"),
                         F.col("_r")["tags"].alias("tags"), COPIES)
    return expand_with_seq(number_in_windows(keyed, ["device", "window_start_ms"]))


def masked_standard_records_batch(readings: DataFrame, polls: DataFrame) -> DataFrame:
    kept = accepted(flag_late(readings))
    numbered = number_masked(masked_as_of_close(kept, polls))
    return numbered.select("device", instant(F.col("window_start_ms")).alias("window_start"), "seq", "uuid",
                           "metric_map", "points")


def greatest_uuid_per_rowkey(wide: DataFrame) -> DataFrame:
    """One wide row per row key: the one with the greatest UUID."""
    others = [c for c in wide.columns if c != "rowkey"]
    best = wide.groupBy("rowkey").agg(F.max_by(F.struct(*others), F.col("UUID")).alias("r"))
    return best.select("rowkey", *[F.col("r")[c].alias(c) for c in others])


def standardize_wide_rows_batch(readings: DataFrame, polls: DataFrame) -> DataFrame:
    kept = accepted(flag_late(readings))
    masked = masked_as_of_close(kept, polls).select("uuid", "timestamp", "tags",
                                                    F.col("masked_map").alias("metric_map"))
    return greatest_uuid_per_rowkey(shape_wide(masked, WIDE_FIELDS))
