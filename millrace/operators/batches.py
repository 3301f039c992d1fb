"""Ingest: batch messages of meter readings -> typed machine readings.

A batch message holds an array of items; each item is one machine reading
with tags, status, a production counter and a list of meters. Explode keeps
the message coordinates (partition, offset, broker time, position) so every
reading and every reject can be traced back to its message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.flatten import flatten_record

MESSAGE_COLUMNS = ["topic_partition", "topic_offset", "broker_time"]

# Reasons a batch item is quarantined instead of becoming a reading.
NO_METERS = "no_meters"
NULL_FIELD = "null_field"

# Columns of the readings table, in the order the table declares them.
READING_COLUMNS = ["UUID", "DEVICE_CODE", "MACHINE_STATE", "ACTIVE_ENERGY", "PRODUCTION", "CREATETIME"]


def explode_batches(batches: DataFrame) -> DataFrame:
    """One row per item of each message, with its 0-based ``position``.

    An empty batch gives no rows; a redelivered message gives its rows again.
    """
    return batches.select(*MESSAGE_COLUMNS, F.posexplode("items").alias("position", "item"))


def item_leaves(items: DataFrame, item: str = "item", keep: list[str] | None = None) -> DataFrame:
    """Every leaf of the item record under its bare name, first meter only."""
    return flatten_record(items, item, keep)


def reading_fields(item: Column) -> dict[str, Column]:
    """The six fields of an item's machine reading, by name."""
    return {
        "uuid": item["uuid"],
        "device_code": item["tags"]["device_code"],
        "machinestatus": item["metrics"]["status"]["machinestatus"].cast("string"),
        "production": item["metrics"]["production"],
        "activeEnergy": F.get(item["metrics"]["meters"], 0)["energy"]["activeEnergy"],
        "timestamp": item["timestamp"],
    }


def reject_reason(item: Column) -> Column:
    """Why an item gives no reading (NULL when it does)."""
    meters, fields = item["metrics"]["meters"], reading_fields(item)
    any_null = F.lit(False)
    for name in ("uuid", "timestamp", "machinestatus", "production", "activeEnergy"):
        any_null = any_null | fields[name].isNull()
    return (F.when(meters.isNull() | (F.size(meters) == 0), F.lit(NO_METERS))
            .when(any_null, F.lit(NULL_FIELD)))


def with_projection(items: DataFrame, item: str = "item") -> DataFrame:
    """Adds the six reading fields and ``reason`` (NULL when the item is valid)."""
    fields = reading_fields(F.col(item))
    return items.select("*", *[c.alias(n) for n, c in fields.items()], reject_reason(F.col(item)).alias("reason"))


def rejects_by_reason(batches: DataFrame) -> DataFrame:
    """Per message and reason: how many of its items are rejected, and their devices.

    Items are counted inside their message, so only messages with rejects are
    shuffled, to drop redelivered copies, and without their items.
    """
    checked = F.transform("items", lambda i: F.struct(
        reject_reason(i).alias("reason"), i["tags"]["device_eam_code"].alias("device")))
    messages = (batches.select(*MESSAGE_COLUMNS, F.size("items").cast("long").alias("items"),
                               F.filter(checked, lambda r: r["reason"].isNotNull()).alias("rejects"))
                .where(F.size("rejects") > 0).dropDuplicates(["topic_partition", "topic_offset"]))
    per_reason = messages.select("*", F.explode(F.array(F.lit(NO_METERS), F.lit(NULL_FIELD))).alias("reason"))
    own = per_reason.withColumn("rejects", F.filter("rejects", lambda r: r["reason"] == F.col("reason")))
    devices = F.filter(F.transform("rejects", lambda r: r["device"]), lambda d: d.isNotNull())
    return own.where(F.size("rejects") > 0).select(
        *MESSAGE_COLUMNS, "reason", F.size("rejects").cast("long").alias("rejected"), "items",
        F.array_sort(F.array_distinct(devices)).alias("devices"))


def project_readings(items: DataFrame, item: str = "item") -> DataFrame:
    """Valid items as (uuid, device_code, machinestatus, production, activeEnergy, timestamp)."""
    projected = with_projection(items, item)
    return projected.where(F.col("reason").isNull()).select(
        "uuid", "device_code", "machinestatus", "production", "activeEnergy", "timestamp")


def quarantined_items(items: DataFrame, item: str = "item") -> DataFrame:
    """Rejected items with where they came from and why."""
    projected = with_projection(items, item)
    return projected.where(F.col("reason").isNotNull()).select(
        "topic_partition", "topic_offset", "position", F.col(item)["uuid"].alias("uuid"), "reason")


def readings_rows(items: DataFrame, item: str = "item", more: dict[str, Column] | None = None) -> DataFrame:
    """Valid items in the readings-table layout, with ``more`` columns and the
    message coordinates that decide which copy of a reading wins."""
    projected = with_projection(items, item).where(F.col("reason").isNull())
    return projected.select(
        F.col("uuid").alias("UUID"),
        F.col("device_code").alias("DEVICE_CODE"),
        F.col("machinestatus").alias("MACHINE_STATE"),
        F.col("activeEnergy").alias("ACTIVE_ENERGY"),
        F.col("production").alias("PRODUCTION"),
        F.timestamp_millis(F.col("timestamp")).alias("CREATETIME"),
        *[c.alias(name) for name, c in (more or {}).items()],
        *MESSAGE_COLUMNS,
    )


def latest_per_reading(rows: DataFrame) -> DataFrame:
    """One row per UUID: the copy with the latest broker time, then the highest
    partition and offset. A grouped aggregate, so copies combine map-side
    before the shuffle and a hot UUID never lands whole on one task."""
    order = F.struct("broker_time", "topic_partition", "topic_offset")
    columns = [c for c in rows.columns if c not in ("UUID", *MESSAGE_COLUMNS)]
    best = rows.groupBy("UUID").agg(F.max_by(F.struct(*columns), order).alias("r"))
    return best.select("UUID", *[F.col("r")[c].alias(c) for c in columns])
