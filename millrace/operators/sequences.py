"""Rows in the order of their group: each row's place and the row before it.

A machine's readings form a sequence, and one machine can send a large share
of all readings. So rows are sorted in ranges over all groups; at the border
of two ranges, the later one takes over what the earlier one ended with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.windows import exclusive_prefix
from millrace.session import checkpoint_root, range_partitions


def in_order(rows: DataFrame, group: str, order: list[str], carried: list[str], ranges: int | None = None) -> DataFrame:
    """``rows`` with ``place`` (0, 1, ... in the group by ``order``) and ``previous``.

    ``previous`` holds the ``carried`` columns of the row before in the same
    group, NULL for the first. Rows must differ in (group, order); ``group``
    must not be NULL. Only a group that reaches into a range from earlier ones
    needs anything from them: one row per range at most, which is broadcast.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    ranged = (rows.repartitionByRange(ranges or range_partitions(spark), group, *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    parts = ranged.groupBy("_range", group).agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(F.struct(*carried), F.struct(*order)).alias("_end"))
    by_range = Window.partitionBy(group).orderBy("_range")
    reaching = parts.select("_range", group, (F.sum("_n").over(by_range) - F.col("_n")).alias("_before"),
                            F.lag("_end").over(by_range).alias("_border")).where(F.col("_before") > 0)
    local = Window.partitionBy("_range", group).orderBy(*order)
    numbered = ranged.select("*", F.row_number().over(local).alias("_row"), F.lag(F.struct(*carried)).over(local).alias("_previous"))
    joined = numbered.join(F.broadcast(reaching), ["_range", group], "left")
    return joined.select(*rows.columns, (F.col("_row") - 1 + F.coalesce("_before", F.lit(0))).alias("place"),
                         F.coalesce("_previous", "_border").alias("previous"))


def state_runs(readings: DataFrame, device: str, state: str, time: str, tie: str) -> DataFrame:
    """Runs of equal ``state`` among each device's readings by ``time``, then ``tie``.

    (device, seq, state, started_at, ended_at, readings): a run ends when the
    next one starts, the last one with the device's last reading. Readings
    without a device are left out.
    """
    known = readings.where(F.col(device).isNotNull()).select(device, state, time, tie)
    placed = in_order(known, device, [time, tie], [state]).withColumnRenamed("place", "first")
    starts = placed.where(F.col("previous").isNull() | ~F.col("previous")[state].eqNullSafe(F.col(state))).drop("previous")
    runs = in_order(starts, device, [time, tie], [state, time, "first"])
    before = F.col("previous")
    closed = runs.where(before.isNotNull()).select(
        device, F.col("place").cast("int").alias("seq"), before[state].alias(state), before[time].alias("started_at"),
        F.col(time).alias("ended_at"), (F.col("first") - before["first"]).alias("readings"))
    latest = runs.groupBy(device).agg(F.max_by(F.struct("place", state, time, "first"), F.col("place")).alias("r"))
    ends = known.groupBy(device).agg(F.max(time).alias("ended_at"), F.count(F.lit(1)).alias("n"))
    last = latest.join(ends, device).select(
        device, (F.col("r")["place"] + 1).cast("int").alias("seq"), F.col("r")[state].alias(state),
        F.col("r")[time].alias("started_at"), "ended_at", (F.col("n") - F.col("r")["first"]).alias("readings"))
    return closed.unionByName(last)


def counter_use(readings: DataFrame, device: str, counter: str, time: str, tie: str) -> DataFrame:
    """``readings`` with ``used``: how far the running ``counter`` rose since the device's reading before.

    0 for a device's first reading and where the counter fell (it was reset).
    Readings without a device or with a counter that is no finite number are left out.
    """
    value = F.col(counter)
    usable = readings.where(F.col(device).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")))
    placed = in_order(usable, device, [time, tie], [counter])
    rise = value - F.col("previous")[counter]
    return placed.withColumn("used", F.greatest(F.lit(0.0), F.coalesce(rise, F.lit(0.0)))).drop("place", "previous")


def latest_reading(events: DataFrame, readings: DataFrame, device: str, time: str, tie: str, carried: list[str]) -> DataFrame:
    """``events`` with ``latest``: time and ``carried`` of their device's latest reading not after them, or NULL.

    Both sides have ``device`` and ``time``; readings of one time stand by
    ``tie``, by which events must differ too. Both are sorted as one sequence.
    A reading is greater than all before it of its device, so a running
    maximum over the sequence holds the latest one; a NULL device has none.
    """
    known = F.struct(device, time, tie, *carried)
    rows = readings.where(F.col(device).isNotNull()).select(
        F.col(device).alias("_device"), F.col(time).alias("_time"), F.lit(0).alias("_kind"), F.col(tie).alias("_tie"),
        known.alias("_reading"), F.lit(None).cast(events.schema).alias("_event"))
    asked = events.select(F.col(device).alias("_device"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.col(tie).alias("_tie"),
                          F.lit(None).cast(rows.schema["_reading"].dataType).alias("_reading"), F.struct(*events.columns).alias("_event"))
    found = exclusive_prefix(rows.unionByName(asked), ["_device", "_time", "_kind", "_tie"], "_reading", "_latest").where("_kind = 1")
    latest = F.when(F.col("_latest")[device] == F.col("_device"), F.struct(*[F.col("_latest")[c].alias(c) for c in (time, *carried)]))
    return found.select("_event.*", latest.alias("latest"))


def silences(signals: DataFrame, device: str, at: str, shortest_ms: int) -> DataFrame:
    """(device, silent_from, silent_to) in epoch ms: neighbouring signals at least ``shortest_ms`` apart.

    A device that has sent nothing for that long before the latest signal of
    all is still silent: its ``silent_to`` is NULL. Repeated signals count once.
    """
    heard = signals.where(F.col(device).isNotNull() & F.col(at).isNotNull()).select(device, at).distinct()
    before = F.col("previous")[at]
    gaps = in_order(heard, device, [at], [at]).where(F.col(at) - before >= shortest_ms).select(
        device, before.alias("silent_from"), F.col(at).alias("silent_to"))
    last = heard.groupBy(device).agg(F.max(at).alias("silent_from"))
    quiet = last.where(F.col("silent_from") <= heard.select(F.max(at)).scalar() - shortest_ms)
    return gaps.unionByName(quiet.select(device, "silent_from", F.lit(None).cast("long").alias("silent_to")))
