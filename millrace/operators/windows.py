"""Event time: tumbling windows, arrival-order lateness and in-window ordering.

Readings are grouped per device into 30-second windows aligned to the epoch.
A watermark with 10 seconds of allowed disorder closes a window once a reading
10 seconds past its end has arrived; readings for a closed window are late.

Everything here is written for hot keys. The arrival-order running maximum
is computed on arrival keys alone (copies combined map-side by a grouped
aggregate) with a range-partitioned scan, so no single task sees more than its
share of the arrivals, and joined back to the readings in one shuffle.
In-window numbering is a running count over the same kind of range scan, so a
hot device window, even a burst of equal timestamps, is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.lookup import broadcast_if_small
from millrace.session import checkpoint_root, range_partitions

# Tumbling window length and allowed disorder of the watermark, in ms.
WINDOW_MS = 30_000
DISORDER_MS = 10_000

# Width of the arrival slots that settle most readings' lateness, in ms.
SLOT_MS = 5_000

ARRIVAL = ["received_at", "uuid"]
COPIES = "copies"


def window_start(ts: Column, length_ms: int = WINDOW_MS) -> Column:
    """Epoch-aligned start of the half-open window holding ``ts`` (ms)."""
    return ts - F.pmod(ts, F.lit(length_ms))


def window_close(ts: Column, length_ms: int = WINDOW_MS, disorder_ms: int = DISORDER_MS) -> Column:
    """Time (ms) the highest arrived timestamp must reach for the window to close."""
    return window_start(ts, length_ms) + F.lit(length_ms + disorder_ms)


def null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    """Equality of ``cols`` between two aliased sides, NULL matching NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def collapse_copies(df: DataFrame, key_cols: list[str], count_col: str = COPIES) -> DataFrame:
    """One row per distinct key with the number of copies. Rows equal in the
    key must be equal everywhere; the aggregate combines them map-side."""
    others = [c for c in df.columns if c not in key_cols]
    agg = df.groupBy(*key_cols).agg(F.any_value(F.struct(*others)).alias("_row"),
                                    F.count(F.lit(1)).alias(count_col))
    return agg.select(*key_cols, *[F.col("_row")[c].alias(c) for c in others], count_col)


def exclusive_prefix(df: DataFrame, order_cols: list[str], value_col: str, out_col: str,
                     how: str = "max", ranges: int | None = None) -> DataFrame:
    """Adds ``out_col``: the ``how`` ("max" or "sum") of ``value_col`` over all
    rows strictly earlier in ``order_cols`` order (NULL for the first row).
    Rows must be distinct in ``order_cols``.

    Rows are range-partitioned by the order (checkpointed so the ranges stay
    fixed between the two passes below), scanned per range, and each range
    starts from the aggregate of the ranges before it: a small table with one
    row per range. A hot key or group is split across ranges like any other.
    """
    agg = {"max": F.max, "sum": F.sum}[how]
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or range_partitions(spark)
    ranged = (df.repartitionByRange(n, *order_cols)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint(eager=True))
    per_range = ranged.groupBy("_range").agg(agg(value_col).alias("_range_total"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = per_range.select("_range", agg("_range_total").over(earlier_ranges).alias("_before_range"))
    earlier_rows = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before_local", agg(value_col).over(earlier_rows))
    out = local.join(F.broadcast(before), "_range")
    if how == "max":
        combined = F.greatest("_before_local", "_before_range")
    else:
        both_null = F.col("_before_local").isNull() & F.col("_before_range").isNull()
        combined = F.when(~both_null, F.coalesce("_before_local", F.lit(0)) + F.coalesce("_before_range", F.lit(0)))
    return out.withColumn(out_col, combined).drop("_range", "_before_local", "_before_range")


def prior_high_water(df: DataFrame, order_cols: list[str], value_col: str,
                     out_col: str = "prior_max", ranges: int | None = None) -> DataFrame:
    """Adds the largest ``value_col`` among rows strictly earlier in
    ``order_cols`` order (NULL for the first row). Keys must be distinct."""
    return exclusive_prefix(df, order_cols, value_col, out_col, "max", ranges)


def mark_late(readings: DataFrame, ts_col: str = "timestamp", arrival: list[str] | None = None,
              carried_max: Column | None = None) -> DataFrame:
    """Adds ``prior_max`` (largest timestamp that arrived strictly earlier),
    ``window_start_ms`` and ``late`` to every reading, copies included.

    A reading is late when its window's close (start + 40 s) is at or behind
    ``prior_max``: the watermark, 10 s behind the highest timestamp seen, has
    passed the window's end. Copies share an arrival key and arrive together.
    The running maximum is computed on the arrival keys alone (copies combined
    map-side), then joined back, so the readings themselves are shuffled once.
    ``carried_max`` adds a high-water mark from earlier input, as a stream
    carries it between micro-batches.
    """
    arrival = arrival or ARRIVAL
    keys = readings.groupBy(*arrival).agg(F.max(ts_col).alias("_arrival_max"))
    prior = prior_high_water(keys, arrival, "_arrival_max").drop("_arrival_max")
    if carried_max is not None:
        prior = prior.withColumn("prior_max", F.greatest(F.col("prior_max"), carried_max))
    marked = readings.join(prior, arrival, "inner")
    close = window_close(F.col(ts_col))
    return marked.select(
        "*", window_start(F.col(ts_col)).alias("window_start_ms"),
        (F.col("prior_max").isNotNull() & (close <= F.col("prior_max"))).alias("late"))


def flag_late(readings: DataFrame, ts_col: str = "timestamp", carried_max: Column | None = None) -> DataFrame:
    """Adds ``window_start_ms``, ``late`` and, for late readings, ``prior_max``, as ``mark_late`` does.

    The highest timestamp of every few seconds of arrival makes a small table.
    A window that closes after the highest timestamp up to the end of a
    reading's own slot was open when the reading arrived. That settles almost
    all readings where they are; only the doubtful ones are shuffled, to meet
    the exact running maximum. It is found among doubtful readings and those
    ahead of all earlier slots, as no other can raise it.
    """
    carried = F.lit(None).cast("long") if carried_max is None else carried_max
    slot = F.floor(F.unix_millis(ARRIVAL[0]) / SLOT_MS)
    tops = readings.groupBy(slot.alias("_slot")).agg(F.max(ts_col).alias("_top"))
    in_time = Window.orderBy("_slot")
    slots = tops.select("_slot", F.greatest(F.max("_top").over(in_time.rowsBetween(Window.unboundedPreceding, -1)), carried).alias("_before"),
                        F.greatest(F.max("_top").over(in_time.rowsBetween(Window.unboundedPreceding, 0)), carried).alias("_through"))
    timed = readings.withColumn("_slot", slot).join(broadcast_if_small(slots), "_slot").drop("_slot")
    ts, doubtful = F.col(ts_col), window_close(F.col(ts_col)) <= F.col("_through")
    ahead = F.col("_before").isNull() | (ts > F.col("_before"))
    keys = timed.where(doubtful | ahead).groupBy(*ARRIVAL).agg(F.max(ts_col).alias("_arrival_max"))
    prior = prior_high_water(keys, ARRIVAL, "_arrival_max").drop("_arrival_max")
    exact = F.greatest(F.col("prior_max"), F.col("_before"))
    late = F.coalesce(window_close(ts) <= exact, F.lit(False))
    settled = timed.where(~doubtful).select(*readings.columns, F.lit(None).cast("long").alias("prior_max"), F.lit(False).alias("late"))
    checked = timed.where(doubtful).join(prior, ARRIVAL).select(*readings.columns, F.when(late, exact).alias("prior_max"), late.alias("late"))
    return settled.unionByName(checked).withColumn("window_start_ms", window_start(ts))


def number_in_windows(df: DataFrame, group_cols: list[str], ts_col: str = "timestamp",
                      tie_col: str = "uuid", count_col: str = COPIES) -> DataFrame:
    """Adds ``seq_start``: rows of the group ordered before this one (by
    ``ts_col`` then ``tie_col``), counting copies. Rows must be distinct in
    (group, ts, tie); ``count_col`` holds their multiplicity.

    A running count over the global order (group, ts, tie), computed as a
    range-partitioned scan, minus the count at the group's first row (a grouped
    minimum, combined map-side). No group, however hot, is numbered in one task.
    """
    order = [*group_cols, ts_col, tie_col]
    counted = exclusive_prefix(df, order, count_col, "_before", "sum")
    counted = counted.withColumn("_before", F.coalesce(F.col("_before"), F.lit(0)))
    starts = counted.groupBy(*group_cols).agg(F.min("_before").alias("_group_start"))
    joined = counted.alias("_w").join(starts.alias("_g"), null_safe_on("_w", "_g", group_cols), "inner")
    joined = joined.select(*[F.col(f"_w.{c}") for c in counted.columns], F.col("_g._group_start"))
    return (joined.withColumn("seq_start", (F.col("_before") - F.col("_group_start")).cast("long"))
            .drop("_before", "_group_start"))


def expand_with_seq(df: DataFrame, count_col: str = COPIES) -> DataFrame:
    """One row per copy with ``seq`` = seq_start + 1 .. seq_start + copies."""
    seq = F.explode(F.sequence(F.col("seq_start") + 1, F.col("seq_start") + F.col(count_col)))
    return df.withColumn("seq", seq).withColumn("seq", F.col("seq").cast("int")).drop("seq_start", count_col)


def ordered_windows(readings: DataFrame, group_cols: list[str], ts_col: str = "timestamp",
                    tie_col: str = "uuid", count_col: str | None = None) -> DataFrame:
    """Every reading with ``seq`` (1..) in its group ordered by ts then tie.
    Copies of one reading take consecutive numbers."""
    if count_col is None:
        keyed = collapse_copies(readings, [*group_cols, ts_col, tie_col])
    else:
        others = [c for c in readings.columns if c not in (*group_cols, ts_col, tie_col, count_col)]
        aggs = [F.sum(count_col).alias(COPIES)]
        if others:
            aggs.append(F.any_value(F.struct(*others)).alias("_row"))
        agg = readings.groupBy(*group_cols, ts_col, tie_col).agg(*aggs)
        keyed = agg.select(*group_cols, ts_col, tie_col, *[F.col("_row")[c].alias(c) for c in others], COPIES)
    return expand_with_seq(number_in_windows(keyed, group_cols, ts_col, tie_col))
