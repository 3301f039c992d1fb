"""Metric whitelist: which device may publish which metric, as of when.

Polls of the whitelist table fold into pairs (equipment, unique_id) that are
never removed. Each pair remembers the first poll time that held it, so one
state answers "was this pair listed at time t" for any t. The pairs are
gathered per device into a small map, and readings are masked with map lookups
on their own row: one equi-join on the device, no explode and no regrouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.lookup import broadcast_if_small


def whitelist_pairs(polls: DataFrame) -> DataFrame:
    """(equipment, unique_id, since_ms): every listed pair with the epoch-ms
    time of the first poll holding it. Blank or NULL parts are skipped."""
    valid = polls.where(F.col("equipment").isNotNull() & (F.col("equipment") != "")
                        & F.col("unique_id").isNotNull() & (F.col("unique_id") != ""))
    return valid.groupBy("equipment", "unique_id").agg(F.min(F.unix_millis("polled_at")).alias("since_ms"))


def device_allowances(polls: DataFrame) -> DataFrame:
    """Per device: ``allowed`` (unique_id -> since_ms) and ``listed_since``
    (first time the device had any pair). Bounded per device by its metric
    names, whatever the number of readings."""
    pairs = whitelist_pairs(polls)
    return pairs.groupBy("equipment").agg(
        F.map_from_entries(F.collect_list(F.struct("unique_id", "since_ms"))).alias("allowed"),
        F.min("since_ms").alias("listed_since"))


def prepared_allowances(polls: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Device allowances, persisted and broadcast when their listed pairs are
    proven few: the lookup side of ``join_allowances``, reusable while the
    polls are unchanged."""
    return broadcast_if_small(device_allowances(polls), max_broadcast_rows, weight=F.size("allowed"))


def join_allowances(records: DataFrame, polls: DataFrame | None, device_col: str = "device",
                    max_broadcast_rows: int | None = None, allowances: DataFrame | None = None) -> DataFrame:
    """Records of listed devices with their device's allowances (a semi-join
    that also brings the allow map along). ``allowances`` (from
    ``prepared_allowances``) skips rebuilding them from the polls."""
    allow = allowances if allowances is not None else prepared_allowances(polls, max_broadcast_rows)
    joined = records.join(allow, records[device_col] == allow["equipment"], "inner")
    return joined.drop("equipment")


def allowed_at(allowed: Column, unique_id: Column, at_ms: Column | None) -> Column:
    """True when (device, unique_id) was listed at ``at_ms`` (ever, when NULL)."""
    since = F.try_element_at(allowed, unique_id)
    if at_ms is None:
        return since.isNotNull()
    return F.coalesce(since <= at_ms, F.lit(False))


def mask_metrics(metric_map: Column, allowed: Column, at_ms: Column | None = None) -> Column:
    """Every metric value blanked to '' unless its upper-cased name is listed
    for the device; keys are kept, so masking twice changes nothing."""
    return F.transform_values(metric_map, lambda k, v: F.when(
        allowed_at(allowed, F.upper(k), at_ms), v).otherwise(F.lit("")))


def approved_points(metric_map: Column, allowed: Column, at_ms: Column | None = None) -> Column:
    """Listed unique ids among the record's upper-cased metric names, sorted."""
    names = F.transform(F.map_keys(metric_map), F.upper)
    return F.array_sort(F.array_distinct(F.filter(names, lambda u: allowed_at(allowed, u, at_ms))))


def listed_at(listed_since: Column, at_ms: Column | None) -> Column:
    """True when the device had any pair at ``at_ms`` (ever, when NULL)."""
    if at_ms is None:
        return listed_since.isNotNull()
    return listed_since <= at_ms
