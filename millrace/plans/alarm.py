"""Alarm: point readings matched against polled alarm rules.

Point readings that are not clutch data are looked up by ``DEVICE|POINT``
against the rule state known when they arrived (every poll up to the reading's
broker time, deleted rules kept), and a reading whose value exceeds its rule's
threshold raises an alarm. Alarms are rendered as JSON text for the alarm
topic and the alarm table, and open ten-hour periods in the hash store.

The functions here are the batch forms; ``millrace.streaming.alarm`` runs the
same match per micro-batch and fans the alarms out to both sinks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import format_epoch_ms, parse_epoch_ms
from millrace.operators.points import alarm_candidates, flatten_points, not_clutch
from millrace.operators.rules import (
    ALARM_MODE,
    RULE_ATTRS,
    alarm_json,
    evaluate_alarms,
    key_rule_rows,
    latest_rule_state,
    match_final_rules,
    match_rules_as_of,
    match_rules_replacing,
    rule_changes,
    rule_changes_per_poll,
    rule_versions,
    state_per_poll,
    stringify_rows,
)
from millrace.operators.notices import epoch_seconds, notified_periods
from millrace.operators.periods import PERIOD_HOURS, STORE_KEY_PREFIX, alarm_periods, hash_snapshots, period_fields, upsert_store
from millrace.session import run_folder
from millrace.sources.tables import ALARM_RULE_POLLS, HASH_EXPORTS, POINT_READINGS, read_table

# Columns of a polled alarm-rule row, as the rule query returns them.
RULE_ROW_COLUMNS = ["point_id", "device_eam_code", "collection_point_code", "threshold", "alarm_level",
                    "alarm_id", "alarm_name", "alarm_system", "updated_at"]


def points_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POINT_READINGS)


def rule_polls_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ALARM_RULE_POLLS)


# ---------------------------------------------------------------- front half

def filter_clutch_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point readings without clutch data (collection point set under two characters)."""
    points = points_of(spark, data_dir)
    point_set = F.col("point")["collection_point_set"]
    return points.where(not_clutch(point_set)).select("uuid", point_set.alias("collection_point_set"))


def flatten_point_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point message flattened to bare leaf names."""
    return flatten_points(points_of(spark, data_dir))


def alarm_candidate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-clutch readings with their rule lookup key."""
    return alarm_candidates(points_of(spark, data_dir)).select(
        "uuid", "device_eam_code", "collection_point_code", "value", "rule_key")


# ---------------------------------------------------------------- rule table

def poll_rule_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled rule row as a map of upper-case column label to text."""
    return stringify_rows(rule_polls_of(spark, data_dir), RULE_ROW_COLUMNS, keep=["poll_id"])


def key_alarm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled rule row keyed by its POINT_ID."""
    polls = rule_polls_of(spark, data_dir)
    return polls.select("poll_id", key_rule_rows(polls, ALARM_MODE).alias("rule_key"), "alarm_id", "threshold")


def latest_alarm_rule_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule state after all polls: latest version per point_id, deleted rules kept."""
    state = latest_rule_state(rule_polls_of(spark, data_dir))
    return state.select("point_id", "poll_id", *RULE_ATTRS, "in_final_poll")


def alarm_rule_state_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: rules known, added, changed and retained after deletion."""
    polls = rule_polls_of(spark, data_dir)
    presence = rule_versions(polls).select("point_id", "poll_id")
    return state_per_poll(presence, ["point_id"], polls, rule_changes_per_poll(polls)).select(
        "poll_id", "known", "added", "changed", "stale")


def alarm_rule_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a rule's threshold, level or name, with the poll it took effect in."""
    names = {"threshold": "threshold", "alarm_level": "level", "alarm_name": "name"}
    changes = rule_changes(rule_polls_of(spark, data_dir), list(names))
    return changes.select("point_id", "poll_id", *[
        F.col(prefix + attr).alias(f"{age}_{name}") for attr, name in names.items() for prefix, age in (("prev_", "old"), ("", "new"))])


# ---------------------------------------------------------------- matching and alarms

def match_point_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates matched to the final rule state; readings without a rule drop out."""
    matched = match_final_rules(alarm_candidates(points_of(spark, data_dir)), rule_polls_of(spark, data_dir))
    return matched.select("uuid", "rule_key", "alarm_id", "threshold", "value")


def evaluate_threshold_alarms(spark: SparkSession, data_dir: str, condition: Column | None = None) -> DataFrame:
    """Alarms of readings above their (final) rule's threshold, as JSON text."""
    matched = match_final_rules(alarm_candidates(points_of(spark, data_dir)), rule_polls_of(spark, data_dir))
    alarms = evaluate_alarms(matched, condition)
    return alarms.select("recordId", alarm_json(alarms).alias("alarm_text"))


def point_alarms(points: DataFrame, polls: DataFrame | None, condition: Column | None = None,
                 replace_on_refresh: bool = False, intervals: DataFrame | None = None) -> DataFrame:
    """Alarms of the Alarm job: each reading against the rules known at its
    arrival (every poll so far, deleted rules kept), or with
    ``replace_on_refresh`` only against the latest poll's rules. ``intervals``
    reuses prepared rule intervals."""
    candidates = alarm_candidates(points)
    if replace_on_refresh:
        matched = match_rules_replacing(candidates, polls)
    else:
        matched = match_rules_as_of(candidates, polls, intervals=intervals)
    return evaluate_alarms(matched, condition)


def detect_point_alarms_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_alarms(points_of(spark, data_dir), rule_polls_of(spark, data_dir))


def alarm_rules_replace_on_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms where each poll replaces the rule set: deleted rules stop matching."""
    matched = match_rules_replacing(alarm_candidates(points_of(spark, data_dir)), rule_polls_of(spark, data_dir))
    alarmed = matched.where(F.col("value").isNotNull() & F.col("threshold").isNotNull()
                            & (F.col("value") > F.col("threshold")))
    first = alarmed.groupBy("uuid").agg(F.min_by(F.struct("point_id", "alarm_id", "poll_id"),
                                                 F.struct("broker_time", "poll_id")).alias("a"))
    return first.select(F.col("uuid").alias("recordId"), F.col("a")["point_id"].alias("ruleRowkey"),
                        F.col("a")["alarm_id"].alias("alarmId"), F.col("a")["poll_id"].alias("poll_id"))


def alarm_rules_per_microbatch(spark: SparkSession, data_dir: str, interval_minutes: int = 1) -> DataFrame:
    """Alarms when the rule table is re-read once per micro-batch.

    The topic is replayed in micro-batches of ``interval_minutes`` of broker
    time; each batch reads the rules as they stand at the batch's end, so a
    reading near a poll may see the next poll's rules. Output: one row per
    alarming reading with the micro-batch it fell in and the poll its rule came
    from.
    """
    interval_ms = interval_minutes * 60_000
    candidates = alarm_candidates(points_of(spark, data_dir))
    batch_ms = F.unix_millis("broker_time") - F.pmod(F.unix_millis("broker_time"), F.lit(interval_ms))
    timed = candidates.withColumn("micro_batch", (batch_ms / interval_ms).cast("long")).withColumn(
        "batch_read_at", F.timestamp_millis(batch_ms + interval_ms))
    matched = match_rules_as_of(timed, rule_polls_of(spark, data_dir), time_col="batch_read_at")
    alarmed = matched.where(F.col("value").isNotNull() & F.col("threshold").isNotNull()
                            & (F.col("value") > F.col("threshold")))
    first = alarmed.groupBy("uuid").agg(F.min_by(F.struct("point_id", "alarm_id", "poll_id", "micro_batch"),
                                                 F.struct("broker_time", "micro_batch")).alias("a"))
    return first.select(F.col("uuid").alias("recordId"), F.col("a")["point_id"].alias("ruleRowkey"),
                        F.col("a")["alarm_id"].alias("alarmId"), F.col("a")["poll_id"].alias("poll_id"),
                        F.col("a")["micro_batch"].alias("micro_batch"))


# ---------------------------------------------------------------- periods and the hash store

def read_hash_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hash-store key of each snapshot with all its fields."""
    return hash_snapshots(read_table(spark, data_dir, HASH_EXPORTS)).select(
        "snapshot_id", "hash_key", "taken_at", "field_count", "fields")


def alarm_periods_from_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-hour alarm periods of the Alarm job's alarms."""
    return alarm_periods(detect_point_alarms_batch(spark, data_dir))


def notify_new_alarm_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms to notify: those whose rule has no ten-hour period open, each with the period it opens.

    Periods open at the start are those of the hash store's first snapshot.
    """
    exports = read_table(spark, data_dir, HASH_EXPORTS)
    first = exports.where(F.col("snapshot_id") == exports.select(F.min("snapshot_id")).scalar())
    known = period_fields(first, ["endTime"]).select(F.col("hash_key").alias("rule"), epoch_seconds(parse_epoch_ms(F.col("endTime"))).alias("end"))
    alarms = detect_point_alarms_batch(spark, data_dir).select(
        F.concat(F.lit(STORE_KEY_PREFIX), "ruleRowkey").alias("rule"), F.col("recordId").alias("record"),
        epoch_seconds(parse_epoch_ms(F.col("alarmTime"))).alias("second"))
    length = PERIOD_HOURS * 3600
    return notified_periods(alarms, known, length).select(
        F.col("rule").alias("hash_key"), F.col("record").alias("UUID"), format_epoch_ms(F.col("second") * 1000).alias("startTime"),
        format_epoch_ms((F.col("second") + length) * 1000).alias("endTime"), "silenced")


def refresh_alarm_period_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest period per key into the latest store snapshot, field by
    field, store the result as a new snapshot and return it as read back."""
    exports = read_table(spark, data_dir, HASH_EXPORTS)
    latest = exports.select(F.max("snapshot_id")).scalar()
    store = exports.where(F.col("snapshot_id") == latest).select("hash_key", "field", "value").distinct()
    updated = upsert_store(store, alarm_periods(detect_point_alarms_batch(spark, data_dir)))
    folder = f"{run_folder(spark, 'period-store')}/store"
    updated.write.parquet(folder)
    return spark.read.parquet(folder)
