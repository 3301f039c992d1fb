"""Polled rule tables: stringify, key, fold into replicated state, match, alarm.

Rules arrive as whole-table polls. The state keeps the latest version of every
key ever seen: a rule deleted at the source stays active (upsert-only). Each
poll holds a key at most a few times, and the number of polls a key appears in
grows with time, not with the readings, so per-key windows here stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import WALL_CLOCK, WALL_CLOCK_MS, format_epoch_ms
from millrace.operators.lookup import broadcast_if_small

# Keying modes of polled rows.
WHITELIST_MODE = "whiteList"
NAMED_RULE_MODE = "rule"
ALARM_MODE = "alarm"

# Attributes of an alarm rule version, compared to detect changes.
RULE_ATTRS = ["threshold", "alarm_level", "alarm_id", "alarm_name", "alarm_system"]
RULE_COLUMNS = ["device_eam_code", "collection_point_code", *RULE_ATTRS, "updated_at"]

# Alarm fields, in the order the alarm entity declares them.
ALARM_FIELDS = ["ruleRowkey", "recordId", "alarmSystem", "alarmTime", "keycode",
                "alarmId", "alarmIdName", "alarmLevel", "currentValue"]


# ---------------------------------------------------------------- stringify

def as_text(col: Column, dtype: str) -> Column:
    """Any polled value as text: timestamps with milliseconds in UTC, numbers in
    their shortest round-trip form, strings as they are."""
    if dtype == "timestamp":
        return format_epoch_ms(F.unix_millis(col), WALL_CLOCK_MS)
    return col.cast("string")


def stringify_rows(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Every listed column as text in ``attrs``, keyed by its upper-case label; NULL -> ''."""
    types = dict(df.dtypes)
    entries = []
    for c in columns:
        entries += [F.lit(c.upper()), F.coalesce(as_text(F.col(c), types[c]), F.lit(""))]
    return df.select(*[F.col(k) for k in keep or []], F.create_map(*entries).alias("attrs"))


# ---------------------------------------------------------------- keying

def text_or_empty(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def key_rule_rows(df: DataFrame, mode: str) -> Column:
    """The visible key of a polled row in ``mode``.

    whiteList: ``whiteList:EQUIPMENT:UNIQUE_ID``; rule:
    ``rule:EQUIPMENT:UNIQUE_ID:NAME``; alarm: the ``POINT_ID``. Parts read NULL
    as ''. Joins use the separate columns, never a split of this text.
    """
    if mode == WHITELIST_MODE:
        return F.concat_ws(":", F.lit(WHITELIST_MODE), text_or_empty("equipment"), text_or_empty("unique_id"))
    if mode == NAMED_RULE_MODE:
        return F.concat_ws(":", F.lit(NAMED_RULE_MODE), text_or_empty("equipment"),
                           text_or_empty("unique_id"), text_or_empty("name"))
    if mode == ALARM_MODE:
        return text_or_empty("point_id")
    raise ValueError(f"unknown keying mode {mode!r}")


# ---------------------------------------------------------------- alarm rule state

def final_poll_id(polls: DataFrame) -> Column:
    """The table's highest poll_id, as a scalar subquery."""
    return polls.select(F.max("poll_id")).scalar()


def rule_versions(polls: DataFrame) -> DataFrame:
    """Each key's version in each poll holding it: the latest ``updated_at``,
    then the greatest ``alarm_id``. NULL point ids are skipped."""
    order = F.struct("updated_at", "alarm_id", *RULE_ATTRS)
    return (polls.where(F.col("point_id").isNotNull())
            .groupBy("point_id", "poll_id")
            .agg(F.max("polled_at").alias("polled_at"),
                 F.max_by(F.struct(*RULE_COLUMNS), order).alias("v"))
            .select("point_id", "poll_id", "polled_at", *[F.col("v")[c].alias(c) for c in RULE_COLUMNS]))


def latest_rule_state(polls: DataFrame) -> DataFrame:
    """Rule state after all polls: per point_id the version from the highest
    poll holding it, flagged with whether the final poll still holds it."""
    versions = rule_versions(polls)
    latest = versions.groupBy("point_id").agg(
        F.max_by(F.struct("poll_id", *RULE_COLUMNS), F.col("poll_id")).alias("v"))
    return latest.select(
        "point_id", *[F.col("v")[c].alias(c) for c in ["poll_id", *RULE_COLUMNS]],
        (F.col("v")["poll_id"] == final_poll_id(polls)).alias("in_final_poll"))


def attrs_differ(cols: list[str], prev_prefix: str) -> Column:
    """True when any attribute differs from its previous value; NULL equals NULL."""
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(prev_prefix + c))
    return ~same


def rule_changes(polls: DataFrame, attrs: list[str]) -> DataFrame:
    """Rule versions whose ``attrs`` differ from the rule's version in the last
    poll before that held it (``prev_`` columns). A first version is no change."""
    by_key = Window.partitionBy("point_id").orderBy("poll_id")
    compared = rule_versions(polls).select(
        "point_id", "poll_id", *attrs, *[F.lag(c).over(by_key).alias("prev_" + c) for c in attrs],
        F.lag("poll_id").over(by_key).alias("prev_poll"))
    return compared.where(F.col("prev_poll").isNotNull() & attrs_differ(attrs, "prev_"))


def rule_intervals(polls: DataFrame) -> DataFrame:
    """Validity intervals of every rule version: [valid_from, valid_to) in poll
    time, ``valid_to`` NULL for the version still in force.

    Consecutive polls with the same attributes collapse into one interval, so
    an as-of lookup meets one or two intervals per key instead of one per poll.
    """
    versions = rule_versions(polls)
    by_key = Window.partitionBy("point_id").orderBy("poll_id")
    compared = versions.select(
        "*", *[F.lag(c).over(by_key).alias("prev_" + c) for c in RULE_ATTRS],
        F.lag("poll_id").over(by_key).alias("prev_poll"))
    changes = compared.where(F.col("prev_poll").isNull() | attrs_differ(RULE_ATTRS, "prev_"))
    return changes.select(
        "point_id", "poll_id", *RULE_ATTRS,
        F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(by_key).alias("valid_to"))


def poll_intervals(polls: DataFrame) -> DataFrame:
    """Each poll's time span [polled_at, next poll's polled_at). One row per
    poll, so the table is bounded by the polling schedule."""
    times = polls.groupBy("poll_id").agg(F.max("polled_at").alias("valid_from"))
    return times.select("poll_id", "valid_from",
                        F.lead("valid_from").over(Window.orderBy("poll_id")).alias("valid_to"))


def in_interval(t: Column, start: Column, end: Column) -> Column:
    return (t >= start) & (end.isNull() | (t < end))


def prepared_intervals(polls: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Rule validity intervals, persisted and broadcast when proven small: the
    lookup side of ``match_rules_as_of``, reusable while the polls are unchanged."""
    return broadcast_if_small(rule_intervals(polls), max_broadcast_rows)


def match_rules_as_of(candidates: DataFrame, polls: DataFrame | None, time_col: str = "broker_time",
                      max_broadcast_rows: int | None = None, intervals: DataFrame | None = None) -> DataFrame:
    """Each candidate with the rule known at its ``time_col``: the version of
    its key from the latest poll at or before that time that holds the key.

    An equi-join on the key with a range condition; each reading meets exactly
    one interval of its key. ``intervals`` (from ``prepared_intervals``) skips
    rebuilding them from the polls.
    """
    if intervals is None:
        intervals = prepared_intervals(polls, max_broadcast_rows)
    intervals = intervals.alias("r")
    c = candidates.alias("c")
    cond = (F.col("c.rule_key") == F.col("r.point_id")) & in_interval(
        F.col(f"c.{time_col}"), F.col("r.valid_from"), F.col("r.valid_to"))
    return c.join(intervals, cond, "inner").select("c.*", "r.point_id", "r.poll_id", *[F.col("r." + a) for a in RULE_ATTRS])


# Width of the time buckets that turn the poll-span lookup into an equi-join.
POLL_BUCKET_MS = 3_600_000


def assign_polls(candidates: DataFrame, polls: DataFrame, time_col: str = "broker_time",
                 bucket_ms: int = POLL_BUCKET_MS, max_broadcast_rows: int | None = None) -> DataFrame:
    """Adds ``_poll``: the latest poll at or before ``time_col``; rows before the
    first poll are dropped.

    Closed poll spans are exploded into the hour buckets they overlap and
    equi-joined on the reading's bucket, then filtered by the exact span; the
    one open span (the last poll) is a single row. No nested-loop join over
    all readings and polls.
    """
    spans = poll_intervals(polls)
    t_ms = F.unix_millis(F.col(time_col))
    closed = spans.where(F.col("valid_to").isNotNull()).select(
        "poll_id", "valid_from", "valid_to",
        F.explode(F.sequence(F.floor(F.unix_millis("valid_from") / bucket_ms),
                             F.floor((F.unix_millis("valid_to") - 1) / bucket_ms))).alias("_bucket"))
    closed = broadcast_if_small(closed, max_broadcast_rows).alias("p")
    keyed = candidates.withColumn("_bucket", F.floor(t_ms / bucket_ms)).alias("c")
    cond = (F.col("c._bucket") == F.col("p._bucket")) & in_interval(
        F.col(f"c.{time_col}"), F.col("p.valid_from"), F.col("p.valid_to"))
    in_closed = keyed.join(closed, cond, "inner").select("c.*", F.col("p.poll_id").alias("_poll")).drop("_bucket")
    last = F.broadcast(spans.where(F.col("valid_to").isNull()).select("poll_id", "valid_from")).alias("l")
    in_last = candidates.alias("c").join(last, F.col(f"c.{time_col}") >= F.col("l.valid_from"), "inner").select(
        "c.*", F.col("l.poll_id").alias("_poll"))
    return in_closed.unionByName(in_last)


def match_rules_replacing(candidates: DataFrame, polls: DataFrame, time_col: str = "broker_time",
                          max_broadcast_rows: int | None = None) -> DataFrame:
    """Each candidate with its key's rule in the latest poll at or before
    ``time_col`` only: a rule missing from that poll is unknown."""
    timed = assign_polls(candidates, polls, time_col, max_broadcast_rows=max_broadcast_rows)
    versions = broadcast_if_small(rule_versions(polls), max_broadcast_rows).alias("v")
    t = timed.alias("t")
    cond = (F.col("t.rule_key") == F.col("v.point_id")) & (F.col("t._poll") == F.col("v.poll_id"))
    return t.join(versions, cond, "inner").select(
        *[F.col("t." + n) for n in candidates.columns], "v.point_id", "v.poll_id",
        *[F.col("v." + a) for a in RULE_ATTRS])


def match_final_rules(candidates: DataFrame, polls: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Each candidate with its key's rule in the state after all polls."""
    state = latest_rule_state(polls).select("point_id", "poll_id", *RULE_ATTRS)
    state = broadcast_if_small(state, max_broadcast_rows)
    return candidates.join(state, candidates["rule_key"] == state["point_id"], "inner")


# ---------------------------------------------------------------- alarms

def exceeds_threshold() -> Column:
    """The default alarm condition: value above threshold, both present."""
    return (F.col("value").isNotNull() & F.col("threshold").isNotNull()
            & (F.col("value") > F.col("threshold")))


def alarm_columns() -> list[Column]:
    """The nine alarm fields from a matched reading, all text."""
    return [
        F.col("point_id").alias("ruleRowkey"),
        F.col("uuid").alias("recordId"),
        F.col("alarm_system").alias("alarmSystem"),
        format_epoch_ms(F.col("timestamp"), WALL_CLOCK).alias("alarmTime"),
        F.col("collection_point_code").alias("keycode"),
        F.col("alarm_id").alias("alarmId"),
        F.coalesce(F.col("alarm_name"), F.lit("")).alias("alarmIdName"),
        F.col("alarm_level").cast("string").alias("alarmLevel"),
        F.format_string("%.3f", F.col("value")).alias("currentValue"),
    ]


def evaluate_alarms(matched: DataFrame, condition: Column | None = None) -> DataFrame:
    """Alarms of matched readings under ``condition`` (default: value above
    threshold), one per reading uuid: its earliest arrival wins."""
    cond = exceeds_threshold() if condition is None else condition
    alarms = matched.where(cond).select("broker_time", *alarm_columns())
    payload = F.struct(*ALARM_FIELDS)
    first = alarms.groupBy("recordId").agg(F.min_by(payload, F.struct("broker_time", *ALARM_FIELDS)).alias("a"))
    return first.select(*[F.col("a")[f].alias(f) for f in ALARM_FIELDS])


def alarm_json(alarms: DataFrame) -> Column:
    """The alarm as compact JSON text with all nine fields in entity order
    (a missing value is written as null, never left out)."""
    return F.to_json(F.struct(*[F.col(f) for f in ALARM_FIELDS]), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- state per poll

def whitelist_keys(polls: DataFrame) -> DataFrame:
    """(equipment, unique_id, poll_id), once each, blank keys skipped."""
    valid = polls.where(F.col("equipment").isNotNull() & (F.col("equipment") != "")
                        & F.col("unique_id").isNotNull() & (F.col("unique_id") != ""))
    return valid.select("equipment", "unique_id", "poll_id").distinct()


def state_per_poll(presence: DataFrame, key_cols: list[str], all_polls: DataFrame,
                   changed: DataFrame | None = None) -> DataFrame:
    """Counts per poll of an upsert-only state built from ``presence``
    (one row per key and poll holding it).

    known: keys seen up to the poll; added: keys first seen in it; stale:
    known keys the poll lacks. Works on per-poll counts only, so it does not
    matter how many keys there are.
    """
    first = presence.groupBy(*key_cols).agg(F.min("poll_id").alias("poll_id"))
    added = first.groupBy("poll_id").agg(F.count(F.lit(1)).alias("added"))
    present = presence.groupBy("poll_id").agg(F.count(F.lit(1)).alias("present"))
    polls = all_polls.select("poll_id").distinct()
    per_poll = polls.join(added, "poll_id", "left").join(present, "poll_id", "left")
    if changed is not None:
        per_poll = per_poll.join(changed, "poll_id", "left")
    running = Window.orderBy("poll_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.sum(F.coalesce(F.col("added"), F.lit(0))).over(running)
    out = per_poll.select(
        "poll_id", known.cast("long").alias("known"),
        F.coalesce(F.col("added"), F.lit(0)).cast("long").alias("added"),
        *([F.coalesce(F.col("changed"), F.lit(0)).cast("long").alias("changed")] if changed is not None else []),
        F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"))
    return out.select("*", (F.col("known") - F.col("present")).alias("stale")).drop("present")


def rule_changes_per_poll(polls: DataFrame) -> DataFrame:
    """Per poll, keys present in it and in the state before it whose attributes changed."""
    return rule_changes(polls, RULE_ATTRS).groupBy("poll_id").agg(F.count(F.lit(1)).alias("changed"))
