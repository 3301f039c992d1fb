"""Job-level laws that SQL alone does not state."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from millrace.plans.alarm import detect_point_alarms_batch, refresh_alarm_period_store
from millrace.plans.ingest import project_machine_readings, quarantine_bad_items
from millrace.sources.tables import METER_BATCHES, read_table


def test_every_item_is_either_a_reading_or_quarantined(spark, odd):
    items = read_table(spark, odd, METER_BATCHES).select(F.explode("items").alias("i")).select("i.uuid")
    readings = project_machine_readings(spark, odd).select("uuid")
    rejected = quarantine_bad_items(spark, odd).select("uuid")
    assert Counter(r[0] for r in items.collect()) == (
        Counter(r[0] for r in readings.collect()) + Counter(r[0] for r in rejected.collect()))
    reasons = {r[0] for r in quarantine_bad_items(spark, odd).select("reason").distinct().collect()}
    assert reasons <= {"no_meters", "null_field"}


def test_period_store_keeps_other_fields_and_keys(spark, sf001):
    store = {(r["hash_key"], r["field"]): r["value"] for r in refresh_alarm_period_store(spark, sf001).collect()}
    exports = read_table(spark, sf001, "hash_exports")
    last = exports.agg(F.max("snapshot_id")).first()[0]
    before = {(r["hash_key"], r["field"]) for r in exports.where(F.col("snapshot_id") == last).collect()}
    assert before <= set(store)
    alarmed = {"alarm:" + r["ruleRowkey"] for r in detect_point_alarms_batch(spark, sf001).collect()}
    for key in alarmed:
        assert all((key, f) in store for f in ["UUID", "startTime", "endTime", "alarmSystem", "alarmId", "alarmIdName"])
