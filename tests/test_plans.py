"""Physical plans: pruned scans, pushed filters, size-checked broadcasts, no
nested-loop joins over readings, and no Python in the hot path."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from millrace.plans import alarm, column_jobs, ingest, standardize
from millrace.sources.tables import METER_BATCHES, read_table


def plan_of(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (.*)", plan)


def test_scans_read_only_used_columns(spark, sf0001, capsys):
    plan = plan_of(column_jobs.salted_row_keys(spark, sf0001), capsys)
    schemas = read_schemas(plan)
    assert schemas and all("metrics" not in s for s in schemas)
    plan = plan_of(column_jobs.feature_salted_row_keys(spark, sf0001), capsys)
    assert all("samples" not in s and "broker_time" not in s for s in read_schemas(plan))


def test_time_cut_is_pushed_to_the_scan(spark, sf0001, capsys):
    batches = read_table(spark, sf0001, METER_BATCHES)
    cut = batches.where(F.col("broker_time") >= F.lit("2026-03-02 06:30:00").cast("timestamp"))
    plan = plan_of(cut.select("topic_offset"), capsys)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(broker_time", plan)


def test_rule_state_is_broadcast_after_its_size_check(spark, sf0001, capsys):
    plan = plan_of(alarm.detect_point_alarms_batch(spark, sf0001), capsys)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_over_the_limit_the_join_stays_a_shuffle_join(spark, sf0001, capsys):
    spark.conf.set("millrace.broadcast.maxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(standardize.whitelisted_device_rows(spark, sf0001), capsys)
    finally:
        spark.conf.unset("millrace.broadcast.maxRows")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan


def test_poll_lookup_has_one_single_row_nested_loop_at_most(spark, sf0001, capsys):
    plan = plan_of(alarm.alarm_rules_replace_on_refresh(spark, sf0001), capsys)
    assert len(set(re.findall(r"\((\d+)\) BroadcastNestedLoopJoin", plan))) <= 1
    assert "CartesianProduct" not in plan


def test_no_python_in_the_standardize_and_ingest_plans(spark, sf0001, capsys):
    for df in [standardize.whitelisted_wide_rows_batch(spark, sf0001),
               standardize.late_rows_by_watermark(spark, sf0001),
               ingest.project_machine_readings(spark, sf0001),
               alarm.detect_point_alarms_batch(spark, sf0001)]:
        plan = plan_of(df, capsys)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapIn" not in plan


def test_latest_per_key_is_an_aggregate_not_a_window(spark, sf0001, capsys):
    plan = plan_of(alarm.latest_alarm_rule_state(spark, sf0001), capsys)
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    plan = plan_of(ingest.ingest_readings_batch(read_table(spark, sf0001, METER_BATCHES)), capsys)
    assert "Window" not in plan
