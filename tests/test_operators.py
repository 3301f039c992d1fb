"""Operators on small hand-built rows (made up for the tests), edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from millrace.operators.batches import explode_batches, project_readings, quarantined_items
from millrace.operators.rules import latest_rule_state, rule_intervals
from millrace.operators.standard import attribute_entries, latest_first, merged_metrics, wide_columns
from millrace.operators.whitelist import approved_points, device_allowances, mask_metrics
from millrace.operators.windows import window_start

UTC = dt.timezone.utc
ITEM = ("struct<uuid:string,timestamp:bigint,tags:struct<device_code:string>,metrics:struct<"
        "status:struct<machinestatus:int>,production:int,meters:array<struct<energy:struct<activeEnergy:double>>>>>")


def test_empty_batch_gives_no_rows_and_empty_meters_are_quarantined(spark):
    df = spark.createDataFrame(
        [(0, 1, dt.datetime(2026, 3, 2, tzinfo=UTC), []),
         (0, 2, dt.datetime(2026, 3, 2, tzinfo=UTC),
          [("u1", 1, ("D1",), ((1,), 5, [((2.5,),)])), ("u2", 2, ("D1",), ((1,), 5, []))])],
        f"topic_partition int, topic_offset long, broker_time timestamp, items array<{ITEM}>")
    items = explode_batches(df)
    assert items.count() == 2
    assert [r["uuid"] for r in project_readings(items).collect()] == ["u1"]
    assert [(r["uuid"], r["reason"], r["position"]) for r in quarantined_items(items).collect()] == [("u2", "no_meters", 1)]


def test_tags_beat_metrics_and_wide_columns(spark):
    df = spark.createDataFrame(
        [("u1", 1704067201000, {"op_code": "t", "device_code": "D1"}, {"process": {"op_code": "m", "x_y": "1"}})],
        "uuid string, timestamp long, tags map<string,string>, metrics map<string,map<string,string>>")
    entries = attribute_entries(F.col("uuid"), F.col("timestamp"), merged_metrics(F.col("metrics")), F.col("tags"))
    row = df.select(latest_first(entries).alias("a")).select(*wide_columns(F.col("a"), ["OPCODE", "XY", "TIMESTAMP", "PLANTCODE"])).first()
    assert row.asDict() == {"OPCODE": "t", "XY": "1", "TIMESTAMP": "2024-01-01 00:00:01", "PLANTCODE": ""}


def test_group_sorting_last_wins(spark):
    df = spark.createDataFrame([({"a": {"k": "1"}, "b": {"k": "2"}, "c": None},)], "m map<string,map<string,string>>")
    assert df.select(merged_metrics(F.col("m"))).first()[0] == {"k": "2"}


def test_listed_device_without_listed_metrics_keeps_keys_blank(spark):
    polls = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2, tzinfo=UTC), "EAM1", "RUNHOURS"), (1, dt.datetime(2026, 3, 2, tzinfo=UTC), "EAM2", "PRODUCTION"),
         (1, dt.datetime(2026, 3, 2, tzinfo=UTC), "", "X"), (1, dt.datetime(2026, 3, 2, tzinfo=UTC), None, None)],
        "poll_id int, polled_at timestamp, equipment string, unique_id string")
    allow = {r["equipment"]: r["allowed"] for r in device_allowances(polls).collect()}
    assert set(allow) == {"EAM1", "EAM2"}
    rows = spark.createDataFrame([("EAM1", {"activeEnergy": "5", "production": "7"}),
                                  ("EAM2", {"activeEnergy": "5", "production": "7"})], "d string, m map<string,string>")
    joined = rows.join(device_allowances(polls), rows["d"] == F.col("equipment"))
    once = joined.select("d", mask_metrics(F.col("m"), F.col("allowed")).alias("m"), "allowed")
    out = {r["d"]: (r["m"], r["p"]) for r in once.select(
        "d", "m", approved_points(F.col("m"), F.col("allowed")).alias("p")).collect()}
    assert out["EAM1"] == ({"activeEnergy": "", "production": ""}, [])
    assert out["EAM2"] == ({"activeEnergy": "", "production": "7"}, ["PRODUCTION"])
    twice = {r["d"]: r["m"] for r in once.select("d", mask_metrics(F.col("m"), F.col("allowed")).alias("m")).collect()}
    assert twice == {d: m for d, (m, _) in out.items()}


def test_window_boundaries(spark):
    df = spark.createDataFrame([(29_999,), (30_000,), (0,)], "ts long")
    assert [r[0] for r in df.select(window_start(F.col("ts"))).collect()] == [0, 30_000, 0]


def test_rule_state_keeps_deleted_rules_and_takes_changes(spark):
    t1 = dt.datetime(2026, 3, 2, 6, 0, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 2, 6, 5, tzinfo=UTC)
    cols = ("poll_id int, polled_at timestamp, point_id string, device_eam_code string, collection_point_code string, "
            "threshold double, alarm_level int, alarm_id string, alarm_name string, alarm_system string, "
            "updated_at timestamp")
    polls = spark.createDataFrame([
        (1, t1, "A", "E", "P", 10.0, 1, "a1", "n", "s", t1),
        (1, t1, "B", "E", "Q", 20.0, 1, "b1", "n", "s", t1),
        (2, t2, "A", "E", "P", 15.0, 2, "a1", "n", "s", t2),
    ], cols)
    state = {r["point_id"]: (r["threshold"], r["poll_id"], r["in_final_poll"]) for r in latest_rule_state(polls).collect()}
    assert state == {"A": (15.0, 2, True), "B": (20.0, 1, False)}
    intervals = sorted((r["point_id"], r["threshold"], r["valid_to"] is None) for r in rule_intervals(polls).collect())
    assert intervals == [("A", 10.0, False), ("A", 15.0, True), ("B", 20.0, True)]
