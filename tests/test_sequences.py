"""Machine states, counters and notices against plain loops, on rows made up for the tests."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace.operators import notices
from millrace.operators.notices import notified_periods
from millrace.operators.sequences import counter_use, in_order, state_runs
from millrace.plans.ingest import machine_state_timeline, widen_batches_by_schema
from millrace.sources.tables import METER_BATCHES, read_table

SCHEMA = "device string, at int, id string, state string, energy double"


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """One device sends most readings; states come in bursts; counters are reset now and then."""
    pick, rows, energy = random.Random(5), [], defaultdict(float)
    for i in range(3000):
        device = pick.choice(["hot"] * 8 + ["a", "b", None])
        energy[device] = 0.0 if pick.random() < 0.02 else energy[device] + pick.randint(0, 5)
        broken = pick.random() < 0.02
        rows.append((device, i // 3, f"{i:05d}", pick.choice("01") if pick.random() < 0.2 else "1", float("nan") if broken else energy[device]))
    return rows + [("once", 7, "x", "3", 5.0)]


def by_device(rows: list[tuple]) -> dict[str, list[tuple]]:
    found = defaultdict(list)
    for row in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1], r[2])):
        found[row[0]].append(row)
    return found


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_place_and_previous_row_across_ranges(spark, readings, ranges):
    df = spark.createDataFrame([r for r in readings if r[0]], SCHEMA)
    found = {r["id"]: (r["place"], r["previous"] and r["previous"]["id"]) for r in in_order(df, "device", ["at", "id"], ["id"], ranges).collect()}
    for rows in by_device(readings).values():
        for place, row in enumerate(rows):
            assert found[row[2]] == (place, rows[place - 1][2] if place else None)


def test_state_runs(spark, readings):
    expected = []
    for device, rows in by_device(readings).items():
        runs = [list(run) for _, run in groupby(rows, key=lambda r: r[3])]
        ends = [run[0][1] for run in runs[1:]] + [rows[-1][1]]
        expected += [(device, n, run[0][3], run[0][1], end, len(run)) for n, (run, end) in enumerate(zip(runs, ends), 1)]
    found = state_runs(spark.createDataFrame(readings, SCHEMA), "device", "state", "at", "id")
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_counter_use_skips_resets_and_broken_counters(spark, readings):
    expected = {}
    for rows in by_device([r for r in readings if r[4] == r[4]]).values():
        for before, row in zip([None, *rows], rows):
            expected[row[2]] = max(0.0, row[4] - before[4]) if before else 0.0
    found = counter_use(spark.createDataFrame(readings, SCHEMA), "device", "energy", "at", "id").collect()
    assert {r["id"]: r["used"] for r in found} == expected


@pytest.mark.parametrize("periods", [1, 3, 64])
def test_notices_equal_a_plain_loop(spark, monkeypatch, periods):
    monkeypatch.setattr(notices, "SEGMENT_PERIODS", periods)
    pick = random.Random(6)
    alarms = [(pick.choice(["hot"] * 5 + ["a", "b", "c"]), f"{i:05d}", pick.randint(-500, 20_000)) for i in range(3000)]
    alarms += [("rare", "r1", 5), ("rare", "r2", 19_000), ("silent", "s", 10)]
    known = {"a": 700, "silent": 10_000, "unheard": 3, "b": None}
    expected, open_ = {}, {}
    for rule, record, second in sorted(alarms, key=lambda a: (a[2], a[1])):
        end, opener = open_.get(rule, (known.get(rule), None))
        if end is not None and second < end:
            if opener:
                expected[opener][2] += 1
            continue
        expected[record], open_[rule] = [rule, second, 0], (second + 100, record)
    found = notified_periods(spark.createDataFrame(alarms, "rule string, record string, second long"),
                             spark.createDataFrame(list(known.items()), "rule string, end long"), 100).collect()
    assert {r["record"]: [r["rule"], r["second"], r["silenced"]] for r in found} == expected and len(found) == len(expected)


def test_notices_of_many_rules_are_found_together(spark):
    alarms = spark.range(300).selectExpr("concat('r', id) AS rule", "explode(array(0, 50, 100, 250)) AS second").selectExpr(
        "rule", "concat(rule, '-', second) AS record", "cast(second AS long) AS second")
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # batches end inside a rule
    try:
        found = notified_periods(alarms, spark.createDataFrame([("r0", 60)], "rule string, end long"), 100)
        assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().executedPlan().toString()
        expected = {(f"r{i}", second, silenced) for i in range(1, 300) for second, silenced in ((0, 1), (100, 0), (250, 0))}
        assert {(r["rule"], r["second"], r["silenced"]) for r in found.collect()} == expected | {("r0", 100, 0), ("r0", 250, 0)}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)


def test_wide_rows_hold_the_items_fields(spark, sf0001):
    items = read_table(spark, sf0001, METER_BATCHES).select(F.explode("items").alias("i")).collect()
    wide = widen_batches_by_schema(spark, sf0001).collect()
    text = lambda v: "" if v is None else str(v)
    key = lambda i: (i["uuid"], text(i["tags"]["spare_code"]), text(i["metrics"]["status"]["machinestatus"]), text(i["metrics"]["production"]))
    assert Counter(key(r["i"]) for r in items) == Counter((r["UUID"], r["SPARECODE"], r["MACHINESTATUS"], r["PRODUCTION"]) for r in wide)
    meters = {r["i"]["uuid"]: r["i"]["metrics"]["meters"] for r in items}
    for r in wide:
        assert len(json.loads(r["METERS"]) if r["METERS"] else []) == len(meters[r["UUID"]] or [])


def test_redelivered_messages_change_no_timeline(spark, sf0001, tmp_path):
    batches = read_table(spark, sf0001, METER_BATCHES)
    batches.unionByName(batches.limit(50)).write.parquet(str(tmp_path / "meter_batches.parquet"))
    rows = lambda d: Counter(map(tuple, machine_state_timeline(spark, d).collect()))
    assert rows(str(tmp_path)) == rows(sf0001)
