"""Event-time helpers against brute force on random rows with hot keys and copies."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators.windows import collapse_copies, flag_late, mark_late, ordered_windows, prior_high_water


def random_readings(seed: int, n: int = 400):
    """Made-up readings: one hot device, bursts of equal timestamps, copies and late arrivals."""
    rng = random.Random(seed)
    rows = []
    base = 1_772_431_200_000
    for i in range(n):
        device = "HOT" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"D{rng.randint(1, 5)}")
        ts = base + rng.choice([0, 0, 1, 2]) * 1000 + rng.randint(0, 120_000)
        arrival = base + i * 300 + (rng.randint(30_000, 90_000) if rng.random() < 0.1 else 0)
        uuid = f"u{rng.randint(0, n // 2):04d}"
        rows.append((uuid, arrival, ts, device))
        if rng.random() < 0.1:
            rows.append((uuid, arrival, ts, device))
    return rows


def brute_prior(rows):
    keys = sorted({(r[1], r[0]) for r in rows})
    ts_of = {(r[1], r[0]): r[2] for r in rows}
    out, best = {}, None
    for key in keys:
        out[key] = best
        best = ts_of[key] if best is None else max(best, ts_of[key])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mark_late_matches_brute_force(spark, seed):
    rows = random_readings(seed)
    df = spark.createDataFrame(rows, "uuid string, arrival long, timestamp long, device string")
    df = df.selectExpr("uuid", "timestamp_millis(arrival) AS received_at", "timestamp", "device")
    marked_rows = mark_late(df, arrival=["received_at", "uuid"]).collect()
    assert len(marked_rows) == len(rows)
    copies = {}
    for r in marked_rows:
        copies[(r["received_at"], r["uuid"])] = copies.get((r["received_at"], r["uuid"]), 0) + 1
    marked = {(r["received_at"], r["uuid"]): (r["prior_max"], r["late"], copies[(r["received_at"], r["uuid"])])
              for r in marked_rows}
    prior = brute_prior(rows)
    counts = {}
    for r in rows:
        counts[(r[1], r[0])] = counts.get((r[1], r[0]), 0) + 1
    assert len(marked) == len(prior)
    got = {(int(k[0].timestamp() * 1000), k[1]): v for k, v in marked.items()}
    ts_of = {(r[1], r[0]): r[2] for r in rows}
    for key, best in prior.items():
        late = best is not None and ts_of[key] - ts_of[key] % 30000 + 40000 <= best
        assert got[key] == (best, late, counts[key])


@pytest.mark.parametrize("carried", [None, 1_772_431_290_000])
def test_flagged_readings_are_those_marked_late(spark, carried):
    df = spark.createDataFrame(random_readings(7), "uuid string, arrival long, timestamp long, device string")
    df = df.selectExpr("uuid", "timestamp_millis(arrival) AS received_at", "timestamp", "device")
    carried = None if carried is None else F.lit(carried).cast("long")
    rows = lambda marked: Counter(tuple(r) for r in marked.select(
        "uuid", "received_at", "timestamp", "device", "window_start_ms", "late", F.expr("if(late, prior_max, null)")).collect())
    flagged = flag_late(df, carried_max=carried)
    assert rows(flagged) == rows(mark_late(df, carried_max=carried))
    assert 0 < flagged.where("late").count() < flagged.count()


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_prior_high_water_any_range_count(spark, ranges):
    rows = [(f"k{i:03d}", (i * 7919) % 1000) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r["prior_max"] for r in prior_high_water(df, ["k"], "v", ranges=ranges).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


@pytest.mark.parametrize("seed", [4, 5])
def test_ordered_windows_matches_sorting(spark, seed):
    rows = random_readings(seed)
    df = spark.createDataFrame([(r[0], r[2], r[3], r[2] - r[2] % 30000) for r in rows],
                               "uuid string, timestamp long, device string, w long")
    got = sorted((r["device"] or "", r["w"], r["seq"], r["uuid"], r["timestamp"])
                 for r in ordered_windows(df, ["device", "w"]).collect())
    groups = {}
    for r in rows:
        groups.setdefault((r[3], r[2] - r[2] % 30000), []).append((r[2], r[0]))
    expected = []
    for (device, w), members in groups.items():
        for seq, (ts, uuid) in enumerate(sorted(members), start=1):
            expected.append((device or "", w, seq, uuid, ts))
    assert got == sorted(expected)


def test_collapse_counts_copies(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("b", 1, "y")], "k string, t long, p string")
    got = {(r["k"], r["copies"]) for r in collapse_copies(df, ["k", "t"]).collect()}
    assert got == {("a", 2), ("b", 1)}


def test_one_hot_group_with_equal_timestamps_spans_ranges(spark):
    # Made-up burst: one device window, 600 readings at two timestamps, some copies.
    rows = [(f"u{i:04d}", 1000 + (i % 2), "HOT", 0) for i in range(600)] + [("u0007", 1001, "HOT", 0)] * 3
    df = spark.createDataFrame(rows, "uuid string, timestamp long, device string, w long")
    got = [(r["seq"], r["timestamp"], r["uuid"]) for r in ordered_windows(df, ["device", "w"]).orderBy("seq").collect()]
    expected = [(i + 1, ts, u) for i, (u, ts, _, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))]
    assert got == expected
