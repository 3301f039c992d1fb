"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions import (
    AFTER,
    BEFORE,
    elapsed_days,
    fingerprint,
    format_epoch_ms,
    format_epoch_text,
    parse_epoch_ms,
    parse_epoch_text,
    processing_stamp,
    salted_row_key,
    shift_by_hours,
    shift_calendar,
    status_bits,
)


def one(spark, expr, schema="x string", row=(None,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_salted_row_key_examples(spark):
    df = spark.createDataFrame([("D1", 1704067201000, None), (None, 1, None), ("D1", 5, "temp"), ("D1", 5, "  ")],
                               "d string, ts long, f string")
    keys = [r["k"] for r in df.select(salted_row_key(F.col("d"), F.col("ts"), F.col("f")).alias("k")).collect()]
    assert keys[0] == "4A4079|1704067201000"
    assert keys[1].startswith("37A625|")
    assert keys[2].startswith("B1D64F|")
    assert keys[3].startswith("4A4079|")


def test_salted_row_key_keeps_case_and_spaces(spark):
    df = spark.createDataFrame([("D1", 1), ("d1", 1), (" D1", 1)], "d string, ts long")
    keys = {r[0] for r in df.select(salted_row_key(F.col("d"), F.col("ts"))).collect()}
    assert len(keys) == 3


def test_fingerprint(spark):
    assert one(spark, fingerprint(F.lit("D1"))) == "4A4079E06EB2F7BA7A12821C7C58A3F6"
    assert one(spark, fingerprint(F.col("x"))) is None


def test_format_epoch(spark):
    assert one(spark, format_epoch_ms(F.lit(1704067201000))) == "2024-01-01 00:00:01"
    assert one(spark, format_epoch_ms(F.lit(1704067201999))) == "2024-01-01 00:00:01"
    assert one(spark, format_epoch_text(F.lit("1704067201999"), "yyyy-MM-dd HH:mm:ss.SSS")) == "2024-01-01 00:00:01.999"
    for missing in [None, "", "null"]:
        assert one(spark, format_epoch_text(F.col("x")), row=(missing,)) == ""


def test_format_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert one(spark, format_epoch_ms(F.lit(1704067201000))) == "2024-01-01 00:00:01"
        assert one(spark, parse_epoch_ms(F.lit("2024-01-01 20:00:00"))) == 1704139200000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text", ["2024-02-30 10:00:00", "2024/01/01 10:00", "", "null",
                                  "2024-01-01 10:00:00x", "2024-1-05 10:00:00"])
def test_parse_is_strict(spark, text):
    assert one(spark, parse_epoch_text(F.col("x")), row=(text,)) == ""


def test_parse_seconds(spark):
    assert one(spark, parse_epoch_text(F.lit("2024-01-01 20:00:00"), seconds=True)) == "1704139200"


def test_shift_by_hours(spark):
    start = parse_epoch_ms(F.lit("2024-01-01 20:00:00"))
    assert one(spark, format_epoch_ms(shift_by_hours(start, 10, AFTER))) == "2024-01-02 06:00:00"
    assert one(spark, format_epoch_ms(shift_by_hours(start, 0.51, AFTER))) == "2024-01-01 20:30:00"
    assert one(spark, format_epoch_ms(shift_by_hours(start, 0.01, AFTER))) == "2024-01-01 20:00:00"
    assert one(spark, format_epoch_ms(shift_by_hours(start, 2.5, BEFORE))) == "2024-01-01 17:30:00"
    with pytest.raises(ValueError):
        shift_by_hours(start, 1, "later")


def test_shift_calendar_clamps(spark):
    start = parse_epoch_ms(F.lit("2024-01-31 10:00:00"))
    assert one(spark, F.date_format(shift_calendar(start, "MONTH", 1), "yyyy-MM-dd HH:mm:ss")) == "2024-02-29 10:00:00"
    leap = parse_epoch_ms(F.lit("2024-02-29 10:00:00"))
    assert one(spark, F.date_format(shift_calendar(leap, "YEAR", -1), "yyyy-MM-dd HH:mm:ss")) == "2023-02-28 10:00:00"
    assert one(spark, F.date_format(shift_calendar(parse_epoch_ms(F.lit("bad")), "DAY", 1), "yyyy")) is None


def test_elapsed_days(spark):
    a = parse_epoch_ms(F.lit("2024-01-01 23:00:00"))
    b = parse_epoch_ms(F.lit("2024-01-02 01:00:00"))
    assert one(spark, elapsed_days(a, b)) == 0
    assert one(spark, elapsed_days(b, a)) is None
    c = parse_epoch_ms(F.lit("2024-01-04 00:59:59"))
    assert one(spark, elapsed_days(a, c)) == 2


def test_status_bits(spark):
    df = spark.createDataFrame([(5,), (300,), (-1,), (0,), (None,)], "n int")
    got = [r[0] for r in df.select(status_bits(F.col("n"))).collect()]
    assert got == ["00000101", "100101100", "1" * 32, "00000000", None]


def test_processing_stamp(spark):
    clock = dt.datetime(2026, 3, 2, 7, 0, tzinfo=dt.timezone.utc)
    assert one(spark, processing_stamp(clock)) == "1772434800"
    assert one(spark, processing_stamp(clock.replace(tzinfo=None))) == "1772434800"
    assert int(one(spark, processing_stamp())) > 1772434800


def test_other_zones(spark):
    ms = parse_epoch_ms(F.lit("2024-01-01 05:30:00"), zone="Asia/Kolkata")
    assert one(spark, ms) == 1704067200000
    assert one(spark, format_epoch_ms(F.lit(1704067200000), zone="Asia/Kolkata")) == "2024-01-01 05:30:00"
    assert one(spark, format_epoch_ms(F.lit(1711846800000), zone="Europe/Berlin")) == "2024-03-31 03:00:00"
