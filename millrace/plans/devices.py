"""What machines were doing, from all topics together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import parse_instant
from millrace.operators.batches import explode_batches, latest_per_reading, readings_rows
from millrace.operators.sequences import latest_reading, silences
from millrace.plans.alarm import detect_point_alarms_batch
from millrace.sources.tables import GROUPED_READINGS, METER_BATCHES, POINT_READINGS, read_table

# Shortest time without a signal that counts as silence.
SILENCE_MINUTES = 5


def alarms_with_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alarm with the state its machine was in at that moment; NULL where no reading came before it."""
    eam = {"device": F.col("item")["tags"]["device_eam_code"]}
    readings = latest_per_reading(readings_rows(explode_batches(read_table(spark, data_dir, METER_BATCHES)), more=eam))
    alarms = detect_point_alarms_batch(spark, data_dir)
    device = F.expr("left(ruleRowkey, char_length(ruleRowkey) - char_length(keycode) - 1)")
    asked = alarms.select("recordId", "ruleRowkey", "alarmTime", device.alias("device"), parse_instant(F.col("alarmTime")).alias("CREATETIME"),
                          F.col("recordId").alias("UUID"))
    found = latest_reading(asked, readings, "device", "CREATETIME", "UUID", ["MACHINE_STATE"])
    return found.select("recordId", "ruleRowkey", "alarmTime", "device", F.col("latest")["MACHINE_STATE"].alias("MACHINE_STATE"),
                        F.col("latest")["CREATETIME"].alias("state_at"))


def silent_devices(spark: SparkSession, data_dir: str, minutes: int = SILENCE_MINUTES) -> DataFrame:
    """Times in which a machine sent nothing on any topic."""
    grouped = read_table(spark, data_dir, GROUPED_READINGS).select(
        F.try_element_at("tags", F.lit("device_code")).alias("device_code"), F.col("timestamp").alias("at"))
    items = read_table(spark, data_dir, METER_BATCHES).select(F.explode("items").alias("i")).select("i.tags.device_code", F.col("i.timestamp").alias("at"))
    points = read_table(spark, data_dir, POINT_READINGS).select("device.device_code", F.col("timestamp").alias("at"))
    found = silences(grouped.unionByName(items).unionByName(points), "device_code", "at", minutes * 60_000)
    return found.select("device_code", F.timestamp_millis("silent_from").alias("silent_from"), F.timestamp_millis("silent_to").alias("silent_to"))
