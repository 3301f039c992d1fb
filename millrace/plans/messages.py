"""Raw message payloads: JSON of unknown shape and binary Avro messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.json_leaves import flatten_json, rejected_payloads
from millrace.sources.avro import decode_messages
from millrace.sources.tables import JSON_MESSAGES, read_table, spread


def messages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, JSON_MESSAGES).select("message_id", "payload"))


def flatten_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf of every JSON-object payload under its bare name."""
    return flatten_json(messages_of(spark, data_dir))


def flatten_json_lossy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, dropping string leaves that are blank or hold a colon."""
    return flatten_json(messages_of(spark, data_dir), lossy=True)


def rejected_json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads that are not JSON objects, with their message id and the reason."""
    return rejected_payloads(messages_of(spark, data_dir))


def decoded_batch_readings(messages: DataFrame, schema_text: str | None,
                           keep: list[str] | None = None) -> DataFrame:
    """Readings of binary batch messages decoded with ``schema_text`` (the
    built-in batch schema when empty or unparseable): uuid, timestamp, the
    device's EAM code, the number of meters and the sum of their active
    energy (NULL without meters). Rejected messages give no rows."""
    decoded = decode_messages(spread(messages), schema_text, keep=keep)
    items = decoded.where(F.col("reject").isNull()).select(*(keep or []), F.explode("message").alias("item"))
    meters = F.col("item")["metrics"]["meters"]
    energy = F.aggregate(meters, F.lit(0.0), lambda acc, m: acc + m["energy"]["activeEnergy"])
    return items.select(
        *(keep or []),
        F.col("item")["uuid"].alias("uuid"), F.col("item")["timestamp"].alias("timestamp"),
        F.col("item")["tags"]["device_eam_code"].alias("device_eam_code"),
        F.size(meters).alias("meter_count"),
        F.when(F.size(meters) > 0, energy).alias("active_energy_sum"))


def decoded_point_readings(messages: DataFrame, schema_text: str, keep: list[str] | None = None) -> DataFrame:
    """Point readings of binary single-record messages decoded with ``schema_text``."""
    decoded = decode_messages(spread(messages), schema_text, keep=keep, fallback=None)
    m = F.col("message")
    return decoded.where(F.col("reject").isNull()).select(
        *(keep or []), m["uuid"].alias("uuid"), m["timestamp"].alias("timestamp"),
        m["device"]["device_eam_code"].alias("device_eam_code"),
        m["point"]["collection_point_code"].alias("collection_point_code"),
        m["point"]["collection_point_set"].alias("collection_point_set"),
        m["point"]["value"].alias("value"), F.size(m["samples"]).alias("sample_count"))


def rejected_messages(messages: DataFrame, schema_text: str | None, keep: list[str] | None = None) -> DataFrame:
    """Messages that do not decode with ``schema_text``, with the reason."""
    decoded = decode_messages(messages, schema_text, keep=keep)
    return decoded.where(F.col("reject").isNotNull()).select(*(keep or []), "reject")
