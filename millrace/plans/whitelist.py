"""Whitelist polls: stringify, key and fold them into the replicated state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.rules import (
    NAMED_RULE_MODE,
    WHITELIST_MODE,
    final_poll_id,
    key_rule_rows,
    state_per_poll,
    stringify_rows,
    text_or_empty,
    whitelist_keys,
)
from millrace.sources.tables import WHITELIST_POLLS, read_table

# Columns of a polled whitelist row, as the whitelist query returns them.
WHITELIST_ROW_COLUMNS = ["equipment", "unique_id", "name"]


def polls_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WHITELIST_POLLS)


def stringify_whitelist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled whitelist row as an EQUIPMENT / UNIQUE_ID / NAME text map."""
    return stringify_rows(polls_of(spark, data_dir), WHITELIST_ROW_COLUMNS, keep=["poll_id"])


def key_whitelist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled whitelist row keyed as whiteList:EQUIPMENT:UNIQUE_ID."""
    polls = polls_of(spark, data_dir)
    return polls.select("poll_id", key_rule_rows(polls, WHITELIST_MODE).alias("rule_key"),
                        text_or_empty("equipment").alias("equipment"), text_or_empty("unique_id").alias("unique_id"))


def key_named_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every polled row keyed in the named-rule mode as rule:EQUIPMENT:UNIQUE_ID:NAME."""
    polls = polls_of(spark, data_dir)
    return polls.select("poll_id", key_rule_rows(polls, NAMED_RULE_MODE).alias("rule_key"))


def latest_whitelist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitelist state after all polls: every pair ever listed, with its last poll and name."""
    polls = polls_of(spark, data_dir)
    valid = polls.where(F.col("equipment").isNotNull() & (F.col("equipment") != "")
                        & F.col("unique_id").isNotNull() & (F.col("unique_id") != ""))
    last = valid.groupBy("equipment", "unique_id").agg(
        F.max(F.struct("poll_id", F.coalesce("name", F.lit("")).alias("name"))).alias("v"))
    return last.select("equipment", "unique_id", F.col("v")["name"].alias("name"),
                       F.col("v")["poll_id"].alias("last_poll_id"),
                       (F.col("v")["poll_id"] == final_poll_id(polls)).alias("in_final_poll"))


def whitelist_state_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: whitelist keys known so far, first seen, and kept although dropped."""
    polls = polls_of(spark, data_dir)
    presence = whitelist_keys(polls)
    return state_per_poll(presence, ["equipment", "unique_id"], polls).select("poll_id", "known", "added", "stale")
