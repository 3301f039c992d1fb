"""Jobs over tables of several files, restarts, changed settings and bad messages (all made up here)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from millrace.operators.json_leaves import NOT_JSON, payload_leaves
from millrace.operators.lookup import broadcast_if_small
from millrace.plans.standardize import whitelist_as_of_window_close
from millrace.sources.tables import read_table, stream_table
from tests.streams_support import scratch


def read_to_end(stream, folder: str) -> None:
    (stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start(f"{folder}/out").awaitTermination())


def test_stream_reads_every_file_of_a_table_and_later_ones(spark):
    data, out = scratch("parts"), scratch("parts-out")
    spark.range(30).repartition(3).write.parquet(f"{data}/numbers.parquet")
    read_to_end(stream_table(spark, data, "numbers", 1), out)
    assert spark.read.parquet(f"{out}/out").count() == 30
    spark.range(30, 35).write.mode("append").parquet(f"{data}/numbers.parquet")
    read_to_end(stream_table(spark, data, "numbers"), out)
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/out").collect()) == list(range(35))


def test_lookup_rows_written_by_another_process_are_seen(spark):
    path = f"{scratch('polls')}/polls"
    spark.range(2).write.parquet(path)
    assert broadcast_if_small(spark.read.parquet(path)).count() == 2
    spark.range(3).write.mode("append").parquet(path)
    assert broadcast_if_small(spark.read.parquet(path)).count() == 5


def test_unreadable_payloads_are_rejected():
    for payload in ('{"a":NaN}', '{"a":' * 100_000 + "1" + "}" * 100_000, '{"a":"\\ud800"}'):
        assert payload_leaves(payload) == ({}, NOT_JSON)


def test_deep_payloads_are_read():
    for depth in (1500, 4000):
        assert payload_leaves('{"a":' * depth + '{"b":1,"c":"x"}' + "}" * depth) == ({"b": "1", "c": "x"}, None)


def test_null_metric_group_hides_no_other_group(spark, sf0001):
    folder = scratch("null-group")
    readings = read_table(spark, sf0001, "grouped_readings")
    extra = F.map_concat("metrics", F.create_map(F.lit("none"), F.lit(None).cast("map<string,string>")))
    readings.withColumn("metrics", extra).write.parquet(f"{folder}/grouped_readings.parquet")
    read_table(spark, sf0001, "whitelist_polls").write.parquet(f"{folder}/whitelist_polls.parquet")
    rows = whitelist_as_of_window_close(spark, folder).count()
    assert rows == whitelist_as_of_window_close(spark, sf0001).count() > 0
