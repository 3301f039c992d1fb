"""The hash-snapshot data source reads every matching key with all its fields."""

from __future__ import annotations

from millrace.sources.hash_store import register
from tests.fake_hash_store import DATA


def test_reads_keys_per_pattern(spark):
    register(spark)
    df = (spark.read.format("hash_snapshot").option("client", "tests.fake_hash_store:client")
          .option("patterns", "alarm:EAM1*,alarm:EAM2*").load())
    assert df.rdd.getNumPartitions() == 2
    got = {r["key"]: r["fields"] for r in df.collect()}
    assert got == {k: v for k, v in DATA.items() if k.startswith("alarm:")}


def test_streams_one_snapshot_per_period(spark):
    from tests.streams_support import scratch

    register(spark)
    run = scratch("hash-stream")
    stream = (spark.readStream.format("hash_snapshot").option("client", "tests.fake_hash_store:client")
              .option("patterns", "alarm:*").option("periodSeconds", "3600").load())
    query = (stream.writeStream.format("parquet").option("path", f"{run}/out")
             .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.read.parquet(f"{run}/out").collect()
    assert {r["key"] for r in rows} == {"alarm:EAM1|TEMP", "alarm:EAM2|TEMP"}
    assert len({r["tick"] for r in rows}) == 1
