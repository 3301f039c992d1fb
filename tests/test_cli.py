"""The command line runs a job by name and writes its result."""

from __future__ import annotations

from millrace.cli import main
from tests.streams_support import scratch


def test_cli_writes_a_job_result(spark, sf0001):
    out = f"{scratch('cli')}/result"
    main(["salted_row_keys", sf0001, "--out", out, "--master", "local[2]"])
    written = spark.read.parquet(out)
    assert written.columns == ["uuid", "device_code", "rowkey"]
    assert written.count() > 0
