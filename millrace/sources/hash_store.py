"""Snapshots of a hash store (key -> field map), as a Spark data source.

``format("hash_snapshot")`` reads every key matching the given patterns with
all its fields: one row per key, ``tick LONG, key STRING, fields
MAP<STRING,STRING>``, where ``tick`` is the snapshot's period number
(``periodSeconds``, default 300). As a stream (``readStream``) it emits a
whole snapshot once per period.
Each pattern is one partition, read by one task, so a store sharded by key
prefix is read in parallel. The client is injected: ``client`` names an
importable factory (``package.module:function``) returning an object with the
redis-style ``scan_iter(match=...)`` and ``hgetall(key)``; nothing here opens
connections of its own. Exports of the store (key, field, value rows) fold to
the same shape with ``millrace.operators.periods.hash_snapshots``.
"""

from __future__ import annotations

import importlib
from collections.abc import Iterator

import time

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

# Every row carries the tick (period number) of the snapshot it belongs to.
SNAPSHOT_SCHEMA = "tick long, key string, fields map<string,string>"
# Snapshot period of the stream, in seconds, when ``periodSeconds`` is not given.
DEFAULT_PERIOD_SECONDS = 300


def _text(value) -> str | None:
    if value is None:
        return None
    return value.decode("utf-8") if isinstance(value, bytes) else str(value)


def load_client(path: str):
    """The client made by the factory at ``package.module:function``."""
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)()


class PatternPartition(InputPartition):
    def __init__(self, pattern: str, tick: int | None = None):
        super().__init__(pattern)
        self.pattern = pattern
        self.tick = tick


def read_pattern(client_path: str, pattern: str) -> Iterator[tuple]:
    client = load_client(client_path)
    for key in client.scan_iter(match=pattern):
        fields = client.hgetall(key) or {}
        yield _text(key), {_text(k): _text(v) for k, v in fields.items()}


def current_tick(period: int) -> int:
    return int(time.time() // period)


class HashSnapshotReader(DataSourceReader):
    def __init__(self, options: dict):
        self.client_path = options["client"]
        self.patterns = [p for p in options.get("patterns", "*").split(",") if p]
        self.tick = current_tick(int(options.get("periodSeconds", DEFAULT_PERIOD_SECONDS)))

    def partitions(self):
        return [PatternPartition(p, self.tick) for p in self.patterns]

    def read(self, partition: PatternPartition) -> Iterator[tuple]:
        for key, fields in read_pattern(self.client_path, partition.pattern):
            yield partition.tick, key, fields


class HashSnapshotStreamReader(DataSourceStreamReader):
    """One full snapshot per period: the offset is the period number (tick), and
    a micro-batch that reaches a new tick reads every pattern once."""

    def __init__(self, options: dict):
        self.client_path = options["client"]
        self.patterns = [p for p in options.get("patterns", "*").split(",") if p]
        self.period = int(options.get("periodSeconds", DEFAULT_PERIOD_SECONDS))

    def initialOffset(self) -> dict:
        return {"tick": current_tick(self.period) - 1}

    def latestOffset(self) -> dict:
        return {"tick": current_tick(self.period)}

    def partitions(self, start: dict, end: dict):
        if end["tick"] <= start["tick"]:
            return []
        return [PatternPartition(p, end["tick"]) for p in self.patterns]

    def read(self, partition: PatternPartition) -> Iterator[tuple]:
        for key, fields in read_pattern(self.client_path, partition.pattern):
            yield partition.tick, key, fields

    def commit(self, end: dict) -> None:
        return None


class HashSnapshotSource(DataSource):
    """Every key of a hash store with all its fields."""

    @classmethod
    def name(cls) -> str:
        return "hash_snapshot"

    def schema(self) -> str:
        return SNAPSHOT_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return HashSnapshotReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return HashSnapshotStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("hash_snapshot")`` available."""
    spark.dataSource.register(HashSnapshotSource)
