"""Polled lookup tables: re-run a snapshot query every period, keep every poll.

Rule and whitelist tables live in a relational database and are read whole,
every few minutes. A poll that fails is logged and retried at the next period;
the previous polls stay in force. Each successful poll is stored as a version
(``poll_id``, ``polled_at``) of a history table, which is what the as-of rule
match and the whitelist state read: "every poll at or before time t".
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Refresh period of polled tables when none is given.
DEFAULT_PERIOD = dt.timedelta(minutes=5)


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None
               ) -> Callable[[], DataFrame]:
    """A snapshot reader running ``query`` over JDBC (the database sees the query as written)."""
    def read() -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("query", query)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    return read


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class SnapshotPoller:
    """Re-runs ``read_snapshot`` once per ``period`` and appends each result to a history table."""

    def __init__(self, spark: SparkSession, read_snapshot: Callable[[], DataFrame], history_path: str,
                 period: dt.timedelta = DEFAULT_PERIOD, clock: Callable[[], dt.datetime] = utc_now):
        self.spark = spark
        self.read_snapshot = read_snapshot
        self.history_path = history_path.rstrip("/")
        self.period = period
        self.clock = clock
        self._last_attempt: dt.datetime | None = None
        self._last_poll_id: int | None = None

    def _stored_polls(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.history_path)
        except AnalysisException:
            return None

    def last_poll_id(self) -> int:
        if self._last_poll_id is None:
            stored = self._stored_polls()
            value = stored.agg(F.max("poll_id")).first()[0] if stored is not None else None
            self._last_poll_id = value or 0
        return self._last_poll_id

    def poll_if_due(self) -> bool:
        """Poll when a period has passed since the last attempt (or none was made).
        Returns whether a new poll was stored."""
        now = self.clock()
        if self._last_attempt is not None and now - self._last_attempt < self.period:
            return False
        self._last_attempt = now
        poll_id = self.last_poll_id() + 1
        try:
            snapshot = self.read_snapshot()
            (snapshot.withColumn("polled_at", F.lit(now)).withColumn("poll_id", F.lit(poll_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("poll_id").parquet(self.history_path))
        except Exception:
            log.warning("poll %s of %s failed; retrying next period", poll_id, self.history_path, exc_info=True)
            return False
        self._last_poll_id = poll_id
        return True

    def history(self) -> DataFrame:
        """Every stored poll, with ``poll_id`` and ``polled_at``."""
        stored = self._stored_polls()
        if stored is None:
            raise RuntimeError(f"no poll of {self.history_path} has succeeded yet")
        return stored

    def refreshed_history(self) -> DataFrame:
        """Poll if due, then every stored poll: what a micro-batch should match against.
        Jobs call this at the start of each batch, so rules load before the first one."""
        self.poll_if_due()
        return self.history()
