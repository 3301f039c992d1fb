"""Relational sinks over JDBC: batched appends inside ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per JDBC batch insert, instead of one statement per row.
DEFAULT_BATCH_SIZE = 1000


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE, partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows from at most
    ``partitions`` parallel connections. A failed insert fails the batch."""
    writer = df.write.mode("append").option("batchsize", batch_size)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.jdbc(url, table, properties=properties or {})


def alarm_rows(alarm_text: DataFrame) -> DataFrame:
    """(written_at, alarm_text) rows of the alarm table, stamped at write time."""
    return alarm_text.select(F.current_timestamp().alias("written_at"), "alarm_text")
