"""Helpers that replay a table as a topic of several files, oldest first."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def arrival_parts(df: DataFrame, time_col: str, parts: int) -> list[DataFrame]:
    """``df`` cut into ``parts`` slices of arrival time (by rank, so slices are even)."""
    ranked = df.withColumn("_slot", F.ntile(parts).over(Window.orderBy(time_col, "uuid")))
    return [ranked.where(F.col("_slot") == i + 1).drop("_slot") for i in range(parts)]


def write_parts(parts: list[DataFrame], folder: str, start: int = 0) -> None:
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{start + i:05d}")


def file_stream(spark: SparkSession, folder: str, schema) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*/*.parquet")
