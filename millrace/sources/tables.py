"""Reading the telemetry and rule tables, as tables or as message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GROUPED_READINGS = "grouped_readings"
METER_BATCHES = "meter_batches"
POINT_READINGS = "point_readings"
JSON_MESSAGES = "json_messages"
ALARM_RULE_POLLS = "alarm_rule_polls"
WHITELIST_POLLS = "whitelist_polls"
HASH_EXPORTS = "hash_exports"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder. Column pruning and filter pushdown
    reach the scan because callers select and filter on this DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream, in arrival order of its files.

    A table kept as a folder is read whole, and files added to it later become
    part of later micro-batches; a table may also be a single file."""
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over at least ``min_partitions`` tasks (default:
    the session's parallelism) when its scan yields fewer, as a small file with
    one row group does. Large inputs already split into many partitions and
    pass through without a shuffle. For row-by-row jobs whose work is CPU-bound."""
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    try:
        current = df.rdd.getNumPartitions()
    except NotImplementedError:
        return df
    if current < want:
        return df.repartition(want)
    return df


def in_small_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df`` spread round-robin over tasks of about ``rows`` rows, and over the
    session's parallelism at least. What a Python worker holds at once then stays
    the same however large ``df`` is. Counts ``df``, which is cheap for a table."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows)))
