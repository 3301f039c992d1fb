"""Flattening nested records to bare leaf names.

A record's leaves become top-level columns named without their parents. An
array of records contributes its first element only; other arrays are
leaves. When two leaves share a name the later one (in schema order) wins and
takes the later position. The walk happens once, on the schema, and yields a
single ``select``: no per-row code, and Parquet reads only the leaves used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def leaf_columns(column: Column, dtype: DataType) -> list[tuple[str, Column]]:
    """(bare name, column) for every leaf under ``column`` of type ``dtype``,
    later duplicates replacing earlier ones."""
    leaves: dict[str, Column] = {}

    def walk(col: Column, typ: DataType, name: str | None) -> None:
        if isinstance(typ, StructType):
            for field in typ.fields:
                walk(col.getField(field.name), field.dataType, field.name)
        elif isinstance(typ, ArrayType) and isinstance(typ.elementType, StructType):
            walk(F.get(col, 0), typ.elementType, name)
        else:
            leaves.pop(name, None)
            leaves[name] = col

    walk(column, dtype, None)
    return list(leaves.items())


def flatten_record(df: DataFrame, record: str, keep: list[str] | None = None) -> DataFrame:
    """Replace struct column ``record`` by its leaves under bare names."""
    dtype = df.schema[record].dataType
    cols = [F.col(k) for k in keep or []]
    cols += [c.alias(name) for name, c in leaf_columns(F.col(record), dtype)]
    return df.select(*cols)


def flatten_columns(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Flatten several top-level columns as if they were the fields of one record."""
    fields = [df.schema[c] for c in columns]
    record = F.struct(*[F.col(c) for c in columns])
    leaves = leaf_columns(record, StructType(fields))
    return df.select(*[F.col(k) for k in keep or []], *[c.alias(n) for n, c in leaves])
