"""Wide rows whose columns come from the message schema."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from millrace.functions import salted_row_key
from millrace.functions.times import format_epoch_ms

UUID = "uuid"
TIMESTAMP = "timestamp"


def schema_fields(schema: Any, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of a message schema's fields, in schema order.

    A nested record gives its fields instead of itself; a list or map is one
    field. Nullable fields (unions with null) count as what they can hold, and
    a message that is a list of records as its record.
    """
    schema = _held(schema)
    if not path and isinstance(schema, dict) and schema.get("type") == "array":
        schema = _held(schema["items"])
    if not (isinstance(schema, dict) and schema.get("type") == "record"):
        return [path] if path else []
    return [leaf for field in schema["fields"] for leaf in schema_fields(field["type"], (*path, field["name"]))]


def _held(schema: Any) -> Any:
    if isinstance(schema, list):
        held = [branch for branch in schema if branch != "null"]
        return held[0] if len(held) == 1 else "string"
    if isinstance(schema, dict) and isinstance(schema.get("type"), (dict, list)):
        return _held(schema["type"])
    return schema


def _type_at(held: DataType, path: tuple[str, ...]) -> DataType | None:
    """The type of the field at ``path``, None if the records lack it."""
    for name in path:
        if not isinstance(held, StructType) or name not in held.names:
            return None
        held = held[name].dataType
    return held


def field_text(item: Column, held: DataType, path: tuple[str, ...]) -> Column:
    """The field at ``path`` as text, lists and maps as JSON; '' if NULL or absent from the records."""
    kind = _type_at(held, path)
    if kind is None:
        return F.lit("")
    value = item
    for name in path:
        value = value[name]
    if path == (TIMESTAMP,):
        value = format_epoch_ms(value)
    elif isinstance(kind, (ArrayType, MapType, StructType)):
        value = F.to_json(value)
    return F.coalesce(value.cast("string"), F.lit(""))


def widen_by_schema(items: DataFrame, schema: Any, item: str = "item", device: tuple[str, ...] = ("tags", "device_code")) -> DataFrame:
    """rowkey, then one text column per field of the message schema, for each item with a uuid and timestamp.

    Names lose '_' and are upper-cased; of fields whose names come out alike,
    the first one has the column. The row key is salted by the ``device`` field.
    """
    held, record = items.schema[item].dataType, F.col(item)
    columns: dict[str, Column] = {}
    for path in schema_fields(schema):
        columns.setdefault(path[-1].replace("_", "").upper(), field_text(record, held, path))
    code = record
    for name in device:
        code = code[name]
    known = items.where(record[UUID].isNotNull() & record[TIMESTAMP].isNotNull())
    return known.select(salted_row_key(code, record[TIMESTAMP]).alias("rowkey"), *[c.alias(name) for name, c in columns.items()])
