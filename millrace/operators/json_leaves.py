"""Flattening JSON payloads of unknown shape into (leaf name, text) pairs.

The payload's depth and shape are open, numbers must keep the text they were
sent with, and a name seen twice keeps its last value in document order, so
the walk runs as a small Python helper inside ``mapInPandas``: Spark splits
the messages into Arrow batches across tasks; each payload is parsed once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAF_SCHEMA = "message_id long, leaf string, value string, reject string"

# Reasons a payload gives no leaves.
NOT_AN_OBJECT = "not_an_object"
NOT_JSON = "not_json"


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Object(list):
    """A JSON object as its (name, value) members in document order."""


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _decode(text: str):
    return json.loads(text, object_pairs_hook=_Object, parse_float=_Number, parse_int=_Number,
                      parse_constant=_not_json)


def _compact(value) -> str:
    """Compact JSON text, numbers as written, non-ASCII as itself."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, _Object):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(v) for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_compact(v) for v in value) + "]"
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    return json.dumps(value, ensure_ascii=False)


def _embedded_object(text: str):
    """The object a string holds as JSON text, else None."""
    stripped = text.strip()
    if not stripped.startswith("{"):
        return None
    try:
        inner = _decode(stripped)
    except ValueError:
        return None
    return inner if isinstance(inner, _Object) else None


def _inner_object(value):
    """The object whose leaves stand for ``value``: itself, the first of a list of objects, or one held as text."""
    if isinstance(value, _Object):
        return value or None
    if isinstance(value, list):
        return value[0] if value and isinstance(value[0], _Object) else None
    if isinstance(value, str) and not isinstance(value, _Number):
        return _embedded_object(value)
    return None


def walk(obj: _Object, out: dict, lossy: bool) -> None:
    """Leaves of an object under bare names into ``out`` (later names win), at any depth."""
    entered = [iter(obj)]
    while entered:
        for name, value in entered[-1]:
            inner = _inner_object(value)
            if inner is not None:
                entered.append(iter(inner))
                break
            if value is None:
                continue
            if isinstance(value, _Object):
                out[name] = "{}"
            elif not isinstance(value, str) or isinstance(value, _Number):
                out[name] = _compact(value)
            elif not lossy or value.strip() and ":" not in value:
                out[name] = value
        else:
            entered.pop()


def payload_leaves(payload: str | None, lossy: bool = False) -> tuple[dict, str | None]:
    """(leaves, reject reason) of one payload.

    Text nested too deeply to read and names or values that are not Unicode
    text (half of a surrogate pair) are rejected too."""
    if payload is None:
        return {}, NOT_JSON
    out: dict = {}
    try:
        doc = _decode(payload)
        if not isinstance(doc, _Object):
            return {}, NOT_AN_OBJECT
        walk(doc, out, lossy)
        for name, value in out.items():
            name.encode()
            value.encode()
    except (ValueError, RecursionError):
        return {}, NOT_JSON
    return out, None


def _leaf_batches(batches: Iterator[pd.DataFrame], lossy: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, leaves, values, rejects = [], [], [], []
        for message_id, payload in zip(batch["message_id"], batch["payload"]):
            found, reject = payload_leaves(payload, lossy)
            if reject is not None:
                ids.append(message_id)
                leaves.append(None)
                values.append(None)
                rejects.append(reject)
            for leaf, value in found.items():
                ids.append(message_id)
                leaves.append(leaf)
                values.append(value)
                rejects.append(None)
        yield pd.DataFrame({"message_id": pd.Series(ids, dtype="int64"), "leaf": leaves,
                            "value": values, "reject": rejects})


def json_leaves(messages: DataFrame, lossy: bool = False) -> DataFrame:
    """(message_id, leaf, value, reject) for every payload: one row per leaf,
    or one row with a reject reason for a payload that is not a JSON object.

    ``lossy`` drops string leaves that are blank or hold a colon, as a
    colon-sniffing flattener would.
    """
    src = messages.select("message_id", "payload")
    return src.mapInPandas(lambda it: _leaf_batches(it, lossy), LEAF_SCHEMA)


def flatten_json(messages: DataFrame, lossy: bool = False) -> DataFrame:
    """(message_id, leaf, value) of every payload that is a JSON object."""
    return json_leaves(messages, lossy).where(F.col("reject").isNull()).drop("reject")


def rejected_payloads(messages: DataFrame) -> DataFrame:
    """(message_id, reject) of payloads that are not JSON objects."""
    return json_leaves(messages).where(F.col("reject").isNotNull()).select("message_id", "reject")
