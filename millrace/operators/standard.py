"""Standardize: grouped readings -> standard records -> attribute maps -> wide rows.

A grouped reading carries a tag map and metrics grouped by family
(``status``, ``energy``, ...). Everything here is built-in map and
higher-order-function expressions on one row at a time: no explode, no
regrouping, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.times import WALL_CLOCK, format_epoch_ms

ENTRY = "array<struct<key:string,value:string>>"

# Wide-table columns, in the order of the wide-table schema.
WIDE_FIELDS = ["UUID", "TIMESTAMP", "DEVICEEAMCODE", "DEVICECODE", "PLANTCODE", "SHOPCODE",
               "PROLINECODE", "STATIONCODE", "OPCODE", "MACHINETYPECODE", "MACHINESTATUS",
               "USERSTATUS", "ACTIVEENERGY", "APPARENTENERGY", "PRODUCTION"]


def device_of(tags: Column, key: str = "device_eam_code") -> Column:
    """The device code from the tags as sent: '' when there are no tags, NULL
    when the tags lack the key."""
    return F.when(tags.isNull(), F.lit("")).otherwise(F.try_element_at(tags, F.lit(key)))


def last_value_map(entries: Column) -> Column:
    """A map of (key, value) entries where a later entry replaces an earlier one
    of the same key. Entries that share no key, as most do, are the map as they
    are; others are folded one by one."""
    empty = F.create_map().cast("map<string,string>")

    def as_map(all_entries: Column) -> Column:
        names = F.transform(all_entries, lambda e: e["key"])
        folded = F.aggregate(all_entries, empty, lambda acc, e: F.map_concat(
            F.map_filter(acc, lambda k, v: k != e["key"]), F.create_map(e["key"], e["value"])))
        return F.when(F.size(F.array_distinct(names)) == F.size(names), F.map_from_entries(all_entries)).otherwise(folded)

    # the entries are computed once, as the one element of an array
    return F.get(F.transform(F.array(entries), as_map), 0)


def merged_metrics(metrics: Column) -> Column:
    """All metric groups as one map without group names; when two groups hold
    the same metric, the group whose name sorts last wins."""
    groups = F.sort_array(F.map_keys(metrics))
    entries = F.flatten(F.transform(groups, lambda g: F.coalesce(
        F.map_entries(F.try_element_at(metrics, g)), F.array().cast(ENTRY))))
    return last_value_map(entries)


def upper_names(metric_map: Column) -> Column:
    """Distinct metric names upper-cased, ascending by code point."""
    return F.array_sort(F.array_distinct(F.transform(F.map_keys(metric_map), F.upper)))


def normalised_name(name: Column) -> Column:
    """Attribute name as the wide table spells it: '_' removed, upper-cased."""
    return F.upper(F.replace(name, F.lit("_"), F.lit("")))


def attribute_entries(uuid: Column, timestamp: Column, metric_map: Column, tags: Column) -> Column:
    """UUID, formatted TIMESTAMP, every metric and every tag under normalised
    names, as (key, value) entries of which the last of a name holds.

    Precedence on a name clash: tags beat metrics beat the two built-ins; two
    tags (or metrics) that normalise alike resolve to the original name that
    sorts last.
    """
    builtins = F.array(F.struct(F.lit("UUID").alias("key"), uuid.alias("value")),
                       F.struct(F.lit("TIMESTAMP").alias("key"),
                                format_epoch_ms(timestamp, WALL_CLOCK).alias("value")))
    metric_entries = F.sort_array(F.coalesce(F.map_entries(metric_map), F.array().cast(ENTRY)))
    tag_entries = F.sort_array(F.coalesce(F.map_entries(tags), F.array().cast(ENTRY)))
    ordered = F.concat(builtins.cast(ENTRY), metric_entries, tag_entries)
    return F.transform(ordered, lambda e: F.struct(normalised_name(e["key"]).alias("key"), e["value"].alias("value")))


def attribute_map(uuid: Column, timestamp: Column, metric_map: Column, tags: Column) -> Column:
    """The ``attribute_entries`` as a map."""
    return last_value_map(attribute_entries(uuid, timestamp, metric_map, tags))


def latest_first(entries: Column) -> Column:
    """Names and values of the entries as two arrays, last entry first, so that
    the first place of a name is the one that holds. Looking a few names up
    in them is cheaper than building a map."""
    return F.struct(F.reverse(F.transform(entries, lambda e: e["key"])).alias("names"),
                    F.reverse(F.transform(entries, lambda e: e["value"])).alias("values"))


def latest_value(latest: Column, name: str) -> Column:
    """Value of ``name`` in ``latest_first`` arrays, NULL if there is none."""
    return F.get(latest["values"], (F.array_position(latest["names"], name) - 1).cast("int"))


def wide_columns(latest: Column, fields: list[str] | None = None) -> list[Column]:
    """One text column per wide-table field from ``latest_first`` arrays, '' where they lack it."""
    return [F.coalesce(latest_value(latest, f), F.lit("")).alias(f) for f in fields or WIDE_FIELDS]
