"""Notices of alarms: a rule that keeps alarming is reported once per period.

A notified alarm opens a period; alarms before the period's end are silenced,
and the next one after it opens a new period. So whether an alarm is notified
depends on all alarms of its rule before it. A rule can alarm every second for
years, so its time is cut into segments. For every way a period can reach into
a segment, one task finds how a period leaves it; walking a rule's segments
then takes one lookup each; with its start known, each segment is solved alone.
Most rules have few alarms, so a task solves all segments of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.lookup import broadcast_if_small
from millrace.session import checkpoint_root

# Periods that fit in one segment of a rule's time.
SEGMENT_PERIODS = 64
# Before any alarm.
ALWAYS = -2 ** 62


class _Segments:
    """The alarms of many segments, in order of rule and time, with the alarm that would be notified after each."""

    def __init__(self, rows: pd.DataFrame, length: int, periods: int):
        span = periods * length
        self.first = ((rows["rule"] != rows["rule"].shift()) | (rows["segment"] != rows["segment"].shift())).to_numpy(bool)
        self.second = rows["second"].to_numpy(np.int64)
        self.start = rows["segment"].to_numpy(np.int64) * span
        number = np.cumsum(self.first) - 1
        self.stop = np.append(np.flatnonzero(self.first)[1:], len(rows))[number]
        # one rising line of time for all segments, with a period's room between them
        self._origin, self._span = number * (span + length), span
        self._line = self._origin + self.second - self.start
        self.after = np.searchsorted(self._line, self._line + length)

    def since(self, free: np.ndarray) -> np.ndarray:
        """For each segment, the first alarm at or after ``free``, which has a time for each row."""
        line = self._origin + np.clip(free - self.start, 0, self._span)
        return np.searchsorted(self._line, line[self.first])


def _whole_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows in frames that never part a segment."""
    held, key = [], None
    for batch in batches:
        if batch.empty:
            continue
        rule, segment = batch["rule"].iat[-1], batch["segment"].iat[-1]
        last = (batch["rule"] == rule) & (batch["segment"] == segment)
        if held and not (last.all() and key == (rule, segment)):
            yield pd.concat([*held, batch[~last]], ignore_index=True)
            held = []
        elif not last.all():
            yield batch[~last]
        held.append(batch[last])
        key = rule, segment
    if held:
        yield pd.concat(held, ignore_index=True)


def _ways_through(length: int, periods: int):
    def through(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each first alarm that can be notified in a segment, the end of the last period opened in it."""
        for rows in _whole_segments(batches):
            of = _Segments(rows, length, periods)
            early = of.second - of.start < length
            firsts = np.flatnonzero(of.first | np.append(True, early[:-1]))
            last = firsts
            while (more := of.after[last] < of.stop[last]).any():
                last = np.where(more, of.after[last].clip(max=len(rows) - 1), last)
            cuts = np.flatnonzero(of.first[firsts])[1:]
            yield pd.DataFrame({"rule": rows["rule"][of.first].array, "segment": rows["segment"][of.first].array,
                                "firsts": np.split(of.second[firsts], cuts), "ends": np.split(of.second[last] + length, cuts)})

    return through


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """When each rule is free to be notified again, at the start of each of its segments."""
    rule, free = None, ALWAYS
    for batch in batches:
        found = []
        for name, firsts, ends in zip(batch["rule"], batch["firsts"], batch["ends"]):
            if name != rule:
                rule, free = name, ALWAYS
            found.append(free)
            at = np.searchsorted(firsts, free)
            free = int(ends[at]) if at < len(firsts) else free
        yield batch[["rule", "segment"]].assign(free=np.array(found, np.int64))


def _split(length: int, periods: int):
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each segment's alarms counted by the start of the period they fall in."""
        for rows in _whole_segments(batches):
            of = _Segments(rows, length, periods)
            free, opened = rows["free"].to_numpy(np.int64), np.zeros(len(rows), bool)
            at, stop = of.since(free), of.stop[of.first]
            while (on := at < stop).any():
                at, stop = at[on], stop[on]
                opened[at] = True
                at = of.after[at]
            starts = np.flatnonzero(of.first | opened)
            yield pd.DataFrame({
                "rule": rows["rule"].iloc[starts].array, "second": np.where(opened, of.second, free - length)[starts],
                "alarms": np.add.reduceat(rows["alarms"].to_numpy(np.int64), starts), "opened": opened[starts]})

    return split


def notified_periods(alarms: DataFrame, known_ends: DataFrame, seconds: int) -> DataFrame:
    """(rule, record, second, silenced) of each notified alarm.

    ``alarms`` has rule, record and second (epoch), in whose order, then that
    of ``record``, a rule's alarms are taken. Each notified alarm opens a
    period of ``seconds``. ``known_ends`` (rule, end) are periods open from
    before: they silence alarms before ``end``, but aren't returned.
    ``silenced`` counts the alarms a period silenced. Alarms of one second
    count as one, so a group never holds more than the seconds of a segment.
    """
    checkpoint_root(alarms.sparkSession)
    per_second = alarms.groupBy("rule", "second").agg(F.count(F.lit(1)).alias("alarms"), F.min("record").alias("record"))
    open_before = broadcast_if_small(known_ends.where(F.col("end").isNotNull()).groupBy("rule").agg(F.max("end").alias("end")))
    heard = (per_second.where(F.col("rule").isNotNull() & F.col("second").isNotNull()).join(open_before, "rule", "left")
             .where(F.col("end").isNull() | (F.col("second") >= F.col("end"))).drop("end")
             .withColumn("segment", F.floor(F.col("second") / (seconds * SEGMENT_PERIODS))).checkpoint())
    segment = ["rule", "segment"]
    ways = heard.select(*segment, "second").repartition(*segment).sortWithinPartitions(*segment, "second").mapInPandas(
        _ways_through(seconds, SEGMENT_PERIODS), "rule string, segment long, firsts array<long>, ends array<long>")
    free = ways.repartition("rule").sortWithinPartitions(*segment).mapInPandas(_walk, "rule string, segment long, free long")
    timed = heard.join(free, segment).select(*segment, "second", "alarms", "free")
    parts = timed.repartition(*segment).sortWithinPartitions(*segment, "second").mapInPandas(
        _split(seconds, SEGMENT_PERIODS), "rule string, second long, alarms long, opened boolean")
    periods = parts.groupBy("rule", "second").agg(F.sum("alarms").alias("alarms"), F.max("opened").alias("opened")).where("opened")
    return periods.join(heard.select("rule", "second", "record"), ["rule", "second"]).select(
        "rule", "record", "second", (F.col("alarms") - 1).alias("silenced"))


def epoch_seconds(ms: Column) -> Column:
    return F.floor(ms / 1000)
