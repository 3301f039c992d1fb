"""Joins against lookup data whose size is checked before it is broadcast.

Rule and whitelist state grows with the plant, so it is only broadcast after a
row count proves it small; beyond the limit the join stays a shuffle join,
where adaptive execution can still split a hot key on the large side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Session setting that overrides the default row limit for broadcasting.
MAX_ROWS_SETTING = "millrace.broadcast.maxRows"
DEFAULT_MAX_ROWS = 500_000


def broadcast_if_small(small: DataFrame, max_rows: int | None = None, weight: Column | None = None) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows.

    With ``weight`` (say the size of a map column) the check sums the weight
    instead of counting rows, so rows that carry collections are bounded by
    their entries. The side is persisted first so the check and the join read
    the same rows.
    """
    if max_rows is None:
        max_rows = int(small.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    # a copy cached earlier for the same source may hold old rows
    small.unpersist()
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if weight is None:
        size = small.count()
    else:
        size = small.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    if size <= max_rows:
        return F.broadcast(small)
    return small
