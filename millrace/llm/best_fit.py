"""Packing documents into as few token sequences as possible, by best-fit in rounds.

Every task packs its own documents first: longest piece first, each into the
fullest sequence that has room. Sequences that come out nearly full are done.
The pieces of the others meet those of other tasks in the next round, in ever
fewer groups, until one group is left or more rounds no longer help; that
round keeps all its sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import written
from millrace.llm.token_ids import ID, encoder

LENGTH = 1024
END_ID = 2
MOST_ROOM = 8  # tokens missing in a nearly full sequence
TOKENS_AT_ONCE = 8_000_000
PIECES_PER_GROUP = 100_000


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece the index of the first piece of its bin, its offset there and the bin's fill."""
    first, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for exactly r more tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, i
        first[i], offset[i] = bin_, capacity - room
        fill[bin_] = capacity - room + length
        if room > length:
            with_room[room - length].append(bin_)
            rooms |= 1 << (room - length)
    return first, offset, fill[first]


def _placed(ids: np.ndarray, lengths: np.ndarray, capacity: int, least_fill: int) -> dict[str, pd.array]:
    """sequence_id and offset of each piece, null in bins filled less than ``least_fill``."""
    first, offset, fill = best_fit(lengths, capacity)
    open_ = fill < least_fill
    return {"sequence_id": pd.arrays.IntegerArray(ids[first], open_), "offset": pd.arrays.IntegerArray(offset, open_)}


def _pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """The pieces of all documents, placed where a task's own pieces fill a sequence nearly."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, made = encoder(tokenizer_path), np.array([end_id], ID), TaskContext.get().partitionId() << 36
        rows, tokens = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.concatenate([encode(text or ""), end])
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(doc_id, n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield packed_rows(rows, made)
                    made, rows, tokens = made + len(rows), [], 0
        yield packed_rows(rows, made)

    def packed_rows(rows: list[tuple], made: int) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
        found["id"] = np.arange(made, made + len(rows))
        return found.assign(**_placed(found["id"].to_numpy(), found["length"].to_numpy(np.int64), length, length - MOST_ROOM))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, id long, sequence_id long, offset long")


def _round(pieces: DataFrame, groups: int, length: int, least_fill: int) -> DataFrame:
    """(id, length, sequence_id, offset) of ``pieces`` after best-fit in each of ``groups`` groups."""

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        return group[["id", "length"]].assign(**_placed(group["id"].to_numpy(), group["length"].to_numpy(), length, least_fill))

    return (pieces.select("id", "length", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"))
            .groupBy("group").applyInPandas(place, "id long, length long, sequence_id long, offset long"))


def best_fit_packed(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    A document is its token ids and an end id. Only one longer than ``length``
    is cut, into pieces of ``length`` tokens, the first of which may be
    shorter. ``ids`` are little-endian 32-bit numbers. A null text is its end
    id alone, like an empty one; repeated rows are packed each; an empty table
    gives no rows. Texts are tokenized once. Later rounds move numbers, not
    tokens, in groups of about ``PIECES_PER_GROUP`` pieces, and only pieces
    that they place are shuffled, once.
    """
    pieces = written(_pieces(docs, tokenizer_path, length, end_id), "pieces")
    left, groups, later = pieces.where("sequence_id is null"), None, []
    while count := left.count():
        before, groups = groups, -(-count // PIECES_PER_GROUP)
        last = groups == 1 or (before is not None and groups > before // 2)
        placed = written(_round(left, groups, length, 0 if last else length - MOST_ROOM), "placed-pieces")
        later.append(placed.where("sequence_id is not null").select("id", "sequence_id", "offset"))
        if last:
            break
        left = placed.where("sequence_id is null")
    columns = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    found = pieces.where("sequence_id is not null").select(columns)
    for placed in later:
        found = found.unionByName(pieces.where("sequence_id is null").drop("sequence_id", "offset").join(placed, "id").select(columns))
    return found
