"""Packing documents into token sequences of a target mixture, by deficit round-robin.

Each source is a queue of tokens: its documents in stored order, each followed
by an end id. A sequence gives every source credit for its share of the
tokens; the source with the largest credit is served first, takes all its
credit but at least ``LEAST_PIECE`` tokens, and carries what it owes or is
still owed to the next sequence. The same round-robin first deals the queues
out to blocks of sequences, so that any task can work out the sequences of a
block by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import written
from millrace.llm.token_ids import ID, encoder

LENGTH = 2048
END_ID = 1
AT_ONCE = 250  # documents a task works on together
LEAST_PIECE = 256
BLOCK = 1024
MOST_BLOCKS = 10_000
MOST_BROADCAST_ROWS = 1_000_000


class Dealt(NamedTuple):
    """Runs of tokens in the order they are laid out: each takes the next ``count`` tokens of its queue."""

    queue: np.ndarray
    count: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def deal(sizes: np.ndarray, length: int, least: int) -> Dealt:
    """Lay queues of ``sizes`` tokens out in windows of ``length``, by deficit round-robin.

    Every token is dealt once; only the last window may be short.
    """
    left, total = sizes.astype(np.int64).copy(), int(sizes.sum())
    share, credit = left / max(total, 1), np.zeros(len(left))
    runs = []
    for window in range(-(-total // length)):
        room = size = min(length, int(left.sum()))
        credit += share * size
        while room:
            at = int(np.argmax(np.where(left > 0, credit, -np.inf)))
            take = min(room, int(left[at]), max(int(credit[at]), least))
            runs.append((at, take, window, size - room))
            left[at] -= take
            credit[at] -= take
            room -= take
    return Dealt(*np.array(runs, np.int64).reshape(-1, 4).T)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, source, ids, tokens of each document, and its place: ``before`` tokens of its source in its ``part``."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_text, end = encoder(tokenizer_path), np.array([end_id], ID).tobytes()
        part, queued = TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                rows = batch.iloc[at:at + AT_ONCE]
                ids = [encode_text(t or "").tobytes() + end for t in rows["text"]]
                before = []
                for source, i in zip(rows["source"], ids):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + len(i) // 4
                yield rows[["doc_id", "source"]].assign(part=part, before=before, ids=ids, tokens=[len(i) // 4 for i in ids])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "source", "text").mapInPandas(
        encode, f"doc_id {kind}, source string, part int, before long, ids binary, tokens long")


class Layout:
    """Where each token of each queue goes; blocks of sequences are worked out on demand."""

    def __init__(self, sizes: np.ndarray, length: int = LENGTH, least: int = LEAST_PIECE):
        self.length, self.least = length, least
        self.sequences = max(BLOCK, -(-int(sizes.sum()) // (length * MOST_BLOCKS)))
        dealt = deal(sizes, length * self.sequences, 1)
        blocks = int(dealt.window[-1]) + 1 if len(dealt.window) else 0
        self.shares = np.zeros((blocks, len(sizes)), np.int64)
        np.add.at(self.shares, (dealt.window, dealt.queue), dealt.count)
        self.starts = np.vstack([np.zeros((1, len(sizes)), np.int64), self.shares.cumsum(axis=0)])
        self.kept: dict[int, list[tuple[np.ndarray, ...]]] = {}

    def __getstate__(self):
        return self.__dict__ | {"kept": {}}

    def block(self, at: int) -> list[tuple[np.ndarray, ...]]:
        """Per queue: first token, end, sequence and offset of each run of the block."""
        if at not in self.kept:
            if len(self.kept) >= 64:
                self.kept.pop(next(iter(self.kept)))
            dealt, runs = deal(self.shares[at], self.length, self.least), []
            for queue in range(self.shares.shape[1]):
                own = dealt.queue == queue
                ends = self.starts[at, queue] + dealt.count[own].cumsum()
                runs.append((ends - dealt.count[own], ends, dealt.window[own] + at * self.sequences, dealt.offset[own]))
            self.kept[at] = runs
        return self.kept[at]

    def pieces(self, queue: int, start: int, count: int) -> Iterator[tuple[int, int, int, int]]:
        """(start in the document, length, sequence, offset) of each piece of the queue's tokens from ``start``."""
        end, at = start + count, int(np.searchsorted(self.starts[:, queue], start, "right")) - 1
        while start < end:
            first, last, sequence, offset = self.block(at)[queue]
            i = int(np.searchsorted(last, start, "right"))
            while start < end and i < len(last):
                stop = min(end, int(last[i]))
                yield start - end + count, stop - start, int(sequence[i]), int(offset[i]) + start - int(first[i])
                start, i = stop, i + 1
            at += 1


def packed(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, least: int = LEAST_PIECE,
           end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, source, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` are the piece's token ids as little-endian 32-bit numbers. Every
    token of every document lies in exactly one piece, and every sequence but
    the last holds exactly ``length`` tokens, in which each source has about
    the share it has in all tokens. A null or empty text is its end id alone;
    a null source is a queue of its own; repeated rows are packed each. Texts
    are tokenized once and never shuffled; the driver gets one number per
    source.
    """
    tokens = written(tokenized(docs, tokenizer_path, end_id), "tokens")
    parts = tokens.groupBy("part", "source").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("part").alias("at"), F.col("source").alias("queue"),
                          F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    totals = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    queues = {s: i for i, s in enumerate(sorted(totals, key=lambda s: (s is None, s or "")))}
    layout = Layout(np.array([totals[s] for s in queues], np.int64), length, least)

    @F.pandas_udf("array<struct<start:long,length:long,sequence_id:long,offset:long>>")
    def pieces(source: pd.Series, first: pd.Series, count: pd.Series) -> pd.Series:
        names = ["start", "length", "sequence_id", "offset"]
        return pd.Series([[dict(zip(names, piece)) for piece in layout.pieces(queues[s], f, n)]
                          for s, f, n in zip(source, first, count)], dtype=object)

    starts = F.broadcast(starts) if parts.count() <= MOST_BROADCAST_ROWS else starts
    found = (tokens.join(starts, (tokens["part"] == starts["at"]) & tokens["source"].eqNullSafe(starts["queue"]))
             .select("doc_id", "source", "ids", F.col("tokens").alias("doc_tokens"),
                     F.inline(pieces("source", F.col("first") + F.col("before"), "tokens"))))
    ids = F.substring("ids", (4 * F.col("start") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return found.select("doc_id", "source", "start", "length", ids.alias("ids"), "doc_tokens", "sequence_id", "offset")
