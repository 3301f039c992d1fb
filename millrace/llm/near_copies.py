"""Near copies of texts: 64-bit SimHash, looked up by Golay-code keys.

A fingerprint is cut into three segments. The binary Golay code puts every
23-bit word within three bits of exactly one codeword, and two words that
differ in at most two bits always have a codeword within four bits of both.
So a segment's keys are all codewords within four bits of it: one or six.
If two fingerprints differ in at most four bits, then two of their three
segments differ in at most two bits each, and they share a key made of one
codeword of each. Fingerprints that share a key are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.tables import written

HASH_SEED = 42
GENERATOR = 0b110001110101  # of the (23, 12) Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, width
MOST_BITS = 4


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` as a signed 64-bit number; no words: 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    n = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > n, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", simhash("text"))


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache
def _near_codewords() -> np.ndarray:
    """For each remainder, the one or six error patterns of up to four bits that lead to a codeword (-1: none)."""
    found: dict[int, list[int]] = {}
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    for pattern, rest in zip(patterns.tolist(), _remainder(patterns).tolist()):
        found.setdefault(rest, []).append(pattern)
    return np.array([(found[r] + [-1] * 5)[:6] for r in range(2048)])


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every key of the given fingerprints (int64): row, key, and whether each of its two codewords is the nearest."""
    codes = []
    for first, width in SEGMENTS:
        part = (fingerprints >> first) & ((1 << width) - 1)
        errors = _near_codewords()[_remainder(part)]
        codes.append(np.where(errors >= 0, (part[:, None] ^ errors) >> 11, -1))
    rows, keys, first, second = [], [], [], []
    for table, (a, b) in enumerate(combinations(range(3), 2)):
        row, i, j = np.nonzero((codes[a] >= 0)[:, :, None] & (codes[b] >= 0)[:, None, :])
        rows.append(row)
        keys.append(table << 24 | codes[a][row, i] << 12 | codes[b][row, j])
        first.append(i == 0)
        second.append(j == 0)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(first), np.concatenate(second)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = batch["fingerprint"].to_numpy(np.int64)
        for at in range(0, len(values), 2000):
            part = values[at:at + 2000]
            row, key, first, second = golay_keys(part)
            yield pd.DataFrame({"key": key, "fingerprint": part[row], "first": first, "second": second})


def _once(key: Column, differing: Column, first: Column, second: Column) -> Column:
    """Whether a pair counts under this key: few of the many keys that close fingerprints share will do.

    The table must be the first whose two segments differ in at most two bits
    each, and equal segments must meet in their nearest codeword.
    """
    masks = [((1 << width) - 1) << start for start, width in SEGMENTS]
    bits = [F.bit_count(differing.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for m in masks]
    earlier, table = F.lit(False), F.shiftright(key, 24)
    counts = F.lit(False)
    for number, (a, b) in enumerate(combinations(range(3), 2)):
        close = (bits[a] <= 2) & (bits[b] <= 2)
        counts = counts | ((table == number) & close & ~earlier & (first | (bits[a] > 0)) & (second | (bits[b] > 0)))
        earlier = earlier | close
    return counts


def linked_fingerprints(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``most_bits`` (up to 4) bits.

    The join is a merge join: each fingerprint has about 80 keys, which Spark's
    estimate doesn't count, so it would broadcast them all.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find differences of up to {MOST_BITS} bits, not {most_bits}")
    keyed = fingerprints.select("fingerprint").distinct().mapInPandas(_keyed, "key long, fingerprint long, first boolean, second boolean")
    a, b = keyed.alias("a"), keyed.alias("b")
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    near = (F.bit_count(differing) <= most_bits) & _once(F.col("a.key"), differing, F.col("a.first"), F.col("a.second"))
    return (a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct())


def near_copy_groups(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint (long), component_id, root.

    component_id is the smallest doc_id reachable over links; components whose
    ids are null or repeat can share it. ``root``, the smallest fingerprint
    reachable, is one component's alone. Documents with
    equal fingerprints count as one node, so thousands of copies cost no more
    than one. A null text has no words, like an empty one, and fingerprint 0.
    A null doc_id gets a row too; it names a component only if all its ids are
    null. Other columns are ignored.
    """
    marked = written(with_fingerprints(docs.select("doc_id", "text"), shingle)
                     .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(linked_fingerprints(nodes, most_bits))
    placed = (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def without_near_copies(docs: DataFrame, shingle: int = 4, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Rows that repeat both id and text count once. All columns are kept.
    """
    groups = near_copy_groups(docs, shingle, most_bits)
    kept = (groups.groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")))
    marked = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = marked["doc_id"].eqNullSafe(kept["kept_id"]) & (marked["_text_hash"] == kept["kept_hash"])
    return marked.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
