"""Near copies among embedding vectors, found through a pivot-permutation index.

A vector is described by its nearest reference vectors (pivots), in order. An
inverted list for each label and pivot holds the vectors that are near it. Two
vectors of a list that share enough near pivots are compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.tables import written

LEAST_COSINE = 0.93
NEAR_PIVOTS = 12
LEAST_SHARED = 2
PIVOTS_PER_ROOT = 2
CHUNK = 20_000
ROWS_AT_ONCE = 64


def unit(vectors: pd.Series | list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_pivots(vectors: np.ndarray, pivots: np.ndarray, n: int) -> np.ndarray:
    """Indices of the ``n`` nearest pivots of each unit vector, nearest first."""
    likeness = vectors @ pivots.T
    n = min(n, len(pivots))
    top = np.argpartition(-likeness, n - 1, axis=1)[:, :n]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(likeness, top, 1), axis=1, kind="stable"), 1)


def thinned(pivots: np.ndarray, most_cosine: float) -> np.ndarray:
    """Unit pivots without those whose cosine with an earlier one is ``most_cosine`` or more.

    Otherwise a dense group of vectors would hold many pivots, and its members
    would each list different ones.
    """
    kept = pivots[:0]
    for at in range(0, len(pivots), 1_000):
        block = pivots[at:at + 1_000]
        block = block[(block @ kept.T < most_cosine).all(axis=1)]
        likeness, own = block @ block.T, []
        for i in range(len(block)):
            if (likeness[i, own] < most_cosine).all():
                own.append(i)
        kept = np.vstack([kept, block[own]])
    return kept


def _joined(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (each node's smallest known node) after links between nodes ``a`` and ``b``."""
    while (apart := roots[a] != roots[b]).any():
        x, y = roots[a][apart], roots[b][apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while ((above := roots[roots]) != roots).any():
            roots = above
    return roots


def _compared(least_cosine: float, least_shared: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links within one chunk of a list, or between two: (key, root, links) of each linked vector."""
        pivot = int(group["pivot"].iloc[0])
        first, last = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        part, vectors, near = group["part"].to_numpy(), unit(group["vector"]), np.stack(group["near"])
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == last)
        needed = min(least_shared, near.shape[1])  # vectors of a rare length may have a single pivot
        keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        links, roots = np.zeros(len(group), np.int64), np.arange(len(group))
        for at in range(0, len(left), ROWS_AT_ONCE):
            a, b = np.nonzero(vectors[left[at:at + ROWS_AT_ONCE]] @ vectors[right].T >= least_cosine)
            a, b = left[at + a], right[b]
            if first == last:
                a, b = a[a < b], b[a < b]
            for i in range(0, len(a), 50_000):
                x, y = a[i:i + 50_000], b[i:i + 50_000]
                shared = (near[x][:, :, None] == near[y][:, None, :]).any(axis=2)
                # a pair stands in the list of each pivot it shares, and counts in the first
                own = (shared.sum(axis=1) >= needed) & (np.where(shared, near[x], np.iinfo(np.int32).max).min(axis=1) == pivot)
                x, y = x[own], y[own]
                np.add.at(links, x, copies[y])
                np.add.at(links, y, copies[x])
                roots = _joined(roots, x, y)
        some = links > 0
        return pd.DataFrame({"key": keys[some], "root": keys[roots][some], "links": links[some]})

    return compare


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, near: int = NEAR_PIVOTS,
                 least_shared: int = LEAST_SHARED) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding and label. Only vectors of one label are
    compared; a vector that is null, zero or has a null or non-finite component,
    or whose label is null, has no links. Equal vectors count as one with
    several copies. The pivots are about ``PIVOTS_PER_ROOT`` times the square
    root of the number of distinct vectors, chosen by hash, without those that
    would be linked to another; every vector is listed. Long lists are compared
    in chunks, so no task holds a list. Vectors of different lengths are never linked.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = written(vectors.select("vec_id", "label", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("key")), "vectors")
    nodes = written(rows.where("key is not null").groupBy("key", "label", "embedding")
                    .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "distinct-vectors")
    wanted = 1 + int(PIVOTS_PER_ROOT * math.sqrt(nodes.count()))
    chosen = nodes.orderBy(F.hash("key"), "key").limit(wanted).select("embedding").toPandas()["embedding"]
    pivots = {n: thinned(unit([v for v in chosen if len(v) == n]), least_cosine) for n in {len(v) for v in chosen}}

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, same in batch.groupby(batch["embedding"].map(len)):
                if n not in pivots:
                    tops = np.zeros((len(same), 1), np.int64)
                else:
                    tops = near_pivots(unit(same["embedding"]), pivots[n], near)
                yield pd.DataFrame({"label": same["label"], "length": n, "key": same["key"], "copies": same["copies"],
                                    "near": list(tops.astype(np.int32)), "vector": same["embedding"]})

    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["embedding"].dataType.simpleString()
    described = nodes.select("label", "key", "copies", "embedding").mapInPandas(
        listed, f"label {label}, length int, key long, copies long, near array<int>, vector {kind}")
    lists = ["label", "length", "pivot"]
    postings = described.withColumn("pivot", F.explode("near"))
    sizes = postings.groupBy(*lists).agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts"))
    chunked = (postings.join(sizes, lists).withColumn("part", F.pmod(F.xxhash64("key", "pivot"), "parts").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))
    links = written(chunked.groupBy(*lists, "low", "high").applyInPandas(
        _compared(least_cosine, least_shared), "key long, root long, links long"), "vector-links")
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("key").alias("a"), F.col("root").alias("b")))
    placed = (nodes.select("key", "copies", "first_id").join(counts, "key", "left")
              .join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = placed.join(named, "root").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("vec_id", "key").join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
