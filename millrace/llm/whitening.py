"""Whitening embedding vectors by principal components of exact whole-number sums.

Entries become whole numbers. Each task packs the bits of its vectors into
words: one word holds the same bit of the same dimension for 64 vectors. The
sum of products of two dimensions is then the number of shared bits of each
two bit planes, weighted by their places. Nothing is rounded until the sums
over all vectors are centred.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import written

SCALE = 1024
SHIFT = 100_000
COMPONENTS = 8
ROWS_AT_ONCE = 16_384
MOST_ENTRY = 2.0 ** 50  # larger entries have no whole number in 64 bits
LONG = 2 ** 63


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """floor(SCALE * entry) + SHIFT of each entry of vectors of one length."""
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE).astype(np.int64) + SHIFT


def bit_planes(x: np.ndarray) -> np.ndarray:
    """Words by (dimension, bit): bit ``b`` of dimension ``d`` of 64 rows at a time. ``x`` holds no negative number."""
    rows, dimensions = x.shape
    bits = max(1, int(x.max()).bit_length())
    padded = np.zeros((dimensions, -(-rows // 64) * 64), np.int64)
    padded[:, :rows] = x.T
    planes = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)]
    return np.stack(planes, axis=1)


def exact_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each column of ``x`` and of the products of each two columns, as Python's whole numbers."""
    least = x.min(axis=0)
    planes = bit_planes(x - least)
    dimensions, bits, _ = planes.shape
    flat = planes.reshape(dimensions * bits, -1)
    shared = np.zeros((len(flat), len(flat)), np.int64)
    for i, plane in enumerate(flat):
        shared[i, i:] = np.bitwise_count(flat[i:] & plane).sum(axis=1, dtype=np.int64)
    shared += np.triu(shared, 1).T
    shared = shared.reshape(dimensions, bits, dimensions, bits)
    places = np.array([1 << b for b in range(bits)], object)
    moved = (np.einsum("aiai->ai", shared).astype(object) * places).sum(axis=1)
    products = np.einsum("aibj->abij", shared).astype(object)
    products = (products * (places[:, None] * places)).sum(axis=(2, 3))
    least = least.astype(object)  # back from x - least to x
    return moved + len(x) * least, products + np.outer(moved, least) + np.outer(least, moved) + len(x) * np.outer(least, least)


def _scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of this task's vectors, a row for each dimension; whole numbers of any size travel as text."""
    sums: dict[int, tuple] = {}
    for batch in batches:
        for length, same in batch.groupby(batch["embedding"].map(len)):
            for at in range(0, len(same), ROWS_AT_ONCE):
                x = whole_numbers(same["embedding"].iloc[at:at + ROWS_AT_ONCE])
                n, total, products = sums.get(length, (0, 0, 0))
                own_total, own_products = exact_sums(x)
                sums[length] = n + len(x), total + own_total, products + own_products
    for length, (n, total, products) in sums.items():
        yield pd.DataFrame({"length": length, "dimension": range(length), "n": n, "total": [str(t) for t in total],
                            "products": [[str(p) for p in row] for row in products]})


def _added(rows: pd.DataFrame) -> pd.DataFrame:
    products = sum(np.array([int(p) for p in row], object) for row in rows["products"])
    return pd.DataFrame({"length": rows["length"].iloc[:1], "dimension": rows["dimension"].iloc[:1], "n": rows["n"].sum(),
                         "total": str(sum(map(int, rows["total"]))), "products": [[str(p) for p in products]]})


class Fit(NamedTuple):
    """What ``n`` vectors of one length have in common."""

    n: int
    total: np.ndarray  # per dimension, Python's whole numbers
    values: np.ndarray  # eigenvalues, falling
    components: np.ndarray  # unit eigenvectors, a row each
    explained: np.ndarray


def principal(n: int, total: np.ndarray, products: np.ndarray, most: int) -> Fit:
    """The first components of the covariance, which is centred in whole numbers."""
    centred = n * products - np.outer(total, total)
    covariance = (centred / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:most], vectors.T[::-1][:most]
    spread = float(np.trace(covariance))
    values = np.where(values > len(total) * np.finfo(float).eps * spread, values, 0.0)
    return Fit(n, total, values, vectors, values / spread if spread else values)


def _whitened(vectors: pd.Series, fit: Fit) -> tuple[list, list]:
    """Per vector the exact sum of (n*x - total)^2, None beyond 64 bits, and its whitened entries."""
    mean, rest = (np.array(part, np.int64) for part in zip(*(divmod(t, fit.n) for t in fit.total)))
    apart = whole_numbers(vectors) - mean
    entries = (apart - rest / fit.n) @ fit.components.T / np.sqrt(np.where(fit.values > 0, fit.values, np.nan))
    exact = apart if np.abs(apart).max(initial=0) < 2 ** 20 and fit.n < 2 ** 30 else apart.astype(object)
    squares, mixed, own = (exact * exact).sum(axis=1), (exact * rest).sum(axis=1), sum(int(r) ** 2 for r in rest)
    deviations = [fit.n ** 2 * int(a) - 2 * fit.n * int(b) + own for a, b in zip(squares, mixed)]
    return [d if d < LONG else None for d in deviations], [[None if e != e else e for e in row] for row in entries.tolist()]


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    ``vectors`` has vec_id and embedding. A vector that is null, empty or holds
    a null, non-finite or enormous (2^50 and more) entry is left out; repeated
    rows count each. Vectors of different lengths are fitted apart. A vector of
    fewer dimensions has fewer components. A component along which the vectors
    don't vary has a null ``whitened`` and explains 0. ``deviation`` is null
    where it exceeds 64 bits. ``identity_error`` is the largest error of the
    whitened entries' covariance, null if nothing varies. What reaches the
    driver depends on the vectors' length, not on their number.
    """
    fine = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(F.abs(c) < MOST_ENTRY, F.lit(False))), F.lit(False))
    usable = vectors.where(fine).select("vec_id", "embedding")
    sums = "length int, dimension int, n long, total string, products array<string>"
    added = usable.select("embedding").mapInPandas(_scatter, sums).groupBy("length", "dimension").applyInPandas(_added, sums)
    fits = {}
    for length, rows in added.toPandas().groupby("length"):
        rows = rows.sort_values("dimension")
        total, products = ([int(t) for t in rows["total"]], [[int(p) for p in row] for row in rows["products"]])
        fits[length] = principal(int(rows["n"].iloc[0]), np.array(total, object), np.array(products, object), components)

    @F.pandas_udf("n long, deviation long, explained array<double>, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(index=batch.index, columns=["n", "deviation", "explained", "whitened"], dtype=object)
            for length, same in batch.groupby(batch.map(len)):
                fit = fits[length]
                deviations, entries = _whitened(same, fit)
                found.loc[same.index] = pd.DataFrame({"n": fit.n, "deviation": pd.Series(deviations, dtype=object), "explained": [fit.explained.tolist()] * len(same),
                                                      "whitened": entries}).set_axis(same.index)
            yield found

    placed = written(usable.select("vec_id", F.size("embedding").alias("length"), project("embedding").alias("p")).select("vec_id", "length", "p.*"), "whitened")
    entry = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i in range(components) for j in range(i, components)]
    error = placed.groupBy("length").agg(F.greatest(*errors, F.lit(None)).alias("error")).agg(F.max("error")).first()[0]
    return placed.select("vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c"), "n", "deviation").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", F.lit(error).cast("double").alias("identity_error"))
