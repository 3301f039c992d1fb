"""Mixing sources to target weights: random order, prefix sums, exact budgets."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
WEIGHTS = (1, 2, 3)
MOST_EPOCHS = 3
ROWS_PER_RANGE = 2_000


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    the sum of all sizes. No source gives more than ``most_epochs`` times its
    size; what it can't give is shared among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = Fraction(sum(sizes.values())), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and left * weight[s] / total > most_epochs * sizes[s]]
        for s in full or open_:
            targets[s] = Fraction(most_epochs * sizes[s]) if full else left * weight[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return {s: float(t) for s, t in targets.items()}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
          seed: int = 0) -> DataFrame:
    """One row per document: doc_id, key, size, source_size, target, taken.

    Every document gets a hash-random key from ``seed``, its id and its text,
    so reruns agree. Within a source, documents in key order are taken whole as
    often as the budget holds the source, then once more up to the exact word
    at which the budget ends. The keys are cut into ranges of about
    ``ROWS_PER_RANGE`` documents; running sums within a range plus the sums of
    the ranges before it give each document's place, so no task holds a
    source. Only the sources' sizes, a number each, come to the driver.
    A null or empty text has size 0 and is never taken; a null source is a
    source of its own; an empty table gives no rows.
    """
    sized = written(docs.select("doc_id", "source", _key(seed).alias("key"),
                                word_count(F.col("text")).alias("size")), "sizes")
    totals = {r["source"]: (r["size"], r["n"]) for r in
              sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()}, weights, most_epochs)
    rows = [(s, size, targets[s], 1 + n // ROWS_PER_RANGE) for s, (size, n) in totals.items()]
    budgets = docs.sparkSession.createDataFrame(rows, "name string, source_size long, target double, ranges long")
    keyed = (sized.join(budgets, sized["source"].eqNullSafe(budgets["name"])).drop("name")
             .withColumn("range", F.floor((F.col("key") / F.lit(2.0 ** 64) + 0.5) * F.col("ranges"))))
    in_range = Window.partitionBy("source", "range").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("before", F.sum("size").over(in_range) - F.col("size"))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("name"), F.col("range").alias("at"),
                           F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("start"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    return (placed.join(starts, placed["source"].eqNullSafe(starts["name"]) & (placed["range"] == starts["at"]))
            .select("doc_id", "key", "size", "source_size", "target",
                    (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
                    seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time a document is taken.

    A document at the end of its source's budget gives its first words only,
    with their white space as it was; ``n_chars``, if there, is set anew. Rows
    that repeat both id and text share evenly what they give together.
    """
    plan = mixed(docs, weights, most_epochs, seed).where("taken > 0").groupBy("key").agg(
        F.first("size").alias("_size"), F.floor(F.avg("taken")).alias("_taken")).withColumnRenamed("key", "_planned")
    marked = docs.withColumn("_key", _key(seed))
    taken = (marked.join(plan, marked["_key"] == plan["_planned"])
             .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
             .withColumn("_words", F.least(F.col("_size"), F.col("_taken") - (F.col("_epoch") - 1) * F.col("_size"))))
    pieces = F.split("text", WORD_END)
    text = F.when(F.col("_words") < F.col("_size"), F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), ""))
    taken = taken.withColumn("text", text.otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        taken = taken.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return taken.select(*docs.columns)
