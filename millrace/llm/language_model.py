"""Scoring texts with a class-based bigram model.

Exchange clustering puts every word in the class in which it makes class
bigrams most likely. A word's probability is that of its class after the class
before it, times its share of the class.

The commonest words are clustered against one another first. Each sweep then
counts the classes around every other common word, and a grouped job moves it
to its best class. Rare words, however many, are placed last by the classes
around each of their occurrences. Texts are read as word numbers throughout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import written

END = b"\n"  # no word holds white space
CLASSES = 32
FIRST_WORDS = 1000
FIRST_SWEEPS = 8
SWEEPS = 2
COMMON_WORDS = 200_000
MOST_COUNTED = 400_000
BLOCK = 1024  # words whose surroundings travel together: 2 * CLASSES counts each, numbered by 16 bits
DISCOUNT = 0.5
PRIOR = 10


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """(word: binary, count) over all of ``texts``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_of(text))
                if len(seen) > MOST_COUNTED:
                    yield pd.DataFrame({"word": list(seen), "count": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "count": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def common_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """The words above the lowest count that at most ``most`` words reach, commonest first, and the end token."""
    size = F.floor(F.log2("count") * 8)
    found, lowest = 0, None
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # a few hundred sizes
        found += row["count"]
        if found > most:
            break
        lowest = row["size"]
    chosen = (size >= lowest if lowest is not None else F.lit(False)) | (F.col("word") == F.lit(END))
    top = counts.where(chosen).toPandas()
    top["word"] = top["word"].map(bytes)
    top = top.sort_values(["count", "word"], ascending=[False, True])
    return top["word"].tolist(), top["count"].to_numpy(np.int64)


def numbered(docs: DataFrame, training: Column, words: list[bytes]) -> DataFrame:
    """row, doc_id, learned, ids (32-bit places in ``words``, -1: not there) and the ``others`` of each text."""
    known = docs.sparkSession.sparkContext.broadcast(words)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = {w: i for i, w in enumerate(known.value)}
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows, ids, others = batch.iloc[at:at + 200], [], []
                for text in rows["text"]:
                    tokens = words_of(text)
                    places = np.fromiter(map(index.get, tokens, repeat(-1)), np.int32, len(tokens))
                    ids.append(places.tobytes())
                    others.append([tokens[i] for i in np.flatnonzero(places < 0)])
                yield rows[["doc_id", "learned"]].assign(ids=ids, others=others)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("learned"), "text").mapInPandas(
        read, f"doc_id {kind}, learned boolean, ids binary, others array<binary>")
    return written(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")


def _running(ids: pd.Series, end: int) -> np.ndarray:
    """Word numbers of several texts in a row; each text ends with the end token, and so does what is before the first."""
    return np.concatenate([[end], np.frombuffer(b"".join(ids), np.int32)])


def bigrams(texts: DataFrame, kinds: np.ndarray, n: int, end: int) -> np.ndarray:
    """How often each of ``n`` kinds of words follows each other one; ``kinds`` of each word, -1: none, also last."""
    shared = texts.sparkSession.sparkContext.broadcast(kinds)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(n * n, np.int64)
        for batch in batches:
            path = shared.value[_running(batch["ids"], end)].astype(np.int64)
            both = (path[:-1] >= 0) & (path[1:] >= 0)
            seen += np.bincount(path[:-1][both] * n + path[1:][both], minlength=n * n)
        pairs = np.flatnonzero(seen)
        yield pd.DataFrame({"pair": pairs, "count": seen[pairs]})

    found = texts.select("ids").mapInPandas(count, "pair int, count long").groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
    table = np.zeros(n * n, np.int64)
    table[found["pair"].to_numpy(np.int64)] = found["count"]
    return table.reshape(n, n)


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def gains(table: np.ndarray, right: np.ndarray, left: np.ndarray, itself: float = 0) -> np.ndarray:
    """What the log-likelihood of the class bigrams ``table`` gains from a word, for each class it may join.

    ``right`` and ``left`` count the classes after and before the word,
    ``itself`` how often it follows itself; ``table`` is without the word.
    """
    rows, columns = table + right, table + left[:, None]
    gain = (_plogp(rows) - _plogp(table)).sum(axis=1) + (_plogp(columns) - _plogp(table)).sum(axis=0)
    own, both = np.diag(table), right + left + itself
    gain += _plogp(own + both) - _plogp(own + right) - _plogp(own + left) + _plogp(own)
    follows, leads = table.sum(axis=0) + right, table.sum(axis=1) + left  # the word's neighbours stay where they are
    return gain - (_plogp(follows + left.sum() + itself) - _plogp(follows) + _plogp(leads + right.sum() + itself) - _plogp(leads))


def exchange_classes(counts: np.ndarray, classes: int = CLASSES, sweeps: int = FIRST_SWEEPS) -> np.ndarray:
    """Class of each word from its bigrams: words move one at a time to the class that makes class bigrams most likely."""
    n = len(counts)
    counts = counts.astype(np.float64)
    placed = np.arange(n) % classes
    member = np.eye(classes)[placed]
    after, before = counts @ member, counts.T @ member  # of each word: classes after it, classes before it
    table = member.T @ after
    order = np.argsort(-counts.sum(axis=1), kind="stable")
    for _ in range(sweeps):
        moved = 0
        for w in order:
            old, itself = placed[w], counts[w, w]
            if not (after[w].any() or before[w].any()):
                continue
            right, left = after[w].copy(), before[w].copy()
            right[old] -= itself
            left[old] -= itself
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= itself
            gain = gains(table, right, left, itself)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += itself
            if new != old:
                placed[w] = new
                moved += 1
                after[:, old] -= counts[:, w]
                after[:, new] += counts[:, w]
                before[:, old] -= counts[w]
                before[:, new] += counts[w]
        if not moved:
            break
    return placed


def fits(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What one more word gains in each class from the class before it, [before, own], and after it, [own, after].

    This is the slope of the log-likelihood of the class bigrams ``table``; it
    holds for words that are rare beside a whole class.
    """
    logs = np.log(np.maximum(table, 0.5))
    return logs - np.log(np.maximum(table.sum(axis=0), 1)), logs - np.log(np.maximum(table.sum(axis=1), 1))[:, None]


def swept(texts: DataFrame, placed: np.ndarray, first: int, end: int) -> np.ndarray:
    """``placed`` after each word but the ``first`` ones moved to its best class; -1: not placed before.

    Tasks count the classes around each word; the words are then dealt out to
    blocks, whose counts are added up and compared with the class bigrams.
    """
    words, (enter, leave) = len(placed) - 1, fits(bigrams(texts, placed, CLASSES, end))
    blocks = -(-words // BLOCK)
    shared = texts.sparkSession.sparkContext.broadcast(placed)

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((BLOCK * blocks, 2 * CLASSES), np.int32)
        for batch in batches:
            ids = _running(batch["ids"], end)
            path = shared.value[ids]
            for word, other, side in ((ids[1:], path[:-1], 0), (ids[:-1], path[1:], CLASSES)):
                both = (word >= first) & (other >= 0)
                np.add.at(seen.reshape(-1), word[both] * 2 * CLASSES + other[both] + side, 1)
        dealt = [seen[block::blocks].reshape(-1) for block in range(blocks)]
        cells = [np.flatnonzero(counts) for counts in dealt]
        yield pd.DataFrame({"block": np.arange(blocks), "cells": [c.astype(np.uint16).tobytes() for c in cells],
                            "counts": [counts[c].tobytes() for counts, c in zip(dealt, cells)]})

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells, counts in zip(batch["block"], batch["cells"], batch["counts"]):
                total = totals.setdefault(block, np.zeros(BLOCK * 2 * CLASSES))
                total[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.int32)
        for block, total in totals.items():
            total, own = total.reshape(BLOCK, -1), np.arange(block, words, blocks)
            best = (total[:, :CLASSES] @ enter + total[:, CLASSES:] @ leave.T).argmax(axis=1)[:len(own)]
            yield pd.DataFrame({"word": own, "class": best})[own >= first]

    found = (texts.select("ids").mapInPandas(around, "block int, cells binary, counts binary").repartition("block")
             .mapInPandas(choose, "word int, class int").toPandas())
    placed = placed.copy()
    placed[found["word"].to_numpy(np.int64)] = found["class"]
    return placed


def rare_tokens(texts: DataFrame, placed: np.ndarray, end: int) -> DataFrame:
    """row, learned, at, word, before, after: each token that is no common word, and the classes beside it (-1: rare too)."""
    shared = texts.sparkSession.sparkContext.broadcast(placed)

    def beside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = _running(batch["ids"], end)
            path, rare = shared.value[ids], np.flatnonzero(ids[1:] < 0) + 1
            lengths = batch["others"].map(len).to_numpy(np.int64)
            yield pd.DataFrame({
                "row": np.repeat(batch["row"].to_numpy(), lengths), "learned": np.repeat(batch["learned"].to_numpy(), lengths), "at": rare,
                "word": [w for words in batch["others"] for w in words], "before": path[rare - 1],
                "after": np.append(path, -1)[rare + 1]})

    return texts.select("row", "learned", "ids", "others").mapInPandas(
        beside, "row long, learned boolean, at int, word binary, before int, after int")


def placed_rare(tokens: DataFrame, table: np.ndarray) -> DataFrame:
    """word, class, count of each rare word: the class that the classes beside its occurrences make most likely."""
    enter, leave = fits(table)
    sums = [F.sum(F.coalesce(F.get(F.lit(enter[:, c].tolist()), F.col("before")), F.lit(0.0))
                  + F.coalesce(F.get(F.lit(leave[c].tolist()), F.col("after")), F.lit(0.0))) for c in range(len(table))]
    words = tokens.repartition("word").groupBy("word").agg(F.count("*").alias("count"), F.array(*sums).alias("fit"))
    return words.select("word", (F.array_position("fit", F.array_max("fit")) - 1).cast("int").alias("class"), "count")


class ClassModel(NamedTuple):
    """Class bigrams of a text and how many different words each class has."""

    table: np.ndarray
    types: np.ndarray

    def steps(self) -> np.ndarray:
        """log10 of the probability of each class after each other one, over the size of the class.

        The last row and column stand for unseen words. They share what
        ``DISCOUNT`` takes from the count of each seen word, so that the
        probabilities of all words add up to 1 after any word.
        """
        n, sizes = len(self.table), self.table.sum(axis=0)
        if not sizes.any():
            return np.zeros((n + 1, n + 1))
        share = sizes / sizes.sum()
        follow = np.vstack([self.table, np.zeros(n)])
        follow = (follow + PRIOR * share) / (follow.sum(axis=1, keepdims=True) + PRIOR) / np.maximum(sizes, 1)
        return np.log10(np.maximum(np.column_stack([follow, follow @ (DISCOUNT * self.types)]), 1e-300))


def scored(docs: DataFrame, training: Column, common: int = COMMON_WORDS, sweeps: int = SWEEPS) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    The models learn from the rows for which ``training`` is true. ``score`` is
    the class model's log10 probability of the whole text and its end;
    ``base_score`` that of single words with one added to each count. A null
    text is empty; rows may repeat; with nothing to learn from, every text has
    probability 1.

    Counts and classes cover every word. At most ``common`` words are sent to
    all tasks; the others, none of which is common, are joined.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep places the common words")
    counts = written(word_counts(docs.where(training)), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words, seen = common_words(counts, common)
    end = words.index(END) if words else -1
    texts = numbered(docs, training, words)
    learned = texts.where("learned")

    first = min(len(words), FIRST_WORDS)
    placed = np.full(len(words) + 1, -1, np.int32)  # the last one stands for all that are not common
    kinds = placed.copy()
    kinds[:first] = np.arange(first)
    if words:
        placed[:first] = exchange_classes(bigrams(learned, kinds, first, end))
        for _ in range(sweeps):
            placed = swept(learned, placed, first, end)
    table = bigrams(learned, placed, CLASSES, end)

    tokens = written(rare_tokens(texts, placed, end), "rare-tokens")
    rare = written(placed_rare(tokens.where("learned"), table), "rare-words")
    unseen = F.lit(CLASSES)
    in_text = Window.partitionBy("row").orderBy("at")
    tokens = tokens.join(rare, "word", "left").withColumn("class", F.coalesce("class", unseen))
    tokens = written(tokens.select("row", "learned", "class", "count", "after", F.when(F.col("before") >= 0, F.col("before"))
                                   .otherwise(F.coalesce(F.lag("class").over(in_text), unseen)).alias("before")), "rare-steps")
    pairs = F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("before", "class"), ("class", "after"))]))
    for a, b, n in tokens.where("learned").select(pairs).where("b >= 0").groupBy("a", "b").count().collect():  # pairs of classes
        table[a, b] += n
    types = np.bincount(placed[:-1], minlength=CLASSES)
    for c, n in rare.groupBy("class").count().collect():
        types[c] += n
    steps = ClassModel(table, types).steps()
    shared = docs.sparkSession.sparkContext.broadcast((placed, np.append(seen, 0)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, times = shared.value
        base, own = np.log10(times + 1.0), np.log10(np.maximum(times - DISCOUNT, 1e-300))
        for batch in batches:
            rows = []
            for ids in batch["ids"]:
                ids = np.frombuffer(ids, np.int32)
                path, known = np.concatenate([classes[[end]], classes[ids]]), ids[ids >= 0]
                both = (path[:-1] >= 0) & (path[1:] >= 0)
                rows.append((len(ids), len(known), base[known].sum(), own[known].sum() + steps[path[:-1][both], path[1:][both]].sum()))
            yield pd.concat([batch[["row", "doc_id"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n_tokens", "known", "base", "own"])], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = texts.select("row", "doc_id", "ids").mapInPandas(score, f"row long, doc_id {kind}, n_tokens long, known long, base double, own double")
    flat, zero = F.lit(steps.reshape(-1).tolist()), F.lit(0)
    step = F.get(flat, F.col("before") * (CLASSES + 1) + F.col("class"))
    onward = F.when(F.col("after") >= 0, F.get(flat, F.col("class") * (CLASSES + 1) + F.col("after"))).otherwise(0.0)
    others = tokens.groupBy("row").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(F.coalesce("count", zero) + 1)).alias("more_base"),
        F.sum(step + onward + F.coalesce(F.log10(F.col("count") - DISCOUNT), F.lit(0.0))).alias("more_own"))
    return parts.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", zero)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("own") + F.coalesce("more_own", zero)).alias("score"))
