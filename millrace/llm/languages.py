"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a fixed-length window;
each filter's largest response feeds a softmax over the languages. The network
is trained here, in numpy, on labelled text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
SAMPLE_PER_LANGUAGE = 2_000
SAMPLE_CHARS = 400
UNKNOWN = "und"
SHORTEST = 16


@dataclass
class ByteCnn:
    labels: list[str]
    tables: list[np.ndarray]  # per width: (width, 256, filters)
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over each window, and where it is."""
        best, where = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            seen = table[0][windows[:, :n]]
            for i in range(1, len(table)):
                seen += table[i][windows[:, i:i + n]]
            at = seen.argmax(axis=1)
            best.append(np.take_along_axis(seen, at[:, None], 1)[:, 0])
            where.append(at)
        return np.maximum(np.hstack(best) + self.bias, 0), np.stack(where)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language of each whole text and its mean probability over the text's windows."""
        data = [prepared(t) for t in texts]
        counts = [max(1, -(-len(d) // WINDOW)) for d in data]
        windows = np.frombuffer(b"".join(d.ljust(n * WINDOW, b"\0") for d, n in zip(data, counts)), np.uint8).reshape(-1, WINDOW)
        seen = np.vstack([self.probabilities(self._best(windows[i:i + 32])) for i in range(0, len(windows), 32)])
        weight = (windows != 0).sum(axis=1) + 1e-9
        first = np.cumsum([0, *counts[:-1]])
        mean = np.add.reduceat(seen * weight[:, None], first) / np.add.reduceat(weight, first)[:, None]
        return [self.labels[i] for i in mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0, 1)

    def _best(self, windows: np.ndarray) -> np.ndarray:
        best = []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            seen = table[0].take(windows[:, :n], axis=0)
            for i in range(1, len(table)):
                seen += table[i].take(windows[:, i:i + n], axis=0)
            best.append(seen.max(axis=1))
        return np.maximum(np.hstack(best) + self.bias, 0)


def prepared(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace")


def train(texts: list[str], labels: list[str], epochs: int = 12, seed: int = 0) -> ByteCnn:
    """Fit the network to labelled texts (Adam on the cross-entropy).

    Each text gives its first window, cut to a random length in half of the
    cases, so that short texts are learned too.
    """
    random = np.random.default_rng(seed)
    names = sorted(set(labels))
    target = np.array([names.index(x) for x in labels])
    windows = np.zeros((len(texts), WINDOW), np.uint8)
    for i, text in enumerate(texts):
        data = np.frombuffer(prepared(text)[:WINDOW], np.uint8)
        n = len(data) if random.random() < 0.5 else random.integers(min(SHORTEST, len(data)), len(data) + 1)
        windows[i, :n] = data[:n]
    total = FILTERS * len(WIDTHS)
    model = ByteCnn(names, [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                    np.zeros(total, np.float32), random.normal(0, 0.1, (total, len(names))).astype(np.float32),
                    np.zeros(len(names), np.float32))
    weights = [*model.tables, model.bias, model.out, model.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            features, where = model.features(windows[rows])
            error = model.probabilities(features)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ model.out.T) * (features > 0)
            grads = []
            for k, table in enumerate(model.tables):
                grad, own = np.zeros_like(table), back[:, k * FILTERS:(k + 1) * FILTERS]
                for i in range(len(table)):
                    seen = np.take_along_axis(windows[rows], where[k] + i, 1)
                    np.add.at(grad[i], (seen, np.arange(FILTERS)), own)
                grads.append(grad)
            grads += [back.sum(axis=0), features.T @ error, error.sum(axis=0)]
            step += 1
            for weight, grad, (mean, square) in zip(weights, grads, moments):
                mean += 0.1 * (grad - mean)
                square += 0.001 * (grad * grad - square)
                weight -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def training_sample(docs: DataFrame, held_out: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> pd.DataFrame:
    """Up to ``per_language`` labelled passages of each language (text, lang), one from a random place of each text."""
    order = F.xxhash64("doc_id", "text")
    usable = docs.where(F.col("lang").isNotNull() & ~held_out & has_letter(F.col("text")))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return pd.DataFrame({"text": [], "lang": []})
    # about twice the rows wanted, chosen by hash; the exact number is cut below
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 2 * per_language / n))])
    start = 1 + F.pmod(order, F.greatest(F.lit(1), F.char_length("text") - SAMPLE_CHARS + 1))
    sample = (usable.withColumn("order", order).where(F.pmod("order", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
              .select("lang", "order", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).toPandas())
    return sample.sort_values(["lang", "order", "text"]).groupby("lang").head(per_language)[["text", "lang"]]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(docs: DataFrame, held_out: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> Column:
    """The language of the whole ``text``, as a column (lang_pred, score) for rows like those of ``docs``.

    The network learns from rows of ``docs`` with a ``lang`` for which
    ``held_out`` is false, from at most ``per_language`` passages of each
    language. A text that is null or has no letter gets ``und`` with score 0,
    and so does every text if there is nothing to learn from.
    """
    sample = training_sample(docs, F.coalesce(held_out, F.lit(False)), per_language)
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not len(sample):
        return none
    model = train(sample["text"].tolist(), sample["lang"].tolist())

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for at in range(0, len(texts), 256):
                names, scores = model.predict(texts.iloc[at:at + 256].tolist())
                parts.append(pd.DataFrame({"lang_pred": names, "score": scores}))
            yield pd.concat(parts) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    lettered = has_letter(F.col("text"))
    return F.when(lettered, predict(F.when(lettered, F.col("text")).otherwise(""))).otherwise(none)


def with_language(docs: DataFrame, held_out: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """``docs`` with the ``lang_pred`` and ``score`` (0 to 1) of ``language_of``; existing columns of these names are replaced."""
    found = docs.withColumn("_found", language_of(docs, held_out, per_language))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
