"""From raw documents to packed token sequences.

``run(spark, data_dir)`` takes the ``documents`` table through ``STAGES`` in
order. Each stage is a function of (spark, docs, data_dir); its result is
written to the shared folder and read back as the next one's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.languages import has_letter, language_of
from millrace.llm.mixing import mixed_documents
from millrace.llm.near_copies import without_near_copies
from millrace.llm.packing import packed
from millrace.llm.secrets import redacted
from millrace.llm.tables import table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language; the others get their predicted one in ``lang``.

    Null texts and texts without a letter go. Without any labelled document to
    learn from, every text with a letter stays, as ``und``.
    """
    lettered = docs.where(has_letter(F.col("text")))
    return lettered.withColumn("lang", language_of(lettered, F.lit(False))["lang_pred"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; repeated rows and texts without words count as copies."""
    return without_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, null texts as they are."""
    return redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source up to its target weight, some of them more than once.

    A null source is a source of its own.
    """
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each piece of each document, and where it lies in the training sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("mixture", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table; an empty table gives none."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
