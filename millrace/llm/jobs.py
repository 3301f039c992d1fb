"""The corpus steps over a folder of tables, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.best_fit import best_fit_packed
from millrace.llm.fingerprints import with_edits
from millrace.llm.language_model import scored
from millrace.llm.languages import with_language
from millrace.llm.licences import with_licences
from millrace.llm.manifest import leaf_digest, verified
from millrace.llm.mixing import mixed
from millrace.llm.near_copies import near_copy_groups
from millrace.llm.packing import packed
from millrace.llm.pages import main_texts
from millrace.llm.secrets import BASE_RULES, of_kind, span_list, with_secrets
from millrace.llm.tables import table
from millrace.llm.vectors import near_vectors
from millrace.llm.whitening import whitened


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def fewest_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in as few sequences as possible, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return best_fit_packed(table(spark, data_dir, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id among its near copies."""
    groups = near_copy_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mixed(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; one in five documents is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = with_language(table(spark, data_dir, "documents"), held_out)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    docs = with_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = {r.kind: F.size(of_kind(F.col("secrets"), r.kind)).cast("long") for r in BASE_RULES}
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return docs.select("doc_id", *[n.alias(f"n_{kind}") for kind, n in count.items()],
                       F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def hex_digits(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return with_edits(table(spark, data_dir, "documents")).withColumns(
        {c: hex_digits(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_texts(table(spark, data_dir, "pages"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences each document names or quotes, with the licence sentences found."""
    return with_licences(table(spark, data_dir, "documents")).select("doc_id", "licences", "licence_sentences")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near copies among embedding vectors."""
    return near_vectors(table(spark, data_dir, "embeddings"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log10 probability; one in seven documents is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return scored(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding vector along the first principal components, whitened."""
    return whitened(table(spark, data_dir, "embeddings"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in the dataset's manifest, and whether its text still verifies.

    One in five documents is presented with its letters A-Z in lower case, as
    a damaged copy would be; it must not verify if that changed its text.
    """
    docs = table(spark, data_dir, "documents")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf, other = leaf_digest(*before, F.col("text")), leaf_digest(*before, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    return verified(docs.select("source", "doc_id", leaf.alias("leaf"), F.when(damaged, other).otherwise(leaf).alias("presented")), "source", "doc_id")
