"""SimHash fingerprints of texts, and finding fingerprints that are close.

The terms of a text are its pairs of neighbouring words, weighted by how often
they occur. Each occurrence votes on the signed bits of the term's hash. The
votes of four bits are counted together in one long, 16 bits each, so a whole
fingerprint is a grouped sum of 16 columns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
VOTES = 1 << 15  # terms counted together; fewer than 2 ** 16, so that no counter overflows
RANGES_PER_PARTITION = 4
BLOCKS = 6


def term_hashes(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words (a single word: paired with nothing; no words: none)."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    after = F.when(F.size(words) > 1, F.slice(words, F.lit(2), F.size(words) - 1)).otherwise(F.array(F.lit("")))
    return F.zip_with(F.when(F.size(words) > 1, F.slice(words, F.lit(1), F.size(words) - 1)).otherwise(words), after,
                      lambda a, b: F.xxhash64(a, b))


def _vote_sums(hashes: Column) -> list[Column]:
    """Sums over rows of the votes for bits i, i + 16, i + 32 and i + 48, for i from 0 to 15."""
    return [F.sum(F.shiftrightunsigned(hashes, i).bitwiseAND(0x0001000100010001)).alias(f"votes{i}") for i in range(16)]


def _fingerprint(votes: Column, terms: Column) -> Column:
    """Sets each bit that more than half of the terms voted for; ``votes``: 64 counts."""
    bits = F.zip_with(votes, F.sequence(F.lit(0), F.lit(BITS - 1)),
                      lambda n, i: F.when(n * 2 > terms, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def fingerprints(texts: DataFrame, keys: list[str], hashes: str) -> DataFrame:
    """(keys, fingerprint: long) for each distinct ``keys`` from its array column of term hashes.

    No terms: 0. Votes are added up in groups of ``VOTES`` terms, so a text may
    have any number of them.
    """
    terms = texts.select(*keys, F.posexplode_outer(hashes).alias("term", "hash"))
    grouped = (terms.groupBy(*keys, F.floor(F.col("term") / VOTES).alias("part"))
               .agg(F.count("hash").alias("terms"), *_vote_sums(F.col("hash"))))
    counts = [F.sum(F.shiftrightunsigned(f"votes{i % 16}", i // 16 * 16).bitwiseAND(0xFFFF)) for i in range(BITS)]
    totals = grouped.groupBy(*keys).agg(F.sum("terms").alias("terms"), F.array(*counts).alias("votes"))
    return totals.select(*keys, F.coalesce(_fingerprint(F.col("votes"), F.col("terms")), F.lit(0)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def near(fingerprints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """(query, fingerprint, bits) for all fingerprints within ``radius`` bits of each query fingerprint.

    Both frames have a column ``fingerprint`` (long; repeats count once). The
    64 bits are cut into ``BLOCKS`` blocks. Up to ``radius`` differing bits
    leave ``BLOCKS - radius`` blocks equal, so there is a table for each choice
    of so many blocks, in which the chosen blocks come first and are looked up
    exactly. A pair is taken from the first table that holds it.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - radius)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        rows = [F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("blocks")) for i, m in enumerate(masks)]
        return (df.select("fingerprint").where("fingerprint is not null").distinct()
                .select(F.col("fingerprint").alias(name), F.inline(F.array(*rows))))

    differing = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    found = tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "blocks"])
    return (found.where((F.bit_count(differing) <= radius) & (F.col("table") == first))
            .select("query", "fingerprint", F.bit_count(differing).alias("bits")))


def _ranged(rows: DataFrame) -> DataFrame:
    """``rows`` with ``range``, the rank of an interval of doc_id with about as many rows as any other; null ids: -1."""
    wanted = RANGES_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select(F.col("doc_id").cast("double").alias("id"))
    marks = sorted(set(ids.approxQuantile("id", [i / wanted for i in range(1, wanted)], 0.2 / wanted))) or [0.0]
    cut = Bucketizer(splits=[float("-inf"), *marks, float("inf")], inputCol="_id", outputCol="_range", handleInvalid="keep")
    known = F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0))
    return (cut.transform(rows.withColumn("_id", known))
            .withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("_range")).cast("int")).drop("_id", "_range"))


def beside_next(docs: DataFrame) -> DataFrame:
    """Each text beside the next one in descending doc_id; after the last comes the first.

    Returns range, place, guest, doc_id, text, next_text. Documents are cut
    into ranges of ids. The first document of a range is also the ``guest`` at
    the end of the range before it, so neighbours always meet, and no task
    holds more than a range. Null ids come last, repeated ids by the hash of
    their text; a lone document is its own next.
    """
    rows = _ranged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    heads = rows.groupBy("range").agg(F.max("doc_id").alias("head"))
    down = Window.partitionBy(F.lit(0)).orderBy(F.desc("range"))  # a row for each range, as many as the settings ask for
    heads = heads.select("head", F.col("range").alias("own"),
                         F.coalesce(F.lag("range").over(down), F.min("range").over(Window.partitionBy(F.lit(0)))).alias("before"))
    guests = (rows.join(F.broadcast(heads), (rows["range"] == heads["own"]) & rows["doc_id"].eqNullSafe(heads["head"]))
              .select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("guest")))
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return (rows.select("doc_id", "text", "range", F.lit(False).alias("guest")).unionByName(guests)
            .select("range", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
                    F.lead("text").over(order).alias("next_text")))


def with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint
    (long), near_edited and near_next. The edited text has the last third of
    its characters replaced by as many from the start of the next document;
    ``near_next`` compares with that next document. A null text is empty.
    """
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    rows = beside_next(docs).select("range", "place", "guest", "doc_id", "text", n.cast("long").alias("n_chars"),
                                    F.when(~F.col("guest"), edited).alias("edited"))
    keys = ["range", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    versions = F.array(*[F.struct(F.lit(i).alias("version"), term_hashes(F.col(c)).alias("hashes")) for i, c in enumerate(("text", "edited"))])
    both = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, F.inline_outer(versions))
    prints = fingerprints(both, [*keys, "version"], "hashes").groupBy(*keys).agg(
        *[F.max(F.when(F.col("version") == i, F.col("fingerprint"))).alias(c) for i, c in enumerate(("fingerprint", "edited_fingerprint"))])
    after = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("place"))
    own = F.col("fingerprint")
    return (prints.withColumn("near_next", likeness(own, after)).where("not guest")
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(own, F.col("edited_fingerprint")).alias("near_edited"), "near_next"))
