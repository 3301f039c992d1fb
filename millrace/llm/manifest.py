"""A tamper-evident manifest of a dataset: hash trees whose levels are linked rows.

Every row of a dataset has a digest, its leaf. Leaves of a group stand in
order; each run of 16 neighbours is hashed into a node, runs of nodes again,
until one node is left, the group's subroot. Subroots are leaves of one more
tree, whose top is the root. A recursive query climbs from each leaf to the
root over the siblings on its way. It shows whether a leaf is what the
manifest was built from.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import written
from millrace.session import range_partitions

RUN = 16
TOP = "top"
LEAST_LARGE = 256
LARGE_NODES = 5_000
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT node, below, ids, digests, folded, proof, subroot FROM {start}
  UNION ALL
  SELECT l.parent, l.parent_below, c.ids, c.digests,
         transform(c.folded, f -> sha2(concat(l.before, f, l.after), 256)),
         concat(c.proof, unhex(concat(l.before, l.after))), coalesce(c.subroot, l.subroot)
  FROM climb c JOIN {links} l ON c.node = l.child
)
SELECT * FROM climb WHERE below > {most} OR below = {all}
"""


def field(value: Column) -> Column:
    """``value`` so that no two rows read the same: its UTF-8 length, a colon and its text, or - if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def digest(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their ``tree`` by ``order``, and the tree's ``total``.

    Rows are sorted in ranges, so a large tree is spread over many tasks; equal rows stand in any order.
    """
    by = ["tree", *order, "_tie"]
    ranged = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(range_partitions(rows.sparkSession), *by)
    sorted_ = written(ranged.sortWithinPartitions(*by).drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "sorted")
    sorted_ = sorted_.withColumn("_range", F.shiftright("_row", 33))
    tree = Window.partitionBy("tree")
    ranges = sorted_.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).withColumns({
        "_before": F.sum("_n").over(tree.orderBy("_range")) - F.col("_n"), "total": F.sum("_n").over(tree)})
    placed = sorted_.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
    return placed.select(*rows.columns, "place", "total")


def grouped(nodes: DataFrame, level: int) -> DataFrame:
    """The next level of each tree: its runs of ``nodes``, with their members in order."""
    runs = nodes.groupBy("tree", F.floor(F.col("place") / RUN).alias("run")).agg(
        F.ceil(F.max("total") / RUN).alias("total"), F.sum("below").alias("below"),
        F.array_sort(F.collect_list(F.struct("place", "node", "below", "hash"))).alias("members"))
    return runs.select("tree", F.struct("tree", F.lit(level).alias("level"), F.col("run").alias("place")).alias("node"),
                       F.col("run").alias("place"), "total", "below", "members",
                       digest(F.transform("members", lambda m: m["hash"])).alias("hash"))


def built(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Levels above ``nodes``, and the top node of each tree; nodes have tree, node, place, total, below, hash."""
    levels, tops = [], []
    while True:
        tops.append(nodes.where("total = 1").select("tree", "node", "below", "hash"))
        nodes = nodes.where("total > 1")
        if nodes.isEmpty():
            return levels, tops
        nodes = written(grouped(nodes, len(levels) + 2), "level")
        levels.append(nodes)


def around(hashes: Column, at: Column) -> tuple[Column, Column]:
    """Digests before and after the one at ``at`` (from 0), each joined."""
    return F.array_join(F.slice(hashes, F.lit(1), at), ""), F.array_join(F.slice(hashes, at + 2, F.lit(RUN)), "")


def links(level: DataFrame) -> DataFrame:
    """From each node of a level's runs to its parent, with its siblings' digests."""
    hashes = F.transform("members", lambda m: m["hash"])
    members = level.select("tree", F.col("node").alias("parent"), F.col("below").alias("parent_below"),
                           hashes.alias("hashes"), F.posexplode("members").alias("at", "m"))
    before, after = around(F.col("hashes"), F.col("at"))
    return members.select(F.col("m.node").alias("child"), F.col("m.below").alias("child_below"), before.alias("before"), after.alias("after"),
                          "parent", "parent_below", F.when(F.col("tree") == TOP, F.col("m.hash")).alias("subroot"))


@contextmanager
def _all_rows(spark: SparkSession):
    """Recursive queries without a limit on their rows."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def verified(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Each row's proof and whether it verifies: ``order``, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``rows`` has ``leaf``, from which the manifest is built, and ``presented``,
    the digest to verify. Leaves ascend by ``order`` (nulls first, then by
    digest) within ``group``; a null group is a group of its own and the first.
    A group of one row has its leaf for subroot, a single group its subroot for
    root. Repeated rows are leaves each; an empty table gives no rows.

    The query climbs once for each run of leaves: they share all siblings above
    their own run. Links of nodes above a large part of all rows are few
    (``LARGE_NODES`` a level at most) and are broadcast, so no join meets a hot key.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = numbered(written(rows.select(tree.alias("tree"), F.col(order).alias("id"), "leaf", "presented"), "leaves"), ["id", "leaf"])
    runs = leaves.groupBy("tree", F.floor(F.col("place") / RUN).alias("place")).agg(
        F.max("total").alias("own"), F.count("*").alias("below"),
        F.array_sort(F.collect_list(F.struct("place", "id", "leaf", "presented"))).alias("leaves"))
    hashes = F.transform("leaves", lambda m: m["leaf"])
    runs = written(runs.select("tree", F.struct("tree", F.lit(1).alias("level"), "place").alias("node"), "place", "own", "below", "leaves",
                               F.ceil(F.col("own") / RUN).alias("total"), F.when(F.col("own") == 1, hashes[0]).otherwise(digest(hashes)).alias("hash")), "runs")
    levels, tops = built(runs.drop("leaves", "own"))
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    # a tree's name sorts like its group: - before =, then the group's bytes
    subroots = numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "node", "below", "hash"), ["name"]).drop("name")
    upper, root = built(subroots)
    found = [r for top in root for r in top.select("hash", "below").collect()]
    if not found:
        return runs.select(F.lit(None).cast(rows.schema[order].dataType).alias(order), *[F.lit("").alias(c) for c in (
            "leaf", "subroot", "root", "proof_sha256", "folded_root")], F.lit(True).alias("verified"))
    (root_hash, count), large = found[0], max(LEAST_LARGE, found[0]["below"] // LARGE_NODES)

    def folded(m: Column, i: Column) -> Column:
        before, after = around(hashes, i)
        return F.when(F.col("own") == 1, m["presented"]).otherwise(F.sha2(F.concat(before, m["presented"], after), 256))

    start = runs.select("node", "below", F.transform("leaves", lambda m: m["id"]).alias("ids"), F.transform(hashes, F.unhex).alias("digests"),
                        F.transform("leaves", folded).alias("folded"), F.lit(b"").alias("proof"), F.lit(None).cast("string").alias("subroot"))
    all_links = [links(level) for level in levels + upper]
    for small in (True, False):
        chosen = [part.where((F.col("child_below") <= large) == small) for part in all_links]
        if chosen:
            linked = chosen[0]
            for part in chosen[1:]:
                linked = linked.unionByName(part)
            with _all_rows(spark):
                start = written(spark.sql(CLIMB, start=start, links=linked.hint("merge") if small else F.broadcast(linked), most=large if small else count, all=count), "climbed")
    each = start.select(F.transform("digests", lambda h: F.lower(F.hex(h))).alias("run"), F.lower(F.hex("proof")).alias("proof"),
                        F.coalesce("subroot", F.lit(root_hash)).alias("subroot"), F.posexplode(F.arrays_zip("ids", "folded")).alias("at", "m"))
    before, after = around(F.col("run"), F.col("at"))
    return each.select(F.col("m.ids").alias(order), F.col("run")[F.col("at")].alias("leaf"), "subroot", F.lit(root_hash).alias("root"),
                       F.sha2(F.concat(before, after, "proof"), 256).alias("proof_sha256"), F.col("m.folded").alias("folded_root"),
                       (F.col("m.folded") == root_hash).alias("verified"))
