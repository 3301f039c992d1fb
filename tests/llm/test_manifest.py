"""The manifest against one built row by row with hashlib. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

from millrace.llm.jobs import manifest_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict, damaged: bool = False) -> str:
    text = row["text"].translate(LOWER) if damaged and row["text"] else row["text"]
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top digest, and per leaf the digests before and after it on each level."""
    paths, level = [[] for _ in leaves], [(h, [i]) for i, h in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for at, (_, below) in enumerate(run):
                around = "".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1:])
                for i in below:
                    paths[i].append(around)
            above.append((digest("".join(h for h, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], paths


def expected(rows: list[dict]) -> Counter:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
        trees.append(tree_of([leaf_of(r) for r in groups[name]]))
    root, upper = tree_of([subroot for subroot, _ in trees])
    found = Counter()
    for name, (subroot, paths), above in zip(names, trees, upper):
        for row, path in zip(groups[name], paths):
            damaged = row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
            folded = leaf_of(row, damaged)
            for before, after in path + above:
                folded = digest(before + folded + after)
            proof = digest("".join(before + after for before, after in path + above))
            found[(row["doc_id"], leaf_of(row), subroot, root, proof, folded, folded == root)] += 1
    return found


def proofs(spark, folder, rows: list[tuple]) -> Counter:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return Counter(tuple(r) for r in manifest_proofs(spark, str(folder)).collect())


def test_proofs_of_groups_of_many_sizes(spark, tmp_path):
    pick = random.Random(4)
    sources = ["hot"] * 300 + ["é"] * 17 + ["one"] + ["sixteen"] * 16 + [None] * 5 + ["", "=", "-"] + [f"s{i}" for i in range(20)]
    rows = [(i, pick.choice(["Some Text", "lower", "ÉA", "", None]), pick.choice(["en", None]), s, i, "x", "y") for i, s in enumerate(sources)]
    rows += [rows[3]] * 4 + [(None, "No Id", "en", "hot", 1, None, None)] * 2 + [(10_000, "LONG " * 50_000, "en", "é", 5, None, None)]
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    assert proofs(spark, tmp_path, rows) == expected([dict(zip(names, r)) for r in rows])


def test_a_single_row_is_its_own_root_and_no_rows_give_none(spark, tmp_path):
    row = (7, "Alone", "en", "a", 5, None, None)
    found = proofs(spark, tmp_path / "one", [row])
    assert found == expected([dict(zip(["doc_id", "text", "lang", "source", "n_chars"], row))])
    assert not proofs(spark, tmp_path / "none", [])


def test_large_parts_of_a_tree_are_climbed_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("millrace.llm.manifest.LEAST_LARGE", 20)
    rows = [(i, f"Text {i}", "en", "ab"[i % 3 == 0], i, None, None) for i in range(600)]
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    assert proofs(spark, tmp_path, rows) == expected([dict(zip(names, r)) for r in rows])
