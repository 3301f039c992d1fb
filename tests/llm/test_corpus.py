"""Corpus steps against brute-force versions, on small tables built here.

All texts and secrets are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from millrace.llm.components import components
from millrace.llm.fingerprints import near, with_edits
from millrace.llm.language_model import scored
from millrace.llm.languages import with_language
from millrace.llm.licences import LICENCES, with_licences
from millrace.llm.mixing import mixed, mixed_documents, source_targets
from millrace.llm.near_copies import linked_fingerprints, near_copy_groups, without_near_copies
from millrace.llm.packing import AT_ONCE, packed
from millrace.llm.pages import main_texts
from millrace.llm.secrets import redacted, span_list, with_secrets
from millrace.llm.vectors import near_vectors

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, key string, fingerprint string"
WORDS = [f"{a}{b}" for a in ("ba", "ko", "ti", "re", "mu", "sol") for b in ("", "na", "per", "lon", "di")]


def rows() -> list[tuple]:
    pick = random.Random(3)
    texts = [" ".join(pick.choices(WORDS, k=pick.randint(1, 120))) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " extra", None, "", "   ", "one", "é ü  two\n\nthree ", "12 34", "word " * 30_000]
    found = [(i, t, ("a", "b", "a", "a", None)[i % 5], "xx", 1, "k", "f") for i, t in enumerate(texts)]
    return found + [found[3], (None, texts[2], "b", None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_follow_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200), (3, None)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_golay_keys_find_every_close_pair(spark):
    pick = random.Random(1)
    values = {pick.getrandbits(64) for _ in range(40)}
    for value in list(values):
        for flips in (1, 2, 3, 4, 4, 5, 6):
            values.add(value ^ sum(1 << b for b in pick.sample(range(64), flips)))
    values = [v - (1 << 64) if v >> 63 else v for v in values] + [0, 1, -1]
    found = linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    near_pairs = {(a, b) for a in set(values) for b in set(values) if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert {(r["a"], r["b"]) for r in found} == near_pairs and len(near_pairs) > 150


def test_keys_of_fingerprints_are_never_broadcast(spark):
    links = linked_fingerprints(spark.range(50).select(F.xxhash64("id").alias("fingerprint")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def brute_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(docs, empty):
    expected = {(r[0], brute_fingerprint(r[1])) for r in rows()}
    found = near_copy_groups(docs).collect()
    assert {(r["doc_id"], r["fingerprint"] & (2**64 - 1)) for r in found} == expected and len(found) == len(rows())
    named = [(i, f) for i, f in expected if i is not None]
    root = groups_of([(a, b) for a, f in named for b, g in named if (f ^ g).bit_count() <= 4], [i for i, _ in named])
    assert all(r["component_id"] == root[r["doc_id"]] for r in found if r["doc_id"] is not None)
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))
    assert near_copy_groups(empty).count() == 0


def test_unrelated_texts_stay_when_ids_are_null_or_repeat(spark):
    texts = [" ".join(random.Random(i).choices(WORDS, k=60)) for i in range(6)]
    data = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[4]), (9, texts[4]), (7, texts[5])]
    kept = without_near_copies(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert Counter(r["text"] for r in kept) == Counter(texts)


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    data = [(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "语言", None)]
    kept = keep_known_languages(spark, spark.createDataFrame(data, "doc_id long, text string, lang string"), "").collect()
    assert {(r["doc_id"], r["lang"]) for r in kept} == {(1, "und"), (4, "und")}


def test_fingerprint_search_finds_all_within_radius(spark):
    pick = random.Random(2)
    values = [pick.getrandbits(63) for _ in range(50)]
    values += [v ^ sum(1 << b for b in pick.sample(range(64), n)) for v in values for n in (1, 3, 4)]
    frame = spark.createDataFrame([((v & (2**64 - 1)) - (1 << 64) if v >> 63 & 1 else v,) for v in values], "fingerprint long")
    found = near(frame, frame.limit(50), 3).collect()
    expected = {(a, b) for a in values[:50] for b in values if (a ^ b).bit_count() <= 3}
    assert {(r["query"] & (2**64 - 1), r["fingerprint"] & (2**64 - 1)) for r in found} == expected and len(found) == len(expected)


def test_edited_texts(spark, empty):
    found = {r["doc_id"]: r for r in with_edits(spark.createDataFrame([r for r in rows()[:-3]], SCHEMA)).collect()}
    texts = [(r[0], r[1] or "") for r in reversed(rows()[:-3])]
    assert len(found) == len(texts)
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[i]["n_chars"] == len(text)
    assert len({found[i]["fingerprint"] for i in (0, 60, 61)}) == 1
    assert with_edits(empty).count() == 0


def test_secrets(spark, empty):
    texts = ["password = hunter22 and PASSWD:'abc'", "secret = token : abcdefgh", "é🙂 token=abcdef AKIA" + "Q" * 16 + " " + "0f" * 12,
             "api-key=abcdefg apikey=abcdefg", "AKIA123", "x" * 50_000 + " Api_Key: \"aaaaaaaa\"", None, "", "nothing", "nothing"]
    found = with_secrets(spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, secrets string"))
    listed = Counter((r["text"], r["s"]) for r in found.select("text", span_list(F.col("secrets")).alias("s")).collect())
    patterns = [("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
                ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile(r"[0-9a-f]+"), 0, 24)]
    expected = Counter()
    for text in texts:
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, p, group, least) in enumerate(patterns)
                       for m in p.finditer(text or "") if len(m[group]) >= least)
        expected[text, ",".join(s for *_, s in spans)] += 1
    assert listed == expected
    clean = {r["text"] for r in redacted(spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")).collect()}
    assert {"nothing", None, "", "secret = token : abcdefgh", "é🙂 [secret] [secret] [secret]"} <= clean
    assert with_secrets(empty).count() == 0


def test_private_keys_are_removed_whole(spark):
    # made-up characters in the form of keys
    pick = random.Random(8)
    lines = ["".join(pick.choices("ABCxyz0189+/", k=64)) for _ in range(3000)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    texts = {
        "\n".join(["a", begin, *lines[:25], "Qx3=", end, "b"]): "a\n[secret]\nb",
        "\r\n".join(["a", begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", "", *lines[:3], "Qx3", end, "b"]): "a\r\n[secret]\r\nb",
        '{"k": "' + "\\n".join([begin, *lines[:9], end]) + '\\n", "n": 1}': '{"k": "[secret]\\n", "n": 1}',
        "\n".join([begin, *lines, "Qx3=", "Then words follow."]): "[secret]\nThen words follow.",
        "\n".join([begin, *lines[:2], "Qx3z", "Then words follow."]): "[secret]\nThen words follow.",
        "\n".join([begin, *lines[:2], lines[2][:7]]): "[secret]",
        f"A key starts with {begin} and words follow.": "A key starts with [secret] and words follow.",
    }
    found = redacted(spark.createDataFrame([(t,) for t in texts], "text string").withColumn("was", F.col("text"))).collect()
    assert {r["was"]: r["text"] for r in found} == texts


def test_licences(spark, empty):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\nRedistributions of source code must retain the above copyright\nnotice, this list of "
           "conditions and the following disclaimer.\n\nRedistributions in binary form must reproduce the above copyright notice, this "
           "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
    texts = {"Words\nReleased under the MIT License.\nmore": ["MIT"], bsd: ["BSD-2-Clause"], "The MIT License is short.": [], None: [], "": [],
             "all rights reserved.": ["all-rights-reserved"]}
    found = with_licences(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r["text"]: r["licences"] for r in found} == texts
    assert with_licences(empty).count() == 0


def test_each_licence_is_found_in_its_notice(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    end = " may be used to endorse or\n   promote products derived from this software without\n   specific prior written permission.\n"
    gpl = """This program is free software{}
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'),
        ("BSD-2-Clause", bsd),
        *[("BSD-3-Clause", f"{bsd}\n3. Neither the name of {who} nor the names of its\n   contributors{end}")
          for who in ("the copyright holder", "the University", "Example Inc.", "Example, Ltd")],
        ("BSD-3-Clause", f"{bsd}\n3. The name of the author{end.replace('may be', 'may not be')}"),
        ("CC-BY-4.0", cc.format("")), ("CC-BY-NC-4.0", cc.format("-NonCommercial")), ("CC-BY-SA-4.0", cc.format("-ShareAlike")),
        ("GPL-2.0", gpl.format("; you can redistribute it and/or modify", 2)), ("GPL-3.0", gpl.format(": you can redistribute it and/or modify", 3)),
        ("ISC", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""),
        ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
        ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("all-rights-reserved", "Copyright 2020 Example. All rights reserved."),
    ]
    found = with_licences(spark.createDataFrame(notices, "name string, text string")).collect()
    assert [(r["name"], r["licences"]) for r in found] == [(name, [name]) for name, _ in notices]
    assert {name for name, _ in notices} == set(LICENCES)


def test_mixing(docs, empty):
    found = mixed(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    by_id = {r[0]: r[2] for r in rows() if r[0] is not None}
    for r in found:
        if r["doc_id"] is not None:
            sizes[by_id[r["doc_id"]]] += r["size"]
            taken[by_id[r["doc_id"]]] += r["taken"]
            targets[by_id[r["doc_id"]]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    total = sum(r["taken"] for r in found)
    assert abs(total - sum(r["size"] for r in found)) <= 3 and len(found) == len(rows())
    assert Counter(found) == Counter(mixed(docs).collect())
    real = mixed_documents(docs)
    assert real.columns == docs.columns
    assert abs(sum(len((r["text"] or "").split()) for r in real.collect()) - total) <= 3
    assert mixed(empty).count() == 0


def test_source_targets_share_what_a_full_source_cannot_give():
    assert source_targets({"a": 100, "b": 1, None: 99}) == {"b": 3.0, "a": 197 / 4, None: 197 * 3 / 4}
    assert source_targets({"a": 0}) == {"a": 0.0} and source_targets({}) == {}


def test_packing_places_each_token_once(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(path).encode
    whole = Counter(np.array(encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for r in rows())
    pieces = packed(docs, path).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
    lengths = []
    for runs in sequences.values():
        end = 0
        for offset, length in sorted(runs):
            assert offset == end
            end += length
        lengths.append(end)
    assert sorted(lengths)[1:] == [2048] * (len(lengths) - 1)
    for i, parts in texts.items():
        if i not in (None, 3):
            assert whole[b"".join(ids for _, ids, _ in sorted(parts))] and sum(len(ids) for _, ids, _ in parts) == 4 * parts[0][2]
    assert sum(lengths) == sum(len(k) // 4 * n for k, n in whole.items())
    assert packed(empty, path).count() == 0


def test_packing_keeps_count_of_many_documents_in_one_batch(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    many = spark.range(2 * AT_ONCE + 7).coalesce(1).selectExpr("id doc_id", "repeat('a word ', 1 + id % 90) text", "string(id % 3) source")
    found = packed(many, path).groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("tokens")).collect()
    assert len(found) == 2 * AT_ONCE + 7 and all(r["n"] == r["tokens"] for r in found)


def test_pages(spark, empty):
    page = ("<html><head><title>t</title><script>var a='</p>'</script></head><body><nav>menu</nav><div class='cookie notice'>ok?</div>"
            "{box}<p>First &amp; <b>best</b>\n text<br><p>Again.<form>send</form><div id=comments><p>me too</p></div><footer>f</footer></body>")
    box = "<div><ul><li>Home<li>Shop</ul></div>"
    html = [(i, "http://h.example/x", page.format(box=box) + f"<p>no {i}") for i in range(20)]
    html += [(90, None, "<article><h1>A</h1>b<aside>c</aside></article>rest"), (91, "x", None), (92, "", ""), (93, "u", "a < b <p"), (None, "u", "<div>" * 3000 + "deep")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(html, "page_id long, url string, html string")).collect()}
    assert found == {i: f"First & best text Again. no {i}" for i in range(20)} | {90: "A b", 91: "", 92: "", 93: "a < b <p", None: "deep"}


def test_pages_of_large_hosts_and_names_of_whole_elements(spark):
    menu = "<div><ul><li>News<li>Sport</ul></div>"
    html = [(i, "http://big.example/", f"<body>{menu if i < 12 else ''}<p>text {i}</body>") for i in range(200)]
    html += [(300, None, "<div class='content has-sidebar'><p>a</p><div class='site-footer'>f</div></div>"),
             (301, None, "<article class='post comments-open'>b<div id=comments>c</div></article>")]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(html, "page_id long, url string, html string")).collect()}
    assert found == {i: f"text {i}" for i in range(200)} | {300: "a", 301: "b"}


def test_languages_learn_from_other_rows(spark, empty):
    pick = random.Random(5)
    kinds = {"aa": ["kiko", "tako", "niki", "kato"], "bb": ["schlum", "gorf", "brunz", "wolf"]}
    data = [(i, " ".join(pick.choices(kinds[k], k=pick.randint(3, 90))), None if i % 5 == 0 else k, k)
            for i, k in enumerate(["aa", "bb"] * 150)] + [(900, None, "aa", "und"), (901, "12 !", "bb", "und"), (902, "", None, "und")]
    found = with_language(spark.createDataFrame(data, "doc_id long, text string, lang string, score string"), F.col("doc_id") % 5 == 1).collect()
    truth = {i: k for i, _, _, k in data}
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in found]) > 0.98 and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] >= 900)
    assert with_language(empty, F.lit(False)).count() == 0


def test_scores(docs, empty):
    trained = [r[1] for r in rows() if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 != 2]
    counts = Counter(w for t in trained for w in [*(t or "").encode().lower().split(), b"\n"])
    total = sum(counts.values())
    found = scored(docs, F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 != 2, F.lit(False))).collect()
    texts = {r[0]: r[1] for r in rows() if r[0] is not None}
    for r in found:
        if r["doc_id"] is not None:
            words = [*(texts[r["doc_id"]] or "").encode().lower().split(), b"\n"]
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
            assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert len(found) == len(rows()) and scored(empty, F.lit(True)).count() == 0


def test_near_vectors_against_brute_force(spark):
    make = np.random.default_rng(4)
    centres = make.normal(size=(60, 24))
    vectors = np.repeat(centres, 5, axis=0) + make.normal(size=(300, 24)) * np.repeat([0.1, 0.2, 0.25], 100)[:, None]
    data = [(i, v.tolist(), i // 5 % 3) for i, v in enumerate(vectors)] + [(300 + i, vectors[0].tolist(), 0) for i in range(3)]
    odd = [(400, None, 1), (401, [0.0] * 24, 1), (402, [float("nan")] * 24, 1), (403, [None] * 24, 1), (404, vectors[0].tolist(), None), (405, [], 1)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data}
    links = [(i, j) for i, _, k in data for j, _, m in data if i != j and k == m and unit[i] @ unit[j] >= 0.93]
    assert sum(r["n_links"] for r in found.values()) >= 0.97 * len(links) > 500
    linked = Counter(i for i, _ in links)
    assert all(r["n_links"] <= linked[i] for i, r in found.items()) and found[300]["component_id"] == 0 and found[300]["n_links"] >= 3
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in odd) and len(found) == len(data + odd)
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_vectors_of_rare_lengths_are_linked(spark):
    make = np.random.default_rng(6)
    data = [(i, make.normal(size=24).tolist(), 0) for i in range(400)]
    for n in range(3, 13):
        data += [(1000 + 10 * n + i, [1.0] * (n - 1) + [1 + i / 100], 0) for i in range(2)]
    found = near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).where("vec_id >= 1000").collect()
    assert len(found) == 20 and all(r["n_links"] == 1 and r["component_id"] == r["vec_id"] // 10 * 10 for r in found)
