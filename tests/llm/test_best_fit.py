"""Best-fit packing: every token once, nearly as few sequences as there can be, equal ids.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import best_fit as module
from millrace.llm.best_fit import best_fit, best_fit_packed
from millrace.llm.token_ids import encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "Be", "é", "ß", "中", "🙂", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", "　", "\x1f", "'s", "'LL", "12", "²", "_",
          "%%%", ".", "<|endoftext|>", "<|", "\x00", "é"]


def test_ids_are_those_of_the_tokenizer_file():
    encode, whole, pick = encoder(PATH), Tokenizer.from_file(PATH), random.Random(1)
    texts = ["", " " * 2_000_000 + "a", *("".join(pick.choices(PIECES, k=pick.randint(1, 9))) for _ in range(3000))]
    for text in texts:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_each_piece_goes_to_the_fullest_bin_with_room():
    lengths = np.array([5, 7, 3, 2, 5, 10, 1])
    first, offset, fill = best_fit(lengths, 10)
    assert first.tolist() == [0, 1, 1, 3, 0, 5, 3] and fill.tolist() == [10, 10, 10, 3, 10, 10, 3]
    assert offset.tolist() == [0, 0, 7, 0, 5, 0, 2]


@pytest.mark.parametrize("group", [100_000, 40])
def test_packing_into_few_sequences(spark, monkeypatch, group):
    monkeypatch.setattr(module, "PIECES_PER_GROUP", group)
    pick = random.Random(2)
    texts = {i: " ".join(pick.choices(["one", "two", "three"], k=pick.choice([3, 40, 300, 700, 2500]))) for i in range(400)}
    texts |= {1000: None, 1001: "", 1002: "word " * 20_000, 2 ** 60 + 1: "a"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(8)
    repeated = spark.createDataFrame([(None, "same", "x")] * 3, "doc_id long, text string, id string")
    found = best_fit_packed(docs.withColumn("id", F.lit("x")).unionByName(repeated), PATH).collect()
    sequences, parts = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        parts[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
    for runs in sequences.values():
        end = 0
        for offset, length in sorted(runs):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(parts.pop(None)) == 3
    encode = Tokenizer.from_file(PATH).encode
    for doc_id, text in texts.items():
        ids = encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(parts[doc_id])
        assert [p[0] for p in own] == list(range(len(own))) and own[0][1] == 0
        assert b"".join(p[3] for p in own) == np.array(ids, "<u4").tobytes()
        assert all(length == 1024 for _, _, length, _ in own[1:]) and len(own) == -(-len(ids) // 1024)
    tokens = sum(r["length"] for r in found)
    assert len(sequences) <= 1.05 * tokens / 1024 + 1


def test_an_empty_table_gives_no_sequences(spark):
    assert best_fit_packed(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
