"""Token ids of whole texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
# How the common byte-level vocabulary splits texts before it merges bytes.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, code points from 256 on for the others."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """Ids by bytes of a vocabulary whose ids follow the order of its merges; None for any other."""
    splitter, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if spec.get("normalizer") or model.get("type") != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space"):
        return None
    special = {t["content"] for t in spec.get("added_tokens", [])}
    byte_of, vocab = byte_characters(), model["vocab"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    places = [vocab.get(m, -1) for m in merged]
    if places != sorted(set(places)) or places[:1] < [256]:
        return None
    return {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids under the ``tokenizers`` file at ``path``, without special tokens around it.

    ``tiktoken`` encodes for a byte-level vocabulary: the ids are the same, in
    a fraction of the time. ``tokenizers`` encodes for any other, and texts
    with millions of spaces in a row, which ``tiktoken`` refuses.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    general = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ranks = _ranks(spec)
    if not ranks:
        return lambda text: np.array(general.encode(text, add_special_tokens=False).ids, ID)
    import tiktoken

    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    bytewise = tiktoken.Encoding(path, pat_str=SPLITS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return bytewise.encode_to_numpy(text, allowed_special="all").astype(ID, copy=False)
        except ValueError:
            return np.array(general.encode(text, add_special_tokens=False).ids, ID)

    return encode
