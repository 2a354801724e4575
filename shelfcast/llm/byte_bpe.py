"""Byte-level BPE: ids of whole texts from a file of the tokenizers library."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_by_character() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids (uint32), as the file's tokenizer gives them.

    The vocabulary is run by tiktoken, which is several times faster on the same merges. The
    file's added tokens are recognised inside texts, and none is added at their ends.
    """
    import tiktoken
    with open(path, encoding="utf-8") as f:
        stored = json.load(f)
    byte = _bytes_by_character()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte[c] for c in piece): i for piece, i in stored["model"]["vocab"].items()
             if piece not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
