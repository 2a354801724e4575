"""Exact token counts of whole texts, huge ones in overlapping chunks.

A tokenizer that drops white space never looks across it, so the tokens on either side of a
space do not depend on each other. Ordinary texts are counted by their space-separated parts,
whose counts repeat and are remembered. A huge text is encoded in chunks that overlap. Two
neighbours are spliced at a position in their overlap where white space ends, both have a
token starting and both give the same tokens up to the next white space. Where an overlap
has no such position it is widened until it has, or reaches the end of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import Memo, map_texts, tokenizer_file
from shelfcast.sources.tables import read_table

# A word inside a text: white space before it, all of it, white space after it.
_INNER_WORD = re.compile(r"(?<=[ \t\r\n])[^ \t\r\n]+(?=[ \t\r\n])")

Tokens = list[tuple[int, int]]  # (id, start in the text)


def shared_boundary(text: str, left: Tokens, right: Tokens, lo: int, hi: int) -> int | None:
    """First position in ``text[lo:hi]`` where both token lists may be joined, if there is one."""
    for word in _INNER_WORD.finditer(text, lo, hi):
        a, b = word.span()
        ours = [t for t in left if a <= t[1] < b]
        if ours and ours[0][1] == a and ours == [t for t in right if a <= t[1] < b]:
            return a
    return None


def count_in_chunks(text: str, encode: Callable[[str], Tokens], chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in chunks of about ``chunk`` characters that overlap."""

    def tokens_of(begin: int, end: int) -> Tokens:
        return [(i, at + begin) for i, at in encode(text[begin:end])]

    total, start, width = 0, 0, overlap  # tokens from ``start``, a proven boundary, are not counted yet
    end = min(len(text), chunk)
    tokens = tokens_of(0, end)
    while end < len(text):
        lo = max(start, end - width)
        next_end = min(len(text), end + max(chunk, end - start))
        following = tokens_of(lo, next_end)
        cut = shared_boundary(text, [t for t in tokens if t[1] >= lo],
                              [t for t in following if t[1] < end], lo, end)
        if cut is None and lo > start:
            width *= 2
            continue
        if cut is not None:
            total += sum(start <= at < cut for _, at in tokens)
            start = cut
        # without a cut ``following`` begins at ``start`` itself and replaces the shorter chunk
        tokens, end, width = following, next_end, overlap
    return total + sum(at >= start for _, at in tokens)


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> Callable[[str], int]:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)

    def encode(text: str) -> Tokens:
        e = tokenizer.encode(text, add_special_tokens=False)
        return list(zip(e.ids, (a for a, _ in e.offsets)))

    parts = Memo(lambda part: len(tokenizer.encode(part, add_special_tokens=False)))

    def count(text: str) -> int:
        if len(text) > chunk:
            return count_in_chunks(text, encode, chunk, overlap)
        return sum(map(parts.__getitem__, text.split(" ")))

    return count


def count_tokens(docs: DataFrame, tokenizer: str | None = None, chunk: int = 32_768,
                 overlap: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text: the id, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is a file of the tokenizers library whose model drops white space (default:
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``). Texts of more than ``chunk`` characters are
    encoded in chunks. No special tokens are added; their strings inside a text count as the
    library reads them. Null and empty texts have 0 tokens, repeated rows and null ids are
    kept as they are, and other columns are left out.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")

    def counts(texts: list[str]) -> tuple[list[int], list[int]]:
        count = _counter(path, chunk, overlap)
        return [len(t.encode()) for t in texts], [count(t) for t in texts]

    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return map_texts(docs, counts, fields, id_col, text_col)


def token_budget_report(spark: SparkSession, base_dir: str, limit: int = 2048) -> DataFrame:
    """Which documents exceed a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, base_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
