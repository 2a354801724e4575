"""Packing of documents into training windows of several lengths.

A document's tokens are cut into full windows of the longest tier. What is left is routed to
the shortest tier that holds it. Tiers are packed from long to short: each window takes its
tier's longest remainder, then the longest shorter ones that still fit, and a last gap is
filled with the head of a short one. Windows are therefore full, and nothing is padded. The
windows of a tier are dealt to step groups of equal token counts so that each group gets a
like share of costly windows, those with long documents. Every task packs its own rows, with
a pool of remainders of bounded size.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.byte_bpe import encoder
from shelfcast.llm.common import id_and_text, tokenizer_file
from shelfcast.sources.tables import read_table


class Piece(NamedTuple):
    doc: Any
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def _length(piece: Piece) -> int:
    return len(piece.ids)


def fill_windows(pieces: list[Piece], tiers: Sequence[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows made of ``pieces``, and the pieces of the last window, which is not full."""
    pool, windows = sorted(pieces, key=_length), []
    for tier, shorter in zip(tiers, [*tiers[1:], 0]):
        while pool and len(pool[-1].ids) > shorter:
            window = [pool.pop()]
            gap = tier - len(window[0].ids)
            while gap and pool:
                fitting = bisect_right(pool, gap, key=_length)
                if fitting:
                    piece = pool.pop(fitting - 1)
                else:
                    piece, rest = pool.pop(0).cut(gap)
                    insort(pool, rest, key=_length)
                window.append(piece)
                gap -= len(piece.ids)
            if gap:
                return windows, window
            windows.append(window)
    return windows, []


def cut_tail(pieces: list[Piece]) -> list[list[Piece]]:
    """The last pieces in windows of falling powers of two, each full."""
    windows, pieces = [], list(pieces)
    while pieces:
        gap = 1 << (sum(map(_length, pieces)).bit_length() - 1)
        window = []
        while gap:
            piece = pieces.pop(0)
            if len(piece.ids) > gap:
                piece, rest = piece.cut(gap)
                pieces.insert(0, rest)
            window.append(piece)
            gap -= len(piece.ids)
        windows.append(window)
    return windows


def step_groups(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """A group number for each window: equal tokens per group, costly windows spread evenly."""
    size = [sum(map(_length, w)) for w in windows]
    order = sorted(range(len(windows)), key=lambda i: (-size[i], -sum(len(p.ids) ** 2 for p in windows[i])))
    groups = max(1, -(-sum(size) // step_tokens))
    out = [0] * len(windows)
    for k, i in enumerate(order):
        lap, place = divmod(k, groups)
        out[i] = groups - 1 - place if lap % 2 else place
    return out


def pack_tokens(docs: DataFrame, tokenizer: str | None = None, tiers: Sequence[int] = (1024, 512, 256),
                end_id: int = 0, step_tokens: int = 65_536, pool_tokens: int = 2_000_000,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the tokens of all texts; one row per piece of a document.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library (default:
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``). Each document ends with ``end_id``, so a null
    or empty text is that one token. ``tiers`` are window lengths, powers of two from long to
    short. Columns: the id, ``start`` and ``length`` of the piece in its document, ``ids``
    (little-endian 32-bit ids), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``window`` (the sequence's length) and ``step_group``. Repeated rows and null ids are
    packed like any other row; other columns are left out.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")
    source = id_and_text(docs, id_col, text_col)
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType),
                           T.StructField("ids", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in longs)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        first_id = TaskContext.get().partitionId() << 36
        sequences = groups = held = 0
        full: list[list[Piece]] = []
        pool: list[Piece] = []

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequences, groups
            out = []
            numbers = step_groups(windows, step_tokens)
            for window, group in zip(windows, numbers):
                offset, total = 0, sum(map(_length, window))
                for p in window:
                    out.append((p.doc, p.ids.tobytes(), p.start, len(p.ids), p.doc_tokens,
                                first_id + sequences, offset, total, first_id + groups + group))
                    offset += len(p.ids)
                sequences += 1
            groups += max(numbers, default=-1) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), np.uint32(end_id))
                piece = Piece(doc, 0, ids, len(ids))
                held += len(ids)
                while len(piece.ids) >= tiers[0]:
                    window, piece = piece.cut(tiers[0])
                    full.append([window])
                if len(piece.ids):
                    pool.append(piece)
                if held >= pool_tokens:
                    windows, pool = fill_windows(pool, tiers)
                    yield rows(full + windows)
                    full, held = [], 0
        windows, tail = fill_windows(pool, tiers)
        if last := full + windows + cut_tail(tail):
            yield rows(last)

    return source.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each part of each document lies in the training sequences, with a checksum of its ids."""
    packed = pack_tokens(read_table(spark, base_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")
