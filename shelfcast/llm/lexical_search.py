"""Ranked lexical search by dense matrix products over all documents.

The asked items are dealt to blocks with a bounded number of distinct terms, and two passes over
the documents answer a block. The first counts how many documents hold each of its terms. In
the second, documents are taken a tile at a time: a matrix of what each of the block's terms adds
to each document's score is multiplied by the matrix of the items' term weights. All entries are
whole numbers, and no product runs over so many terms that a sum could pass 2**53, so float64 holds
every sum exactly, in whatever order it is added. Each task keeps the best documents of each item,
and a ranked window merges the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import id_and_text
from shelfcast.sources.tables import read_table

# ASCII letters in lower case and digits stay, as do all bytes of other characters; the rest part terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))
SCALE = 1_000_000  # above the most that a term can add to a document's score before it is weighted
TILE_CELLS = 1 << 20
PIECE = 1 << 20


def term_lists(text: str) -> Iterator[list[bytes]]:
    """The terms of ``text`` in lists of bounded length, so that a long text fits into memory."""
    data = text.encode().translate(TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(text: str, vocabulary: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """How many terms ``text`` has, and how often it has each term of ``vocabulary``."""
    n, counts, others = 0, np.zeros(len(vocabulary) + 1, np.int64), len(vocabulary)
    for terms in term_lists(text):
        n += len(terms)
        counts += np.bincount([vocabulary.get(t, others) for t in terms], minlength=len(counts))
    return n, counts[:-1]


def _document_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """The documents with a term, all terms with repeats, and the documents that hold each term."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for text in batch.column(1):
                n, counts = term_counts(text.as_py(), vocabulary)
                found[:-2] += counts > 0
                found[-2:] += (n > 0, n)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    for term, n in docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        total[term] = n
    return int(total[-2]), int(total[-1]), total[:-2]


class Best:
    """The ``k`` best documents of each item so far: higher scores first, then smaller ids."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = np.empty((3, 0), np.int64)  # item, score, document

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of a tile, a row for each document. Ties with the worst are kept for now."""
        doc, item = np.nonzero(scores >= self.least)
        rows = np.hstack([self.rows, [item, scores[doc, item], ids[doc]]])
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[1]
        self.rows = rows[:, place < self.k]


def _ranked_block(docs: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents of each of ``items``: position of the item, score and document."""
    terms = [{t for part in term_lists(text) for t in part} for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
    n_docs, n_terms, held_by = _document_frequencies(docs, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held_by], np.float64)
    width = int(2**53 // (SCALE * max(1.0, weights.max(initial=1.0))))
    asked = np.zeros((len(vocabulary), len(items)), np.float64)
    for i, found in enumerate(terms):
        at = [vocabulary[t] for t in found]
        asked[at, i] = weights[at]
    rows = max(1, TILE_CELLS // max(1, len(vocabulary)))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.slice(at, rows)
                tile = np.zeros((len(part), len(vocabulary)))
                for row, text in zip(tile, part.column(1)):
                    n, counts = term_counts(text.as_py(), vocabulary)
                    found = np.flatnonzero(counts)
                    if len(found):
                        length = 50 + 50 * n * n_docs // n_terms  # 100 for a document of mean length
                        row[found] = 1_000_000_000 * counts[found] // (1000 * counts[found] + 20 * length)
                scores = sum((tile[:, c:c + width] @ asked[c:c + width]).astype(np.int64)
                             for c in range(0, max(1, len(vocabulary)), width))
                best.add(scores, part.column(0).to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in best.rows], names=["item", "score", "id"])

    return docs.mapInArrow(rank, "item long, score long, id long")


def item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """Items with a text, each once, in lists of at most ``block_chars`` characters or a single item."""
    block, size = [], 0
    for row in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).distinct().toLocalIterator():
        if block and size + len(row[1]) > block_chars:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text: str = "text", block_chars: int = 250_000) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_col``, ``rank``, ``id_col``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z is put in lower
    case. A term weighs more the fewer documents hold it, and adds more to a score the more often
    the document has it for its length. Documents without a common term are not returned; equal
    scores go by ascending id. All documents with a term count in the weights.

    A null text has no terms, and a document without an integer id is left out. Repeated documents
    are ranked as often as they occur, repeated items once; items that share an id but not their text are
    ranked apart. Items reach the driver in blocks of ``block_chars`` characters, and each block takes
    two passes over the documents.
    """
    texts = id_and_text(docs.where(docs[id_col].isNotNull()), id_col, text_col)
    texts = texts.select(F.col("id").cast("long"), "text")
    found = []
    for block in item_blocks(items, item_col, item_text, block_chars):
        names = F.broadcast(docs.sparkSession.createDataFrame(  # one row for each item of the block
            [(i, item) for i, (item, _) in enumerate(block)], f"item long, name {items.schema[item_col].dataType.simpleString()}"))
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = _ranked_block(texts, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(ranked.join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score"))
    if not found:
        return items.select(item_col, F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col),
                            F.lit(0).cast("long").alias("score")).where(F.lit(False))
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item in their words."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
