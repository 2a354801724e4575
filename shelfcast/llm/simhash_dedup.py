"""Near duplicates by SimHash fingerprints that differ in few bits.

Equal fingerprints are joined first, so only different ones are compared. The 64 bits are
split into partitions, with bits that vary together in the same one. By the pigeonhole
principle, two fingerprints within the allowed distance are close in at least one partition if
the partitions' own thresholds, each plus one, add up to the allowed distance plus one. A
dynamic program gives each partition the threshold that costs least, by the number of keys to
probe and of pairs expected from the bits' frequencies and correlations over all fingerprints.
Pairs found through a partition are then checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, repeat
from math import comb
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import map_texts, settled, stored
from shelfcast.llm.components import smallest_reachable
from shelfcast.sources.tables import read_table

BITS, SEED = 64, 42
PROBE_COST = 10  # of writing a key, against checking a pair


def fingerprint(text: str, shingle: int) -> int:
    """The bits set in more than half of the hashes of the text's shingles, as an unsigned integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), dtype="<u8")
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and its ``fingerprint`` as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    of fewer words than ``shingle`` is one shingle; null texts and texts without words have 0.
    """
    return map_texts(docs, lambda texts: [np.array([fingerprint(t, shingle) for t in texts], "<u8").view("<i8")],
                     [T.StructField("fingerprint", T.LongType())], id_col, text_col)


def joint_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many rows ``prints`` has, and in how many of them each two bits are both set."""

    def count(batches):
        total = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "n"])

    sums = prints.select("fingerprint").mapInArrow(count, "i long, j long, n double").groupBy("i", "j").sum("n")
    both = np.zeros((BITS, BITS))
    for i, j, n in sums.collect():  # one row for each two bits
        both[i, j] = n
    return prints.count(), both


def partition_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits evenly, each partition growing by the bit most correlated with it."""
    free, out = set(range(BITS)), []
    for size in (BITS // parts + (i < BITS % parts) for i in range(parts)):
        strength = {b: sum(correlation[b, c] for c in free) for b in free}
        part = [max(sorted(free), key=strength.get)]
        free -= set(part)
        while len(part) < size:
            part.append(max(sorted(free), key=lambda b: correlation[b, part].sum()))
            free.remove(part[-1])
        out.append(sorted(part))
    return out


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Partitions of the bits with their thresholds, at the least expected cost."""
    n = max(n, 1)
    share = np.diag(both) / n
    covariance = both / n - np.outer(share, share)
    spread = np.sqrt(np.clip(np.diag(covariance), 1e-9, None))
    correlation = np.abs(covariance / np.outer(spread, spread))
    np.fill_diagonal(correlation, 0)

    def cost(part: list[int], threshold: int) -> float:
        """Keys to probe and pairs to check, for bits that differ like fewer independent ones."""
        if threshold < 0:
            return 0
        differ = float(np.mean(2 * share[part] * (1 - share[part])))
        free = len(part) / (1 + float(np.square(correlation[np.ix_(part, part)]).sum()) / len(part))
        within = sum(comb(len(part), k) for k in range(threshold + 1))
        alike = min(1.0, (1 - differ) ** free * within)
        return PROBE_COST * n * within + n * n / 2 * alike

    best = None
    for count in range(1, distance + 2):
        parts = partition_bits(correlation, count)
        plans = {0: (0.0, [])}  # by the sum of thresholds plus one so far
        for part in parts:
            plans = {total: min((plans[total - used][0] + cost(part, used - 1), plans[total - used][1] + [used - 1])
                                for used in range(total + 1) if total - used in plans)
                     for total in range(distance + 2)}
        price, thresholds = plans[distance + 1]
        if best is None or price < best[0]:
            best = price, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]
    return best[1]


def _signed(bits: Sequence[int]) -> int:
    value = reduce(or_, (1 << b for b in bits), 0)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs of rows of ``prints`` (``fingerprint``, ``node``) within ``distance`` bits: nodes ``a``, ``b``.

    Fingerprints must be different from each other.
    """
    kept, asked = [], []
    for i, (part, threshold) in enumerate(plan_probes(*joint_counts(prints), distance)):
        key = F.col("fingerprint").bitwiseAND(F.lit(_signed(part)))
        flips = [_signed(flipped) for k in range(threshold + 1) for flipped in combinations(part, k)]
        kept.append(prints.select(F.lit(i).alias("part"), key.alias("key"), F.col("fingerprint").alias("f"),
                                  F.col("node").alias("a")))
        asked.append(prints.select(F.lit(i).alias("part"), key.alias("key"), F.col("fingerprint").alias("g"),
                                   F.col("node").alias("b"), F.explode(F.lit(np.array(flips, np.int64))).alias("flip"))
                     .withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))))
    kept, asked = reduce(DataFrame.union, kept), reduce(DataFrame.union, asked)
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= distance
    pairs = kept.join(asked, (kept["part"] == asked["part"]) & (kept["key"] == asked["key"])
                      & (F.col("f") < F.col("g")) & near)
    return pairs.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The fingerprint and the group of every row: the id, ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``distance`` bits are linked. ``component_id`` is the
    smallest id that links lead to, the row's own included. Ids are integers; a row without
    one gets a group only through others. Repeated rows are kept.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")

    def linked() -> DataFrame:
        nodes = stored(prints.where(F.col(id_col).isNotNull()).groupBy("fingerprint")
                       .agg(F.min(id_col).cast("long").alias("node")), "fingerprint-nodes")
        smallest = smallest_reachable(close_pairs(nodes, distance))
        return nodes.join(smallest, "node", "left").select(
            F.col("fingerprint").alias("f"), F.coalesce("smallest", "node").alias("component_id"))

    groups = settled(docs.sparkSession, linked, "fingerprint-groups")
    return prints.join(groups, prints["fingerprint"] == groups["f"], "left").drop("f")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row of each group of near duplicates in ``docs``, with all its columns.

    It is a row with the group's smallest id. Rows are told apart by id and text, so that rows
    that share an id but not a group each stay, and of repeated rows one does. Rows without an
    id stay only if their group has no other.
    """
    body = F.xxhash64(F.coalesce(docs[text_col], F.lit("")))
    mark = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), body.alias("body"))

    def members() -> DataFrame:
        """Rows that go, and those that stay once although they are repeated."""
        prints = stored(fingerprints(docs.select(mark.alias("mark"), docs[text_col].alias("text")), shingle, "mark",
                                     "text"), "fingerprints")
        nodes = stored(prints.groupBy(F.col("fingerprint").alias("node")).agg(F.min("mark").alias("first")),
                       "fingerprint-nodes")
        smallest = smallest_reachable(close_pairs(nodes.withColumn("fingerprint", F.col("node")), distance))
        groups = stored(nodes.join(smallest, "node", "left").select(
            "node", "first", F.coalesce("smallest", "node").alias("group")), "fingerprint-groups")
        firsts = stored(groups.groupBy("group").agg(F.min("first").alias("best")), "group-firsts")
        best = stored(groups.join(firsts, "group").select("node", "best"), "best-of-groups")
        rows = prints.join(best, prints["fingerprint"] == best["node"]).groupBy("mark").agg(
            F.count("*").alias("copies"), F.max(F.col("mark") == F.col("best")).alias("stays"))
        return rows.where("NOT stays OR copies > 1").select(
            F.col("mark.id").alias("other"), F.col("mark.body").alias("other_body"), "stays")

    others = settled(docs.sparkSession, members, "near-duplicates")

    def same(others: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(others["other"]) & (body == others["other_body"])

    repeated = others.where("stays")
    once = (docs.join(repeated, same(repeated), "left_semi").select(F.struct("*").alias("row"), docs[id_col].alias("id"), body.alias("body"))
            .groupBy("id", "body").agg(F.first("row").alias("row")).select("row.*"))
    return docs.join(others, same(others), "left_anti").unionByName(once)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
