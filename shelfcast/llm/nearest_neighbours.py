"""Exact nearest neighbours of a set of queries by a block matrix join.

Queries and candidates are dealt to blocks of bounded size, and each pair of blocks is one
tile. Vectors are quantised to int8 with a scale of their own. The tile's matrix product of
the codes gives all distances to within a known error, the length of what quantising cut off.
Only pairs whose lower bound is not above the k-th upper bound of their query can be among
the k nearest in the tile; they are computed again from the original vectors. The best of all
tiles are merged by a ranked window, which keeps k rows per query before it shuffles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

EXACT_WIDTH = 1024  # int8 products over so many components are exact in float32
TILE_CELLS = 1 << 22


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, their scale, and the length of the difference from the original, by row."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale).astype(np.int8)
    return codes, scale[:, 0], np.linalg.norm(vectors - codes * scale, axis=1)


def tile_neighbours(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and distance of each query's ``k`` nearest candidates of the tile."""
    q_codes, q_scale, q_error = quantised(queries)
    codes, scale, error = quantised(vectors)
    lengths = np.square(codes.astype(np.float32)).sum(axis=1, dtype=np.float64) * scale**2
    found = []
    step = max(1, TILE_CELLS // len(ids))
    for at in range(0, len(query_ids), step):
        rows = slice(at, at + step)
        dots = sum(q_codes[rows, c:c + EXACT_WIDTH].astype(np.float32)
                   @ codes[:, c:c + EXACT_WIDTH].astype(np.float32).T
                   for c in range(0, codes.shape[1], EXACT_WIDTH)).astype(np.float64)
        own = np.square(q_codes[rows].astype(np.float32)).sum(axis=1, dtype=np.float64) * q_scale[rows]**2
        squared = own[:, None] + lengths - 2 * dots * q_scale[rows, None] * scale
        rounding = 1e-6 * np.sqrt(own[:, None] + lengths)
        near = np.sqrt(np.maximum(squared, 0))
        slack = q_error[rows, None] + error + rounding
        self_pair = query_ids[rows, None] == ids
        upper = np.where(self_pair, np.inf, near + slack)
        limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(upper), np.inf)
        i, j = np.nonzero((near - slack <= limit[:, None]) & ~self_pair)
        difference = queries[rows][i] - vectors[j]
        distance = np.sqrt(np.square(difference).sum(axis=1))
        order = np.lexsort((ids[j], distance, i))
        i, j, distance = i[order], j[order], distance[order]
        first = np.searchsorted(i, i)  # where each query's pairs begin
        best = np.arange(len(i)) - first < k
        found.append((query_ids[rows][i[best]], ids[j[best]], distance[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", query_block: int = 4096,
                       block: int = 16_384) -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds, by Euclidean distance.

    Ids are integers. Columns: ``query_id``, ``rank`` from 1, ``id_col`` and ``score``; ties go
    to the smaller id. Vectors that are null, zero or not finite take no part, vectors are
    compared with those of equal length only, and rows with the query's id are not its
    neighbours. A repeated row is found as often as it occurs. Other columns are left out.
    """
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).withColumn("width", F.size("vector"))
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    query_blocks, blocks = -(-asked // query_block) or 1, -(-n // block) or 1

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    queries = rows.where("asked").select("id", "vector", "width", dealt(query_blocks).alias("q"),
                                         every(blocks).alias("c"))
    candidates = rows.select("id", "vector", "width", every(query_blocks).alias("q"), dealt(blocks).alias("c"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(left) and len(right):
            found = tile_neighbours(left["id"].to_numpy(), _matrix(left), right["id"].to_numpy(), _matrix(right), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    keys = ["q", "c", "width"]
    near = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInArrow(tile, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
