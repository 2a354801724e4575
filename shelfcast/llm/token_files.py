"""Token ids in Parquet: written in id order, read by column, row group and page.

Ids are a list column with dictionary encoding; row ids, counts and offsets are delta-encoded.
Row groups and pages have set sizes, and the page indexes let a reader skip to the pages of
the documents it wants. Counts and offsets are columns of their own, so that an index over
the corpus is read without touching the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.byte_bpe import encoder
from shelfcast.llm.common import id_and_text, tokenizer_file
from shelfcast.session import work_path
from shelfcast.sources.tables import read_table


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      row_group_mb: int = 32, page_kb: int = 128, partitions: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids under ``path`` in ascending order of ``id_col``.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library (default:
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``). Each document ends with ``end_id``; a null or
    empty text has only that id. Null row ids come first, and rows with equal ids are ordered
    by text. Other columns are left out.
    """
    vocabulary = tokenizer or tokenizer_file("byte_bpe_50k.json")
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = (id_and_text(docs, id_col, text_col)
              .repartitionByRange(n, F.col("id")).sortWithinPartitions("id", "text"))
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType),
                           T.StructField("shard", T.IntegerType()),
                           T.StructField("shard_start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False))])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, start = encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=np.uint32)
        for batch in batches:
            parts, ends = [], [0]
            for text in batch.column(1):
                ids = encode(text.as_py())
                parts += [ids, end]
                ends.append(ends[-1] + len(ids) + 1)
            flat = np.concatenate([end[:0], *parts]).view(np.int32)
            ends = np.array(ends, dtype=np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow[0].type), pa.array(np.full(len(batch), shard), pa.int32()),
                 pa.array(start + ends[:-1]), pa.array(np.diff(ends)), lists.cast(arrow[4].type)], schema=arrow)
            start += int(ends[-1])

    (source.mapInArrow(run, schema).write.mode("errorifexists")
     .option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", row_group_mb << 20)
     .option("parquet.page.size", page_kb << 10)
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids of all documents before each.

    The files' totals, one row per file, are the only part that is broadcast.
    """
    stored = spark.read.parquet(path)
    totals = stored.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    files = totals.select("shard", before.alias("before"))
    return (stored.join(F.broadcast(files), "shard")
            .withColumn("start", F.col("before") + F.col("shard_start")).drop("before", "shard", "shard_start"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in tokens.columns if c != "ids"]
    schema = T.StructType([*(tokens.schema[c] for c in kept), T.StructField("ids_crc32", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            sums = [zlib.crc32(flat[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).cast(arrow[i].type) for i in range(len(kept))), pa.array(sums, pa.int64())],
                schema=arrow)

    return tokens.select(*kept, "ids").mapInArrow(run, schema)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' ids, read them back and locate and check each document's ids."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, base_dir, "documents"), path)
    return with_checksum(read_token_files(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")
