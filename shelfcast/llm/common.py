"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.session import work_path

_written: ContextVar[list[str]] = ContextVar("tables written by the running step")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each row; a null text counts as empty."""
    return docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def map_texts(docs: DataFrame, fn: Callable[[list[str]], Sequence], columns: list[T.StructField],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Compute ``columns`` from each text, batch by batch, beside the row's id.

    ``fn`` gets the texts of one Arrow batch and returns one list or array per column.
    """
    source = id_and_text(docs, id_col, text_col)
    schema = T.StructType([T.StructField(id_col, source.schema["id"].dataType), *columns])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fn(batch.column(1).to_pylist())
            arrays = [pa.array(v, f.type) for v, f in zip(values, list(arrow)[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow[0].type), *arrays], schema=arrow)

    return source.mapInArrow(run, schema)


class Memo(dict):
    """A function's answers by argument, in bounded memory.

    All are forgotten when their arguments add up to ``limit`` characters, counting 8 for each answer
    itself. Arguments over ``longest`` characters, such as whole texts without a space, are answered
    anew each time.
    """

    def __init__(self, fn: Callable, limit: int = 12_000_000, longest: int = 64):
        super().__init__()
        self.fn, self.limit, self.longest, self.held = fn, limit, longest, 0

    def __missing__(self, key):
        if len(key) > self.longest:
            return self.fn(key)
        if self.held > self.limit:
            self.clear()
            self.held = 0
        self.held += 8 + len(key)
        value = self[key] = self.fn(key)
        return value


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This cuts the lineage, survives lost executors and tells Spark the table's real size, so
    that it broadcasts the table in later joins only if it is small.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    _written.get([]).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(spark: SparkSession, step: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``step`` returns like :func:`stored`, then delete all tables that ``step`` stored on its way."""
    made: list[str] = []

    def run() -> DataFrame:
        _written.set(made)
        return step()

    try:
        return stored(copy_context().run(run), name)
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
