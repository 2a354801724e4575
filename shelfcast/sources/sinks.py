"""Parquet and CSV sinks that check what they wrote by reading it back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, expected_rows: int | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and return the read-back table.

    With ``expected_rows`` the written row count is checked against it, so a
    lost or doubled partition fails the job instead of passing unnoticed.
    The table is read back with ``df``'s own schema and column order, so
    partition values keep their type.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    if expected_rows is not None:
        got = written.count()
        if got != expected_rows:
            raise RuntimeError(f"wrote {got} rows to {path}, expected {expected_rows}")
    return written


# CSV options that make text survive a round trip byte for byte: nothing is trimmed, quotes
# inside values are doubled, NULL is an empty field and an empty string a quoted one, and
# records may span lines.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with one header row each, replacing earlier output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv` back with a declared schema.

    The reader marks empty fields, which stand for NULL. The mark is made anew each time, so no text can equal it.
    """
    return (spark.read.schema(schema).options(**_CSV_OPTIONS)
            .option("nullValue", uuid.uuid4().hex).option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))
