"""WARC archives in which each payload is stored once.

Payload digests and page ids are grouped by digest, without the pages themselves. The page
with the smallest id keeps its payload in a response record; pages with an equal payload get
a revisit record, with headers that name the page that has it. Archives are gzipped files
written by Spark, so they may lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.session import work_path
from shelfcast.sources.tables import read_table

END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
           "url string, payload string")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers give it: five bytes become eight letters."""
    sha = F.sha1(payload.cast("binary"))
    fives = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])


def write_archives(pages: DataFrame, path: str, written: dt.datetime | None = None, least_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   records_per_file: int = 10_000) -> None:
    """Write one record per row of ``pages`` to gzipped archives under ``path``.

    An archive has ``records_per_file`` records at most. It is read by one task and must stay below 2 GB as
    stored, so choose fewer for very large pages.

    Null payloads count as empty. Payloads of fewer than ``least_bytes`` bytes are always
    stored in full. Rows that repeat the id that keeps a payload keep it too; a row without an
    id never does, unless no row with an equal payload has one. Other columns are left out.
    """
    day = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(pages[html_col], F.lit(""))
    rows = pages.select(
        pages[id_col].cast("long").alias("page"), payload.alias("payload"), payload_digest(payload).alias("digest"),
        F.octet_length(payload).cast("string").alias("size"),
        F.regexp_replace(pages[url_col], "[\\x00-\\x20\\x7f]+", "%20").alias("url"))
    shared = stored(
        rows.where(F.col("size").cast("long") >= least_bytes).groupBy(F.col("digest").alias("of"))
        .agg(F.count("*").alias("n"), F.min(F.when(F.col("page").isNotNull(), F.struct("page", "url"))).alias("first"))
        .where("n > 1 AND first IS NOT NULL").select("of", F.col("first.page").alias("first"),
                                                     F.col("first.url").alias("first_url")), "payload-owners")
    rows = rows.join(shared, rows["digest"] == shared["of"], "left")
    again = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"),
                    _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("size"))),
                    F.lit(END))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    headers = _lines(
        ("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        ("WARC-Record-ID", _record(F.col("page"))), ("WARC-Date", F.lit(day)),
        ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(again, F.lit(REVISIT))),
        ("WARC-Refers-To", F.when(again, _record(F.col("first")))),
        ("WARC-Refers-To-Target-URI", F.when(again, F.col("first_url"))),
        ("WARC-Refers-To-Date", F.when(again, F.lit(day))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")))
    records = rows.select(F.concat(F.lit("WARC/1.1\r\n"), headers, F.lit(END), block).alias("value"))
    (records.write.mode("errorifexists").option("compression", "gzip").option("lineSep", END)
     .option("maxRecordsPerFile", records_per_file).text(path))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode().strip("\r\n"):
        name, _, value = line.partition(": ")
        fields[name] = value
    return fields


def _page(record: str | None) -> int | None:
    number = (record or "none>").removeprefix("<urn:page:").removesuffix(">")
    return None if number == "none" else int(number)


def read_records(archive: bytes) -> Iterator[tuple]:
    """The records of one gzipped archive, in the order of ``COLUMNS``; a revisit has no payload."""
    with gzip.open(io.BytesIO(archive)) as stream:
        while stream.readline():
            warc = _fields(stream)
            block = io.BytesIO(stream.read(int(warc["Content-Length"])))
            stream.read(len(END))
            http = _fields(block)
            payload, kind = block.read(), warc["WARC-Type"]
            digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the payload of {warc['WARC-Record-ID']} doesn't match its digest")
            yield (_page(warc["WARC-Record-ID"]), int(http["Content-Length"]), digest, kind,
                   _page(warc.get("WARC-Refers-To")), warc.get("WARC-Target-URI"),
                   payload.decode() if kind == "response" else None)


def in_batches(records: Iterable[tuple], most_bytes: int) -> Iterator[list[tuple]]:
    """Lists of records whose payloads have ``most_bytes`` together, or a single record."""
    batch, size = [], 0
    for record in records:
        if batch and size + record[1] > most_bytes:
            yield batch
            batch, size = [], 0
        batch.append(record)
        size += record[1]
    if batch:
        yield batch


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 1 << 25) -> DataFrame:
    """Every record of the archives under ``path``, with payloads checked against their digests.

    Records are unpacked one by one and passed on in batches of about ``batch_bytes``, so memory doesn't grow
    with what an archive holds unpacked. Revisits have no payload; see :func:`restored_pages`.
    """
    names = [field.split()[0] for field in COLUMNS.split(", ")]
    types = [pa.int64() if field.endswith("long") else pa.string() for field in COLUMNS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                for records in in_batches(read_records(archive.as_py()), batch_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), types)],
                                                     names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, COLUMNS)


def restored_pages(spark: SparkSession, path: str) -> DataFrame:
    """``page_id``, ``url`` and ``payload`` of every record, revisits with the payload of the page they refer to.

    Payloads that pages share are written once more for the join, so that it can be split where one page has
    very many revisits.
    """
    records = read_archives(spark, path)
    again = records.where("record_type = 'revisit'").select("page_id", "url", "refers_to", "payload_digest")
    asked = again.select(F.col("refers_to").alias("page_id"), "payload_digest").distinct()
    owners = stored(records.where("record_type = 'response'").select("page_id", "payload_digest", "payload")
                    .dropDuplicates(["page_id", "payload_digest"]).join(asked, ["page_id", "payload_digest"], "left_semi")
                    .withColumnRenamed("page_id", "refers_to"), "shared-payloads")
    return (records.where("record_type = 'response'").select("page_id", "url", "payload")
            .unionByName(again.join(owners, ["refers_to", "payload_digest"], "left").select("page_id", "url", "payload")))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages with each payload once, and list the records read back."""
    path = work_path(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path).drop("url", "payload")
