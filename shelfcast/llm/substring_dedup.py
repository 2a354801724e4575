"""Removal of passages that occur more than once in a corpus.

Every window of words is filed under the smallest hash of its short word groups, so equal
windows meet under one key, and neighbouring windows with the same key travel as one stretch
of text. Keys seen once are done with. Equal stretches are counted before their text is
fetched, and two copies stand for any number. The stretches are dealt by key to shards of
bounded size. Each shard builds a compressed FM-index and streams its stretches through it to
find their longest repeated matches; what is long enough is removed from all documents that
have the stretch. A key with too many different stretches for one shard has its windows
counted one by one in a grouped sum, which gives the same answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import settled, stored
from shelfcast.llm.fm_index import repeated_intervals
from shelfcast.sources.tables import read_table

GROUP = 8  # words hashed together to find a window's key
LONGEST = 64  # windows in one stretch
BLANK = re.compile(rb"([\x20\x09-\x0d]+)")
_ODD = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 | 1 for i in range(GROUP)], np.uint64)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base), dtype=np.uint64)])


def stretches(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Key, hash, first word and number of words of each stretch of a document, and whether
    the word group behind the key occurs again in the document."""
    n = len(words) - window + 1
    if n < 1:
        return (*[np.empty(0, np.int64)] * 4, np.empty(0, bool))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    group = min(GROUP, window)
    groups = smallest = _mixed(sum(hashes[i:len(words) - group + 1 + i] * _ODD[i] for i in range(group)))
    span, wanted = 1, window - group + 1
    while span < wanted:  # sliding minimum over ``wanted`` groups
        step = min(span, wanted - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    first = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    counts = np.diff(np.append(first, n))
    if counts.max() > LONGEST:
        parts = -(-counts // LONGEST)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + within * LONGEST
        counts = np.diff(np.append(first, n))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(_BASE, len(words) - 1), dtype=np.uint64)])
    size = counts + window - 1
    body = _mixed((sums[first + size] - sums[first]) * _powers(_INVERSE, len(words))[first] + size.astype(np.uint64))
    ordered = np.sort(groups)
    again = np.isin(smallest[first], ordered[1:][ordered[1:] == ordered[:-1]])
    return smallest[first].view(np.int64), body.view(np.int64), first, size, again


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows by id and text hash, so that rows that share an id are told apart."""
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].alias("id"), F.xxhash64(text).alias("body_of"), text.alias("text"))


def _candidates(rows: DataFrame, window: int) -> DataFrame:
    """Every stretch whose key occurs more than once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(text.as_py().encode().split(), window) for text in batch.column(2)]
            docs = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            key, body, start, size, again = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs)), batch.column(1).take(pa.array(docs)), pa.array(key),
                 pa.array(body), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(again)],
                names=["id", "body_of", "key", "body", "start", "size", "again"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, body_of long, key long, body long, start int, size int, again boolean"
    found = stored(rows.mapInArrow(run, schema), "stretches")
    often = found.groupBy(F.col("key").alias("k")).agg(F.count("*").alias("n"), F.max("again").alias("again"))
    often = stored(often.where("n > 1 OR again").select("k"), "frequent-keys")  # so that a join can split a hot key
    return stored(found.join(often, found["key"] == often["k"], "left_semi"), "repeated-keys")


def _texts(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row per different stretch: ``key``, ``body``, ``copies`` (2 for more) and its words."""
    different = candidates.groupBy("key", "body").agg(
        F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"), F.min(F.struct("id", "body_of", "start", "size")).alias("at"))
    wanted = different.groupBy(F.col("at.id").alias("of"), F.col("at.body_of").alias("of_text")).agg(
        F.collect_list(F.struct("key", "body", "copies", "at.start", "at.size")).alias("parts"))
    joined = rows.join(wanted, rows["id"].eqNullSafe(wanted["of"]) & (rows["body_of"] == wanted["of_text"]))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, parts in zip(batch.column(0), batch.column(1)):
                words = text.as_py().encode().split()
                out += [(p["key"], p["body"], p["copies"], b" ".join(words[p["start"]:p["start"] + p["size"]]).decode())
                        for p in parts.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.string()))], names=["key", "body", "copies", "words"])

    texts = joined.select("text", "parts").mapInArrow(cut, "key long, body long, copies int, words string")
    return stored(texts, "stretch-texts")  # rows that share id and text give equal rows


def _indexed(shard: pa.Table, window: int) -> pa.Table:
    """Repeated parts of a shard's stretches, found through its FM-index."""
    words = pc.split_pattern(shard["words"].combine_chunks(), " ")
    codes = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 2
    sizes = np.diff(words.offsets.to_numpy()).astype(np.int64)
    twice = np.flatnonzero(shard["copies"].to_numpy() > 1)
    order = np.concatenate([np.arange(len(sizes)), twice])
    ends = np.cumsum(sizes[order] + 1) - 1  # a separator, 1, follows each stretch
    starts = ends - sizes[order]
    text = np.ones(ends[-1] + 2, np.int64)
    source = np.cumsum(sizes) - sizes
    inside = np.repeat(source[order] - starts, sizes[order])
    places = np.flatnonzero(np.repeat(np.tile([True, False], len(order)), np.column_stack([sizes[order], np.ones_like(order)]).ravel()))
    text[places] = codes[places + inside]
    text[-1] = 0
    piece, start, end = repeated_intervals(text, starts[:len(sizes)], ends[:len(sizes)], window)
    return pa.table({"key": shard["key"].combine_chunks().take(pa.array(piece)),
                     "body": shard["body"].combine_chunks().take(pa.array(piece)),
                     "begin": pa.array((start - starts[piece]).astype(np.int32)),
                     "end": pa.array((end - starts[piece]).astype(np.int32))})


def repeated_parts(texts: DataFrame, window: int, shard_words: int, most_stretches: int) -> DataFrame:
    """Word ranges of stretches that occur elsewhere: ``key``, ``body``, ``begin``, ``end``."""
    total = texts.agg(F.sum(F.length("words"))).first()[0] or 0
    shards = total // (6 * shard_words) + 1  # six characters to a word and its space
    crowded = stored(texts.groupBy(F.col("key").alias("k")).count().where(F.col("count") > most_stretches), "crowded-keys")
    calm = texts.join(crowded, texts["key"] == crowded["k"], "left_anti")
    schema = "key long, body long, begin int, end int"
    searched = (calm.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
                .groupBy("shard").applyInArrow(lambda shard: _indexed(shard, window), schema))
    words = F.split("words", " ")
    each = (texts.join(crowded, texts["key"] == crowded["k"], "left_semi")
            .select("key", "body", "copies", words.alias("w"))
            .select("key", "body", "copies", F.posexplode(F.transform(
                F.sequence(F.lit(1), F.size("w") - window + 1), lambda i: F.sha1(F.array_join(F.slice("w", i, window), " ").cast("binary")))).alias("begin", "seen")))
    often = stored(each.groupBy(F.col("seen").alias("s")).agg(F.sum("copies").alias("n")).where("n > 1"), "frequent-windows")
    counted = each.join(often, each["seen"] == often["s"], "left_semi").select(
        "key", "body", "begin", (F.col("begin") + window).alias("end"))
    return searched.unionByName(counted)


def _repeated_ranges(rows: DataFrame, window: int, shard_words: int, most_stretches: int) -> DataFrame:
    """The word ranges to remove from each text that has any: ``of``, ``of_text`` and ``ranges``."""
    candidates = _candidates(rows, window)
    parts = stored(repeated_parts(_texts(rows, candidates), window, shard_words, most_stretches).groupBy(
        F.col("key").alias("k"), F.col("body").alias("b")).agg(F.collect_set(F.struct("begin", "end")).alias("parts")), "repeated-parts")
    return (candidates.join(parts, (candidates["key"] == parts["k"]) & (candidates["body"] == parts["b"]))
            .select("id", "body_of", "start", F.inline("parts"))
            .groupBy(F.col("id").alias("of"), F.col("body_of").alias("of_text"))
            .agg(F.collect_set(F.struct((F.col("start") + F.col("begin")).alias("begin"),
                                        (F.col("start") + F.col("end")).alias("end"))).alias("ranges")))


def without(text: str, ranges: list[dict] | None) -> tuple[int, int, str]:
    """Number of words, number of those in ``ranges``, and the text without the latter."""
    raw = text.encode()
    words = raw.split()
    if not ranges:
        return len(words), 0, text
    gone = bytearray(len(words))
    for r in ranges:
        gone[r["begin"]:r["end"]] = b"\1" * (r["end"] - r["begin"])
    parts = BLANK.split(raw)
    lead = 0 if parts[0] else 2  # words and the white space after them alternate
    kept = [word + blank for word, blank, out in zip(parts[lead::2], [*parts[lead + 1::2], b""], gone) if not out]
    return len(words), sum(gone), b"".join([*parts[:lead], *kept]).decode()


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text",
                             shard_words: int = 1_000_000, most_stretches: int = 20_000) -> DataFrame:
    """Remove each word covered by ``window`` words that also start anywhere else in ``docs``.

    Words are runs of characters other than ASCII white space. Windows are judged on the
    input, so all copies of a passage go. Returns ``row`` (the input row as a struct),
    ``n_words``, ``n_removed`` and ``kept``, the remaining text with the white space after
    each kept word. Null texts have no words, and repeated rows are copies of each other.
    """
    ranges = settled(docs.sparkSession, lambda: _repeated_ranges(
        _rows(docs, id_col, text_col), window, shard_words, most_stretches), "repeated-ranges")
    text = F.coalesce(docs[text_col], F.lit(""))
    whole = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), F.xxhash64(text).alias("body_of"), text.alias("text"))
    joined = whole.join(ranges, whole["id"].eqNullSafe(ranges["of"]) & (whole["body_of"] == ranges["of_text"]), "left")

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cleaned(texts, ranges):
        import pandas as pd
        done = [without(t, r if r is None else list(r)) for t, r in zip(texts, ranges)]
        return pd.DataFrame(done, columns=["n_words", "n_removed", "kept"])

    done = joined.select("row", cleaned.asNondeterministic()("text", "ranges").alias("done"))
    return done.select("row", "done.*")


def keep_distinct_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; a text of which nothing is left goes.

    ``n_chars``, if there is one, is brought up to date where a text has changed. Null and empty texts
    stay as they are. Repeated rows are copies of each other and lose what they share.
    """
    done = remove_repeated_passages(docs, window, id_col, text_col)
    changed = F.col("n_removed") > 0
    columns = {text_col: F.when(changed, F.col("kept")).otherwise(F.col("row")[text_col])}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.length("kept").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return done.where("n_removed = 0 OR n_removed < n_words").select(
        *[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def distinct_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur again."""
    done = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    words = F.trim(F.regexp_replace("kept", "[\\x20\\x09-\\x0D]+", " "))
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
