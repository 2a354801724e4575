"""The whole pipeline on planted cases, and the tables that it leaves behind."""

import os
import random
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import components, secret_scan, substring_dedup
from shelfcast.llm.common import settled, stored, tokenizer_file


def prose(rng, n):
    return [rng.choice("bdfgklmnprstv") + rng.choice("aeiou") + "".join(rng.choices("aeilnorst", k=rng.randint(1, 6)))
            for _ in range(n)]


def folders(spark):
    return set(os.listdir(spark.conf.get("spark.checkpoint.dir")))


def test_planted_cases_are_handled_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    clean = {i: prose(rng, rng.randint(150, 250)) for i in range(120)}
    shared, other = prose(rng, 60), prose(rng, 200)
    texts = {i: " ".join(words) for i, words in clean.items()}
    texts[200] = texts[5]  # an exact copy
    texts[201] = " ".join(prose(rng, 90) + shared + prose(rng, 90))
    texts[202] = " ".join(prose(rng, 90) + shared + prose(rng, 90))
    texts[203] = " ".join(other) + " password = made4up8test"  # no real credential
    texts[204] = "# $ % " * 100
    texts |= {205: "", 206: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()] + [(7, texts[7], "en", "web", len(texts[7]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = folders(spark)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect()
    assert len(folders(spark) - before) == 1  # what the packed result reads

    library, ids = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), {}
    for p in pieces:
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    got = {i: library.decode(t[:-1], skip_special_tokens=False) for i, t in ids.items()}
    assert not got.keys() & {200, 204, 205, 206}
    kept = [i for i in clean if i in got]
    assert len(kept) >= 110 and all(got[i] == texts[i] for i in kept)
    for i in (201, 202):
        words = texts[i].split()
        assert got[i].split() == words[:90] + words[150:]
    assert got[203] == " ".join(other) + " [SECRET]"


def test_cut_texts_keep_their_other_columns(spark):
    rng = random.Random(8)
    shared, own = prose(rng, 40), prose(rng, 30)
    rows = [(1, " ".join(own + shared), 7, "a"), (2, " ".join(shared), 8, "b"), (3, "\n".join(own[:20]), 9, "c"), (4, None, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, start string")
    kept = substring_dedup.keep_distinct_passages(docs)
    assert kept.dtypes == docs.dtypes
    left = " ".join(own) + " "
    assert sorted(map(tuple, kept.collect())) == [(1, left, len(left), "a"), rows[2], rows[3]]


def test_long_lists_of_checksums_take_linear_time():
    rng = random.Random(1)
    text = "\n".join(f"{rng.getrandbits(256):064x}" for _ in range(80_000))
    start = time.process_time()
    known = secret_scan.known_spans(text)
    assert len(known) == 80_000 and not secret_scan.tested_spans(text, known)
    assert time.process_time() - start < 20


def test_a_node_with_most_links_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        links = stored(spark.range(0, 200_000, 1, 16).select(
            F.when(F.col("id") % 5 < 3, 0).otherwise(F.col("id")).alias("a"), (F.col("id") + 1).alias("b")), "links")
        joined = components._towards_smallest(links, links)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(sizes) == 200_000 and max(sizes) < 100_000  # one node has 120,000 of the links


def test_tables_of_a_step_are_deleted_even_if_it_fails(spark):
    before = folders(spark)

    def step():
        return stored(stored(spark.range(5), "first"), "second").where("id > 2")

    def failing():
        stored(spark.range(5), "first")
        raise ValueError("no result")

    assert settled(spark, step, "result").count() == 2
    assert len(folders(spark) - before) == 1
    try:
        settled(spark, failing, "result")
    except ValueError:
        pass
    assert len(folders(spark) - before) == 1
