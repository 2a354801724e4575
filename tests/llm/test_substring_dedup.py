"""Repeated passages against a plain search of all windows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import fm_index, substring_dedup
from tests.conftest import data_dir

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_index_counts_every_pattern():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(2, 6, 500), 0)
    index, plain_text = fm_index.FMIndex(text, 6), text.tolist()
    for size in range(1, 7):
        for at in range(0, 490, 7):
            low, high = np.array([0]), np.array([index.size])
            for symbol in reversed(plain_text[at:at + size]):
                low, high = index.extend(np.array([symbol]), low, high)
            want = sum(plain_text[i:i + size] == plain_text[at:at + size] for i in range(len(plain_text)))
            assert high[0] - low[0] == want


@pytest.mark.parametrize("most_stretches", [20_000, 1])
def test_made_up_copies(spark, most_stretches):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 3)))
    passages = [[word() for _ in range(rng.randint(8, 60))] for _ in range(12)]
    texts = [None, "", " \n ", "a b", "x " * 400, " ".join(passages[0]), " ".join(passages[0])]
    for _ in range(120):
        parts = [[word() for _ in range(rng.randint(0, 30))] for _ in range(3)]
        parts.insert(1, rng.choice(passages)[rng.randint(0, 5):])
        texts.append(rng.choice(["", "\n"]) + rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p))
    rows = [(i // 2, t, 5) for i, t in enumerate(texts)]  # two texts share each id
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    got = substring_dedup.remove_repeated_passages(docs, 12, shard_words=400, most_stretches=most_stretches).collect()
    want = sorted((t or "", *p) for t, p in zip(texts, plain(texts, 12)))
    assert sorted((r.row.text or "", r.n_words, r.n_removed, " ".join(WORD.findall(r.kept))) for r in got) == want
    assert all(r.kept == (r.row.text or "") for r in got if not r.n_removed)
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_stored_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).withColumn("key", F.lit(1))
    texts = {r.doc_id: r.text for r in docs.collect()}
    want = dict(zip(texts, plain(texts.values(), 35)))
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert {r.row.doc_id: (r.n_words, r.n_removed, " ".join(WORD.findall(r.kept))) for r in got} == want
