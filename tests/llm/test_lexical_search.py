"""Lexical search against a plain scorer."""

import math
import os
import re
from collections import Counter

import numpy as np

from shelfcast.llm import lexical_search
from shelfcast.llm.lexical_search import Best, best_documents
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, score string"


def plain_ranking(docs, items, k):
    terms = {i: TERM.findall((text or "").translate(UPPER)) for i, (_, text, _) in enumerate(docs)}
    n = sum(map(bool, terms.values()))
    length = sum(map(len, terms.values()))
    held = Counter(t for found in terms.values() for t in set(found))
    rows = []
    for item, text in items:
        scores = []
        for i, found in terms.items():
            tf, score = Counter(found), 0
            for t in set(TERM.findall((text or "").translate(UPPER))) & set(found):
                m = 50 + 50 * len(found) * n // length
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
            if score > 0:
                scores.append((-score, docs[i][0]))
        rows += [(item, r, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return rows


def check(spark, docs, items, **options):
    found = best_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), **options)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, options.get("k", 50)))


def test_ranking_equals_a_plain_scorer(spark, monkeypatch):
    odd = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).limit(300).collect()
    docs = [(i, r.text, "x") for i, r in enumerate(odd)]
    docs += [(1000, None, "x"), (1001, "", "x"), (1002, " .;\n", "x"), (1003, "ÉCOLE École école Straße ſ K", "x")]
    docs += [(2000 + i, "tie tie rare", "x") for i in range(30)] + [(3000, "long " * 3000 + "rare", "x")]
    items = [(i, r.text[:300]) for i, r in enumerate(odd[:20]) if r.text]
    items += [(100, "École STRASSE rare"), (101, "rare tie"), (102, None), (103, "..."), (104, "absent"), (105, "K Long")]
    check(spark, docs, items, k=7)
    monkeypatch.setattr(lexical_search, "SCALE", 2**53 // 100_000)  # products over few terms at a time
    check(spark, docs, items, k=7, block_chars=1500)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 5)
    text = "Ab cdefghijkl,m  nö-p" * 9
    assert [t for part in lexical_search.term_lists(text) for t in part] == [t.lower().encode() for t in TERM.findall(text)]


def test_empty_tables(spark):
    check(spark, [], [(1, "a")])
    check(spark, [(1, "a", "x")], [])


def test_ties_go_to_the_smaller_id_whatever_the_tile():
    best = Best(1, 2)
    for ids in ([9, 8], [7, 1], [3, 2]):
        best.add(np.array([[5], [5]]), np.array(ids))
    best.add(np.array([[6], [4]]), np.array([10, 0]))
    assert best.rows.tolist() == [[0, 0], [6, 5], [10, 1]]
