"""Quality, secrets, archives, neighbours and near duplicates against plain versions."""

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import components, nearest_neighbours, quality_rules, secret_scan, simhash_dedup, substring_dedup, warc_archive
from tests.conftest import data_dir

WORD = re.compile("[^\x20\x09-\x0d]+")
# Texts and credentials made up for these tests.
HEXES = "0123456789abcdef"
ODD = [None, "", "   \n ", "one", "Password: 'hunter22hunter' apikey=short TOKEN = abcdefgh12", "AKIA" + "Q7" * 8,
       "x" + "0f" * 20 + "y", "a b c d e\n" * 9, "\x1c\x85 \xa0 ſecret=abcdefghijk é", "#" * 40, "same line\nsame line\n \n"]


@pytest.fixture(scope="module")
def docs(spark):
    stored = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).limit(400).collect()
    rows = [(i, t, None, "s", 1.0) for i, t in enumerate(ODD)]
    rows += [(100 + i, r.text, r.lang, r.source, 1.0) for i, r in enumerate(stored)]
    return spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, spans double")


def test_text_statistics_equal_a_plain_count(docs):
    for text in {r.text or "" for r in docs.collect()}:
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(line in lines[:i] for i, line in enumerate(lines)), len(again))
        assert quality_rules.text_statistics(text) == want


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(int(rng.lognormvariate(5, 0.8)) + 12)]
        if i % 6 == 0:  # a sixth is junk, enough to stretch an ordinary covariance
            words = [w + "$$$" for w in words]
        rows.append((i, " ".join(words), "en", f"s{i // 6 % 2}" if i < 500 else None))
    rows.append((600, " ".join(word() for _ in range(50)), "fr", "rare"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(got) == len(rows)
    assert [i for i, r in got.items() if r.kept != (i % 6 != 0 or i == 600)] == []
    kept = quality_rules.keep_good_documents(docs.withColumn("stats", F.lit("x")).withColumn("n", F.lit(2)))
    assert kept.columns == [*docs.columns, "stats", "n"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_junk_from_rare_sources_and_languages_is_rejected(spark):
    rng = random.Random(5)
    text = lambda end: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) + end for _ in range(80))
    groups = [("en", f"s{i}") for i in range(40)] + [("en", None), ("fr", "rare"), (None, None), (None, "s0")]
    rows = [(4 * i + k, text("$$$" if k == 3 and i >= 30 else ""), *group)  # made-up junk, one text in four
            for i, group in enumerate(groups) for k in range(4)]
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in got.where("NOT kept").collect()} == {r[0] for r in rows if "$" in r[1]}


def test_every_row_is_judged(docs):
    got = quality_rules.judge_documents(docs)
    assert got.count() == docs.count() and got.where("kept IS NULL OR base_failed IS NULL").count() == 0
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_known_secrets_equal_plain_patterns(docs):
    patterns = (("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                 r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32))
    got = secret_scan.find_secrets(docs.withColumn("id", F.lit(1)).withColumn("tested", F.lit(1))).collect()
    texts = docs.collect()
    assert len(got) == len(texts)
    by_id = {r.doc_id: r.text or "" for r in texts}
    for row in got:
        want = sorted((m.start(), k, m.end()) for k, (_, p, g, least) in enumerate(patterns)
                      for m in re.finditer(p, by_id[row.doc_id]) if len(m[g]) >= least)
        known = [s for s in row.spans if not s.startswith("random:")]
        assert known == [f"{patterns[k][0]}:{a}:{b}" for a, k, b in want]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_document_secrets_are_counted_by_kind(spark, tmp_path):
    # credentials made up for this test
    texts = ["token=abcdefgh12 secret: hunter22hunter", "AKIA" + "Q7" * 8, "x" + "0f" * 20 + " password=" + "0f" * 16, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert [tuple(got[i][1:4]) for i in range(4)] == [(2, 0, 0), (0, 1, 0), (1, 0, 2), (0, 0, 0)]
    assert got[0].base_sha256 == hashlib.sha256(b"assign:0:16,assign:17:39").hexdigest()


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(9)
    letters = secret_scan.ALPHABETS["base62"]
    rows = [(i, "key " + "".join(rng.choices(letters, k=40)) + " end") for i in range(200)]
    rows += [(i, f"see chapter_{i:09d}_of_the_handbook_appendix now") for i in range(200, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(docs).collect() if r.spans}
    assert len([i for i in found if i < 200]) >= 180 and not [i for i in found if i >= 200]
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert all(clean[i] == ("key [SECRET] end" if i in found else text) for i, text in rows)


def test_lone_random_strings_are_found(spark):
    rng = random.Random(4)
    rows = [(i, f"see chapter_{i:09d}_of_the_handbook_appendix now") for i in range(300)]
    keys = ["".join(rng.choices(letters, k=k)) for letters in secret_scan.ALPHABETS.values() for k in (24, 50, 100, 200)]
    docs = spark.createDataFrame(rows + [(1000 + i, f"key {key} end") for i, key in enumerate(keys)], "doc_id long, text string")
    found = [r.doc_id for r in secret_scan.find_secrets(docs).collect() if r.spans]
    assert min(found) >= 1000 and len(found) >= 0.85 * len(keys)
    for level in (3, 12, 24):  # nothing else to compare with
        alone = spark.createDataFrame([("base326", level)], "class string, level int")
        assert secret_scan.random_limits(alone)["base326"] <= 2


def test_archives_hold_each_payload_once(spark, tmp_path):
    html = ["<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\n\r\n", "<p>é</p>", "x" * 200_000, "", "<p>é</p>", "\n"]
    rows = [(50 - i, f"http://e/{i}\n" if i % 2 else None, h) for i, h in enumerate(html)] + [(46, None, "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    owner = {}
    for page, _, h in sorted(rows, key=lambda r: r[0]):
        owner.setdefault(h or "", page)
    for least in (0, 5):
        path = str(tmp_path / f"archives-{least}")
        warc_archive.write_archives(pages, path, least_bytes=least)
        got = warc_archive.read_archives(spark, path).collect()
        want = []
        for page, _, h in rows:
            raw = (h or "").encode()
            first = owner[h or ""] if len(raw) >= least else page
            again = first != page
            want.append((page, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                         "revisit" if again else "response", first if again else None, None if again else h or ""))
        assert sorted(map(str, want)) == sorted(str((*r[:5], r.payload)) for r in got)
        restored = [(r.page_id, r.payload) for r in warc_archive.restored_pages(spark, path).collect()]
        assert sorted(map(str, restored)) == sorted(str((page, h or "")) for page, _, h in rows)
    path = str(tmp_path / "none")
    warc_archive.write_archives(pages.limit(0), path)
    assert warc_archive.read_archives(spark, path).count() == 0


def test_records_are_passed_on_in_bounded_batches():
    records = [(i, size) for i, size in enumerate([5, 5, 1, 30, 4, 6])]
    assert list(warc_archive.in_batches(iter(records), 10)) == [records[:2], records[2:3], records[3:4], records[4:]]
    assert list(warc_archive.in_batches([], 10)) == []


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16)).astype(np.float32)
    vectors = np.concatenate([base[rng.integers(30, size=500)] + rng.choice([0, 0.01, 1], size=(500, 1)) *
                              rng.normal(size=(500, 16)), base]).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None] * 8, 1),
           (904, [float("inf")] * 16, 1), (910, [1.0, 2.0], 1), (920, [1.0, 2.5], 1), (None, [1.0] * 16, 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    got = nearest_neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 10, query_block=20, block=100)
    found = defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    exact = vectors.astype(np.float64)
    for q in range(0, len(vectors), 10):
        d = np.sqrt(np.square(exact - exact[q]).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(d)), d)) if i != q][:10]
        assert found.pop(q) == [(k + 1, i, d[i]) for k, i in enumerate(order)]
    assert found == {910: [(1, 920, 0.5)], 920: [(1, 910, 0.5)]}
    assert nearest_neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked):
    """Smallest node reachable from each, by visiting."""
    out = {}
    for start in sorted(nodes):
        stack = [start] if start not in out else []
        while stack:
            node = stack.pop()
            if out.setdefault(node, start) == start:
                stack += [n for n in linked(node) if n not in out]
    return out


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.where("doc_id >= 0").collect()
    prints = {r.doc_id: plain_fingerprint(r.text or "") for r in rows}
    want = groups_of(prints, lambda i: [j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4])
    got = simhash_dedup.near_duplicates(docs.withColumn("component_id", F.lit("x"))).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (p, want[i]) for i, p in prints.items()}
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept_whatever_the_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (" ".join("".join(rng.choices("etaoinshrdlu", k=5)) for _ in range(60)) for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (3, b, "x"), (3, c, "x"), (4, c, "x"), (None, b, "x"),
            (None, d, "x"), (None, d, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = simhash_dedup.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (3, b), (3, c), (0, d)])
    left = substring_dedup.keep_distinct_passages(kept)
    assert sorted(r.text for r in left.collect()) == sorted([a, b, c, d])


@pytest.mark.parametrize("scale", [1, 10**7])
def test_close_pairs_are_complete(spark, monkeypatch, scale):
    """Every distance up to the limit is found, whatever thresholds a table's size leads to."""
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for k in (1, 3, 4, 5, 6):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), k)))
    table = spark.createDataFrame([(p - 2**64 if p >> 63 else p, i) for i, p in enumerate(sorted(prints))],
                                  "fingerprint long, node long")
    counted = simhash_dedup.joint_counts(table)
    monkeypatch.setattr(simhash_dedup, "joint_counts", lambda _: (counted[0] * scale, counted[1] * scale))
    assert len(simhash_dedup.plan_probes(*simhash_dedup.joint_counts(table), 4)) == (5 if scale == 1 else 2)
    order = sorted(prints)
    want = {(i, j) for i, p in enumerate(order) for j, q in enumerate(order[:i]) if (p ^ q).bit_count() <= 4}
    got = {(max(r), min(r)) for r in simhash_dedup.close_pairs(table, 4).collect()}
    assert got == want


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    want = {n: s for n, s in groups_of(near, near.get).items() if n != s}
    got = components.smallest_reachable(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.smallest for r in got.collect()} == want
