"""Token operators against the libraries whose files they read."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import piece_encoding, token_counts, token_files, token_packing
from shelfcast.llm.common import tokenizer_file
from tests.conftest import data_dir

# Odd texts made up for these tests.
ODD = [None, "", " ", "  a  b ", "a\n\n b\t c\r\n", "▁x ▁", "café naïve ﬁ é", "don't  WE'LL 12345 x9",
       "日本語 テスト", "\U0001f600\U0001f468‍\U0001f469 ok", "<|endoftext|> a<|endoftext|>b", "\x00\x01 \x85 \xa0 　z",
       "<s> </s> <unk> <0x0A>", "aaaaaaaaaaaaaaaaaaaaaaaa", "x" * 3000, " " * 500 + "end", "0" * 40 + " !!!???..."]


@pytest.fixture(scope="module")
def docs(spark):
    stored = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    texts = ODD + [" ".join(t for t in ODD if t) * 3] + [r.text for r in stored.collect()]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(3, texts[3], 7), (None, "no id", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int")


def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def test_counts_equal_the_library(docs):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    got = sorted(map(str, token_counts.count_tokens(docs, chunk=400, overlap=16).collect()))
    plain = sorted(map(str, token_counts.count_tokens(docs).collect()))
    want = [(i, len(t.encode()), len(library.encode(t, add_special_tokens=False))) for i, t in rows(docs)]
    want = sorted(f"Row(doc_id={i}, n_bytes={b}, n_tokens={n})" for i, b, n in want)
    assert got == want and plain == want


def test_chunks_widen_until_they_align():
    """A toy tokenizer whose tokens depend on the whole word, and words longer than the overlap."""
    encode = lambda text: [(hash(w), text.index(w)) for w in dict.fromkeys(text.split())]
    words = [f"{i}" + "w" * (i * 37 % 90) for i in range(200)]
    for text in (" ".join(words), "y" * 5000, " " * 999 + "z"):
        assert token_counts.count_in_chunks(text, encode, 100, 10) == len(text.split())


def test_packing_covers_every_token_once(docs):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    pieces = token_packing.pack_tokens(docs.where("doc_id != 3"), pool_tokens=20_000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length == len(p.ids) // 4 > 0
    for i, text in rows(docs.where("doc_id != 3")):
        own = sorted(by_doc.pop(i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids + [0]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    assert not by_doc
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        total = sum(p.length for p in own)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert total <= 1024 and total & (total - 1) == 0 and {p.window for p in own} == {total}


def test_token_files_hold_the_ids_in_order(spark, docs, tmp_path):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, partitions=3)
    got = token_files.with_checksum(token_files.read_token_files(spark, path)).orderBy("start").collect()
    start, want = 0, []
    for i, text in sorted(rows(docs), key=lambda r: (r[0] is not None, r[0], r[1])):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        want.append((i, len(ids), start, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [(r.doc_id, r.n_tokens, r.start, r.ids_crc32) for r in got] == want


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    encoded = piece_encoding.encode_pieces(docs)
    decoded = piece_encoding.decode_pieces(encoded.withColumn("text", F.lit(1)))
    want = sorted((str(i), library.encode(t)) for i, t in rows(docs))
    assert sorted((str(r.doc_id), r.ids) for r in encoded.collect()) == want
    assert (sorted((str(r.doc_id), r.text) for r in decoded.collect())
            == sorted((i, library.decode(ids)) for i, ids in want))


def test_pieces_of_random_strings_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    model, rng = piece_encoding.PieceModel(tokenizer_file("piece_bpe_32k.model")), random.Random(5)
    letters = "aaabtheinrso  ▁.,\n0é一\U0001f600"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        ids = library.encode(text)
        n, digest, decoded = model.digest(text)
        assert model.encode(text) == ids and n == len(ids)
        assert digest == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert model.decode(ids) == library.decode(ids)
        assert decoded == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_tables(spark, docs, tmp_path):
    empty = docs.limit(0)
    path = str(tmp_path / "none")
    token_files.write_token_files(empty, path)
    for df in (token_counts.count_tokens(empty), token_packing.pack_tokens(empty),
               piece_encoding.encode_pieces(empty), token_files.read_token_files(spark, path)):
        assert df.count() == 0
