"""SentencePiece BPE ids of whole texts, and texts from ids.

BPE gives every prefix of a word one encoding, so a table with the last token of each prefix
describes them all. An automaton over the vocabulary finds the tokens that end at a position.
The right one is the token that can follow the last token of the prefix before it: BPE of the
two strings together must give back exactly those two. Reading the table from the end gives
the ids. Vocabularies whose pieces hold the space mark only at their start, or hold nothing
else, never merge across a space, so words are encoded one by one and remembered.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.llm.common import Memo, map_texts, tokenizer_file
from shelfcast.sources.tables import read_table

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """Encoder and decoder of one model with merges, byte fallback and no text normalisation."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in size if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in size
                    if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.surface = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.surface |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces with a space inside; words can't be encoded alone")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.follows = Memo(lambda pair: self.merged("".join(pair)) == list(pair))
        self.whole = Memo(lambda piece: self.merged(piece) == [piece])
        self.words = Memo(self.encode_word)

    def merged(self, text: str) -> list[str]:
        """Plain BPE of a short string: join the best-scored neighbours until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.score.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == float("-inf"):
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_pieces(self, word: str) -> list[str]:
        """For each prefix of ``word``, the last piece of its encoding."""
        last, done = [""] * (len(word) + 1), 0
        for at, piece in [*self.automaton.iter(word), (len(word), "")]:
            while done < at:  # no piece ends here: the character stands alone, spelt in bytes
                done += 1
                last[done] = last[done] or word[done - 1]
            if piece and not last[at + 1]:
                before = at + 1 - len(piece)
                if self.follows[last[before], piece] if before else self.whole[piece]:
                    last[at + 1] = piece
        return last

    def encode_word(self, word: str) -> tuple[tuple[int, ...], str, bytes]:
        """Ids of a word with its space marks, the same as text, and what they decode to."""
        last, at, pieces = self.last_pieces(word), len(word), []
        while at:
            pieces.append(last[at])
            at -= len(last[at])
        ids = []
        for piece in reversed(pieces):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return tuple(ids), ",".join(map(str, ids)), b"".join(map(self.surface.__getitem__, ids))

    def split(self, text: str) -> list[str]:
        """The words of a text, each with the space marks before it."""
        if not text:
            return []
        if SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            return _WORDS.findall(SPACE + text.replace(" ", SPACE))
        return [SPACE + word for word in text.split(" ")]

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.words[word][0]]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: the first space is the model's own, broken bytes become U+FFFD."""
        return b"".join(map(self.surface.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of ids, SHA-256 of the ids joined by commas, SHA-256 of the decoded text."""
        words = [self.words[word] for word in self.split(text)]
        decoded = b"".join([w[2] for w in words]).removeprefix(b" ")
        return (sum([len(w[0]) for w in words]), hashlib.sha256(",".join([w[1] for w in words]).encode()).hexdigest(),
                hashlib.sha256(decoded).hexdigest())


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id of each row and ``ids``, its whole text's ids, without begin or end ids.

    ``model`` is a SentencePiece BPE file (default: ``piece_bpe_32k.model`` in
    ``TOKENIZER_DIR``). Null and empty texts have no ids; repeated rows are kept.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")
    return map_texts(docs, lambda texts: [[piece_model(path).encode(t) for t in texts]],
                     [T.StructField("ids", T.ArrayType(T.IntegerType()))], id_col, text_col)


def decode_pieces(encoded: DataFrame, model: str | None = None, id_col: str = "doc_id",
                  ids_col: str = "ids") -> DataFrame:
    """The id of each row and ``text``, decoded from its ids; null ids give an empty text."""
    import pyarrow as pa
    path = model or tokenizer_file("piece_bpe_32k.model")
    source = encoded.select(encoded[id_col].alias(id_col), encoded[ids_col].alias("ids"))

    def run(batches):
        for batch in batches:
            texts = [piece_model(path).decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    return source.mapInArrow(run, T.StructType([source.schema[id_col], T.StructField("text", T.StringType())]))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and fingerprint each document's ids and the text that they decode to."""
    path = tokenizer_file("piece_bpe_32k.model")
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return map_texts(read_table(spark, base_dir, "documents"),
                     lambda texts: list(zip(*map(piece_model(path).digest, texts))) or [[], [], []], fields)
