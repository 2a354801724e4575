"""Secrets in texts: known forms, and strings too random to be anything else.

Known forms are assignments to telling names, access keys and long hexadecimal strings. For
other strings of letters and digits, the alphabet is inferred (hexadecimal, base32, base64 and
so on) and three tests ask whether the characters could be random draws from it: chi-squared
uniformity, runs above and below the middle, and correlation of neighbours. Random strings
have evenly spread p-values, ordinary ones have small ones. From the counts of all strings
of like length and alphabet follows how many of those above a limit are ordinary; the limit
is the lowest one that keeps their share under the accepted rate. Where there are few such
strings, those of all lengths and alphabets together show how random ordinary ones can look.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.llm.common import map_texts
from shelfcast.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {"hex": DIGITS + "abcdef", "HEX": DIGITS + "ABCDEF", "base32": UPPER + "234567",
             "lower": DIGITS + LOWER, "upper": DIGITS + UPPER, "base62": DIGITS + UPPER + LOWER,
             "base64": UPPER + LOWER + DIGITS + "+/", "base64url": UPPER + LOWER + DIGITS + "-_"}
PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
LEAST_RANDOM, LEVELS = 20, 50  # characters that the tests need; steps of the p-values
ENOUGH = 1000  # strings of a class that show by themselves how many of them are ordinary


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(text: str) -> tuple[str, float] | None:
    """The alphabet of a string and the p-value that it is a random draw; None if it can't be one.

    Strings must have a digit and a letter and be at least ``LEAST_RANDOM`` characters long.
    """
    used = set(text)
    if len(text) < LEAST_RANDOM or not used & set(DIGITS) or not used - set(DIGITS + "+/-_"):
        return None
    name = next((n for n, places in PLACES.items() if used <= places.keys()), None)
    if name is None:
        return None
    n, size = len(text), len(ALPHABETS[name])
    at = [PLACES[name][c] for c in text]
    bins = max(2, min(size, n // 5))
    share = Counter(i * bins // size for i in range(size))
    seen = Counter(i * bins // size for i in at)
    chi = sum((seen[b] - n * k / size) ** 2 / (n * k / size) for b, k in share.items())
    spread = 2 / (9 * (bins - 1))
    uniform = _normal_tail(((chi / (bins - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread))
    high = [2 * i >= size for i in at]
    above = sum(high)
    below = n - above
    if not above or not below:
        return name, 0.0
    expected = 1 + 2 * above * below / n
    deviation = math.sqrt((expected - 1) * (expected - 2) / (n - 1)) or 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    even = 2 * _normal_tail(abs(runs - expected) / deviation)
    mean = sum(at) / n
    around = sum((i - mean) ** 2 for i in at)
    serial = sum((a - mean) * (b - mean) for a, b in zip(at, at[1:])) / around if around else 1.0
    free = 2 * _normal_tail(abs(serial * n + 1) / math.sqrt(n))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, even, free))  # Fisher's sum
    return name, math.exp(-half) * (1 + half + half * half / 2)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of secrets of known form, leftmost and not overlapping per kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in LONG_RUN.finditer(text):
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, *run.span()) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, *run.span()) if len(m[0]) >= 32]
    return sorted(spans)


def tested_spans(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, str, int]]:
    """(start, end, class, level of the p-value) of other strings that may be random.

    A class is an alphabet and a length to the nearest power of two below.
    """
    out, ahead, covered = [], 0, 0  # secrets begun so far, and where the longest of them ends
    for run in LONG_RUN.finditer(text):
        while ahead < len(known) and known[ahead][0] < run.end():
            covered = max(covered, known[ahead][2])
            ahead += 1
        if covered > run.start():
            continue
        if tested := randomness(run[0]):
            level = min(LEVELS - 1, int(tested[1] * LEVELS))
            out.append((run.start(), run.end(), f"{tested[0]}{len(run[0]).bit_length()}", level))
    return out


def _above(seen: Counter, limit: int) -> int:
    return sum(k for level, k in seen.items() if level >= limit)


def _ordinary(seen: Counter, limit: int) -> float:
    """About how many strings at ``limit`` or above are ordinary ones, by the counts of all levels.

    Strings in the upper half of the levels are taken for random ones; twice their number is
    that of all random ones, spread evenly over the levels. Those above the limit beyond that
    are ordinary.
    """
    return max(0.0, _above(seen, limit) - 2 * _above(seen, LEVELS // 2) * (1 - limit / LEVELS))


def _surely_ordinary(seen: Counter, limit: int) -> float:
    """The same, but of few strings only what is more than one standard deviation of their number."""
    chance = math.sqrt(_above(seen, limit)) if seen.total() < ENOUGH else 0
    return max(0.0, _ordinary(seen, limit) - chance)


def random_limits(tested: DataFrame, rate: float = 0.05) -> dict[str, int]:
    """For each class of strings, the lowest level that counts as random.

    ``tested`` has ``class`` and ``level`` of every string. At most a share ``rate`` of what is
    found may be ordinary strings. A class of fewer than ``ENOUGH`` strings can't always show
    that by itself. It will also do if nothing in the class speaks against it, and ordinary
    strings reach the limit no more often than in all classes together. The counts have at
    most ``LEVELS`` rows for each of a few dozen classes.
    """
    counts = defaultdict(Counter)
    for row in tested.groupBy("class", "level").count().collect():
        counts[row["class"]][row["level"]] = row["count"]
    together = sum(counts.values(), Counter())
    limits = {}
    for name, seen in counts.items():
        for limit in range(1, LEVELS // 2 + 1):
            ordinary = _ordinary(seen, limit)
            if seen.total() < ENOUGH:
                usual = seen.total() / together.total() * _surely_ordinary(together, limit)
                ordinary = min(ordinary, max(usual, _surely_ordinary(seen, limit)))
            if _above(seen, limit) and ordinary <= rate * _above(seen, limit):
                limits[name] = limit
                break
    return limits


def all_spans(text: str, limits: dict[str, int]) -> list[tuple[int, int, int]]:
    known = known_spans(text)
    found = [(a, 3, b) for a, b, name, level in tested_spans(text, known) if level >= limits.get(name, LEVELS)]
    return sorted(known + found)


def _fit(docs: DataFrame, text_col: str) -> dict[str, int]:
    def test(texts):
        return [[[{"class": c, "level": k} for _, _, c, k in tested_spans(t, known_spans(t))] for t in texts]]

    kind = T.ArrayType(T.StructType([T.StructField("class", T.StringType()), T.StructField("level", T.IntegerType())]))
    texts = docs.select(F.lit(0).alias("id"), docs[text_col].alias("text"))
    tested = map_texts(texts, test, [T.StructField("tested", kind)], "id")
    return random_limits(tested.select(F.inline("tested")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row and ``spans``, its secrets as ``kind:start:end`` in order of start.

    Positions are code points, ends exclusive. Null and empty texts have no spans, repeated
    rows are kept, other columns are left out.
    """
    limits = _fit(docs, text_col)

    def spans(texts):
        return [[[f"{KINDS[k]}:{a}:{b}" for a, k, b in all_spans(t, limits)] for t in texts]]

    return map_texts(docs, spans, [T.StructField("spans", T.ArrayType(T.StringType()))], id_col, text_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in ``text_col`` replaced by ``mark``; null texts and repeated rows stay."""
    limits = _fit(docs, text_col)

    def redacted(text: str | None) -> str | None:
        parts, at = [], 0
        for a, _, b in all_spans(text or "", limits):
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]]) if parts else text

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return docs.withColumn(text_col, clean(docs[text_col]))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, their digest and all spans."""
    found = find_secrets(read_table(spark, base_dir, "documents"))

    def of_kind(kind: str) -> Column:
        return F.filter("spans", lambda s: s.startswith(f"{kind}:"))

    known = F.filter("spans", lambda s: ~s.startswith("random:"))
    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(F.array_join(known, ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))
