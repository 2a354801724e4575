"""Quality rules: hard limits on repetition and length, then robust multivariate outliers.

The statistics of ordinary documents of one language and source form a cloud. Its centre and
shape are the minimum-covariance-determinant estimate: those of the most concentrated three
quarters of the documents, so that junk can't stretch them. The estimate starts from medians
and quartile ranges and is refined by concentration steps, each a grouped sum over all rows.
Documents too far from their cloud, by Mahalanobis distance, are rejected. A source with too
few documents for a cloud is held to that of its language, or of all documents where the
language has too few as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\r\x0b\x0c"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Words of average length added to each text, so that short texts don't look extreme by chance.
PRIOR_WORDS, PRIOR_CHARS = 30, 6
# The least spread of each measure: natural variation even where a source shows none.
LEAST_SPREAD = (0.5, 0.05, 0.05, 0.1, 0.1)
# Fewer rows than this have no reliable cloud.
LEAST_ROWS = 50


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """The five ``STATISTICS`` of one text, in their order.

    Words are runs of characters other than ASCII white space. Counted are words, characters
    in words, symbols, lines equal to an earlier line with a word, and words in five-word
    windows that occur again in the text.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        first, covered = {}, bytearray(len(words))
        for i, window in enumerate(windows):
            if (j := first.setdefault(window, i)) != i:
                covered[i:i + 5] = covered[j:j + 5] = b"\1" * 5
        repeated = sum(covered)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def statistics_of(text: Column) -> Column:
    """A struct column of the ``STATISTICS`` of a text column; a null text counts as empty."""

    @F.pandas_udf(", ".join(f"{name} long" for name in STATISTICS))
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=list(STATISTICS), dtype="int64")

    return measured.asNondeterministic()(F.coalesce(text, F.lit("")))  # so that it runs once per row


def fails_limits(s: Column) -> Column:
    """Fewer than 10 words, or more than 20 percent of them in repeated windows."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def _measures(s: Column) -> list[Column]:
    words = s["n_words"] + PRIOR_WORDS
    return [F.log(words), F.log((s["word_chars"] + PRIOR_WORDS * PRIOR_CHARS) / words),
            F.log1p(s["n_symbols"] / words), s["n_dup_lines"] / words * 10, s["n_repeat_words"] / words]


def _squared_distance(x: Sequence[Column]) -> Column:
    """Mahalanobis distance, squared, from ``centre`` under the inverse covariance ``precision``."""
    d = [v - F.col("centre")[i] for i, v in enumerate(x)]
    return reduce(lambda a, b: a + b, (F.col("precision")[i * len(d) + j] * d[i] * d[j]
                                       for i in range(len(d)) for j in range(len(d))))


def _chi_squared_quantile(p: float, df: int) -> float:
    """Wilson and Hilferty's approximation."""
    return df * (1 - 2 / (9 * df) + NormalDist().inv_cdf(p) * (2 / (9 * df)) ** 0.5) ** 3


def _with_params(rows: DataFrame, params: DataFrame, by: Sequence[str]) -> DataFrame:
    renamed = params.select(*[F.col(c).alias(f"of_{c}") for c in by], *[c for c in params.columns if c not in by])
    return rows.join(renamed, [rows[c].eqNullSafe(F.col(f"of_{c}")) for c in by], "left")


def _widened(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Each row under its own group and all wider ones, which share only the first ``depth`` columns of ``by``."""
    deep = rows.withColumn("depth", F.explode(F.array(*[F.lit(i) for i in range(len(by) + 1)])))
    return deep.select(*[F.when(F.col("depth") > i, F.col(c)).alias(c) for i, c in enumerate(by)],
                       *[c for c in deep.columns if c not in by])


def _large_enough(ordinary: DataFrame, by: Sequence[str], least_rows: int) -> DataFrame:
    """For each ``group``, the narrowest group around it of ``least_rows`` rows, or all rows: ``cloud``."""
    sizes = stored(ordinary.groupBy(*by).agg(F.count("*").alias("rows")), "group-sizes")
    wider = _widened(sizes.withColumn("group", F.struct(*by)), by)
    large = wider.groupBy(*by, "depth").agg(F.sum("rows").alias("rows")).where(
        (F.col("rows") >= least_rows) | (F.col("depth") == 0)).drop("rows")
    fitting = _with_params(wider, large.withColumn("large", F.lit(True)), [*by, "depth"]).where("large")
    return stored(fitting.groupBy("group").agg(F.max(F.struct("depth", *by)).alias("cloud")), "group-clouds")


def fit_clouds(measured: DataFrame, by: Sequence[str], share: float = 0.75, steps: int = 3,
               least_rows: int = LEAST_ROWS) -> DataFrame:
    """Centre, inverse covariance and size of the cloud that each group is held to.

    That is the group's own one, or a wider group's if fewer than ``least_rows`` of its rows
    pass the hard limits: groups widen by leaving out the last column of ``by``, then the one
    before. ``measured`` has the group columns and ``stats``; it is read several times. Quantiles
    are taken on a fine grid of values, so their state stays small however large a group is.
    """
    ordinary = measured.where(~fails_limits(F.col("stats")))
    chosen = _large_enough(ordinary, by, least_rows)
    keys = [*by, "depth"]
    wanted = chosen.select("cloud.*").distinct().withColumn("wanted", F.lit(True))
    p = len(LEAST_SPREAD)
    x = [F.col(f"x{i}") for i in range(p)]
    points = ordinary.select(*by, *[v.alias(f"x{i}") for i, v in enumerate(_measures(F.col("stats")))])
    rows = stored(_with_params(_widened(points, by), wanted, keys).where("wanted").select(*keys, *x), "cloud-points")
    clouds = _fit(rows, keys, share, steps)
    return stored(_with_params(chosen.select("group", "cloud.*"), clouds, keys).select(
        "group.*", *[c for c in clouds.columns if c not in keys]), "clouds")


def _fit(rows: DataFrame, by: Sequence[str], share: float, steps: int) -> DataFrame:
    """The cloud of each group of ``rows``, which have a column for each measure."""
    p = len(LEAST_SPREAD)
    x = [F.col(f"x{i}") for i in range(p)]
    quartiles = [F.percentile(F.round(v * 64) / 64, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))) for v in x]
    first = rows.groupBy(*by).agg(F.count("*").alias("n"), *[q.alias(f"q{i}") for i, q in enumerate(quartiles)])
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[i])) for i in range(p)]
    params = stored(first.select(
        *by, "n", F.array(*[F.col(f"q{i}")[1] for i in range(p)]).alias("centre"),
        F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0)
                  for i in range(p) for j in range(p)]).alias("precision")), "clouds")

    def limits(params: DataFrame) -> DataFrame:
        """The squared distance that holds ``share`` of each group."""
        level = F.ceil(F.log2(F.greatest(_squared_distance(x), F.lit(1e-6))) * 32)
        cut = (_with_params(rows, params, by).groupBy(*by)
               .agg(F.pow(2.0, F.ceil(F.percentile(level, share)) / 32).alias("within")))
        return stored(_with_params(params, cut, by).select(*params.columns, "within"), "clouds")

    pairs = [(i, j) for i in range(p) for j in range(i, p)]

    def invert(batches):
        for pdf in batches:
            centres, precisions = [], []
            for row in pdf.itertuples():
                mean = np.array(row.sums) / row.inside
                cov = np.zeros((p, p))
                for (i, j), total in zip(pairs, row.products):
                    cov[i, j] = cov[j, i] = total / row.inside - mean[i] * mean[j]
                cov += np.diag(np.square(LEAST_SPREAD))
                centres.append(mean)
                precisions.append(np.linalg.inv(cov).ravel())
            yield pdf[[*by, "n"]].assign(centre=centres, precision=precisions)

    for _ in range(steps):
        inside = _with_params(rows, limits(params), by).where(_squared_distance(x) <= F.col("within"))
        moments = inside.groupBy(*by).agg(
            F.max("n").alias("n"), F.count("*").alias("inside"), F.array(*[F.sum(v) for v in x]).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products"))
        params = stored(moments.mapInPandas(invert, params.schema), "clouds")
    # the concentrated part is narrower than the cloud: stretch it so that ``share`` of the rows
    # lie where a normal cloud has them, but never shrink it below the least spread
    stretch = F.greatest(F.col("within") / _chi_squared_quantile(share, p), F.lit(1.0))
    return stored(limits(params).withColumn("stretch", stretch), "clouds")


def judged(measured: DataFrame, clouds: DataFrame, by: Sequence[str], tail: float = 1e-7,
           least_rows: int = LEAST_ROWS) -> DataFrame:
    """Add ``base_failed``, ``distance`` (squared, null after a failed limit) and ``kept``.

    A normal cloud has a share ``tail`` of its rows beyond the limit. Only where fewer than
    ``least_rows`` rows in all pass the hard limits is there no reliable cloud to reject by.
    """
    failed = fails_limits(F.col("stats"))
    distance = F.when(~failed, _squared_distance(_measures(F.col("stats"))) / F.col("stretch"))
    near = (F.col("n") < least_rows) | (distance <= _chi_squared_quantile(1 - tail, len(LEAST_SPREAD)))
    return _with_params(measured, clouds, by).select(
        *measured.columns, failed.alias("base_failed"), distance.alias("distance"),
        (~failed & F.coalesce(near, F.lit(True))).alias("kept"))


def judge_documents(docs: DataFrame, by: Sequence[str] = ("lang", "source"), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The statistics and the verdict of every row.

    Null texts count as empty and fail; null languages or sources form groups of their own;
    repeated rows are judged alike. Columns: the id, ``by``, the statistics, ``base_failed``,
    ``distance`` and ``kept``.
    """
    measured = stored(docs.select(id_col, *by, statistics_of(docs[text_col]).alias("stats")), "text-statistics")
    verdict = judged(measured, fit_clouds(measured, by), by)
    return verdict.select(id_col, *by, "stats.*", "base_failed", "distance", "kept")


def keep_good_documents(docs: DataFrame, by: Sequence[str] = ("lang", "source"), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged, with all their columns.

    Null and empty texts fail; repeated rows are judged alike.
    """
    rows = docs.select(F.struct("*").alias("row"), *by, statistics_of(docs[text_col]).alias("stats"))
    clouds = fit_clouds(stored(rows.select(*by, "stats"), "text-statistics"), by)
    return judged(rows, clouds, by).where("kept").select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document against the others of its language and source, or of a wider group if these are few."""
    verdict = judge_documents(read_table(spark, base_dir, "documents"))
    return verdict.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
