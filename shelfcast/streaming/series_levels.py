"""Every series' smoothed forecast and its running accuracy, kept current as panel weeks arrive.

Smoothing depends on the order of the weeks, so each series keeps its weeks as keyed state: a late one is
put where it belongs and the series is smoothed anew. A series has at most one value per week of the
calendar, so its state stays small, and series without new weeks aren't touched. State and input
positions are saved with each batch; a batch that is run again gives the same rows, which replace
its earlier ones in the table of forecasts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.functions.dates import is_weekday
from shelfcast.functions.util import nan_to_null
from shelfcast.operators.panel import DATE, SERIES_KEYS, TARGET
from shelfcast.sources.tables import OBJECT_WEEKS
from shelfcast.streaming.changelog import current, write_batch
from shelfcast.streaming.progress import finish

RESULT = ["last_date", "weeks", "prediction", "MAE", "Bias"]


def smoothed(values: list[float], alpha: float) -> tuple[float, float | None, float | None]:
    """The final level, and the mean absolute and mean error of the level before each later value."""
    level, errors = values[0], []
    for y in values[1:]:
        errors.append(level - y)
        level = alpha * y + (1 - alpha) * level
    if not errors:
        return level, None, None
    return level, sum(map(abs, errors)) / len(errors), sum(errors) / len(errors)


def live_levels(weeks: DataFrame, alpha: float = 0.3) -> DataFrame:
    """The current forecast of every series of the stream ``weeks`` that a batch brings new weeks of.

    Rows off a Monday and missing values are left out. Of different values for one week the largest
    counts, so that the result doesn't depend on the order of arrival.
    """
    rows = (weeks.where(is_weekday(DATE, 0)).select(*SERIES_KEYS, F.unix_date(DATE).alias("day"), nan_to_null(TARGET).alias("y"))
            .where("y is not null"))

    def update(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = dict(zip(*state.get)) if state.exists else {}
        for batch in batches:
            for day, y in zip(batch["day"].tolist(), batch["y"].tolist()):
                known[day] = max(y, known.get(day, y))
        days = sorted(known)
        values = [known[d] for d in days]
        state.update((days, values))
        level, mae, bias = smoothed(values, alpha)
        yield pd.DataFrame([[*key, days[-1], len(days), level, mae, bias]], columns=[*SERIES_KEYS, *RESULT]).astype(
            {"MAE": float, "Bias": float})

    series = ", ".join(f"{k} string" for k in SERIES_KEYS)
    tracked = rows.groupBy(*SERIES_KEYS).applyInPandasWithState(
        update, f"{series}, last_date int, weeks long, prediction double, MAE double, Bias double",
        "days array<int>, units array<double>", "update", GroupStateTimeout.NoTimeout)
    return tracked.select(*SERIES_KEYS, F.date_from_unix_date("last_date").alias("last_date"), "weeks", "prediction",
                          nan_to_null("MAE").alias("MAE"), nan_to_null("Bias").alias("Bias"))


def run(spark: SparkSession, landing_dir: str, root: str, max_files_per_trigger: int = 64,
        timeout_seconds: int | None = None) -> DataFrame:
    """Take in every panel file in ``landing_dir`` not yet seen and return the current forecasts.

    ``root`` holds the table of forecasts and the stream's state; calling again resumes from there.
    """
    stream = (spark.readStream.schema(OBJECT_WEEKS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (live_levels(stream).writeStream.outputMode("update")
             .foreachBatch(lambda batch, i: write_batch(batch, os.path.join(root, "forecasts"), i))
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    finish(query, timeout_seconds)
    return result(spark, root)


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current forecast of every series, for each coming week, and its accuracy so far."""
    return current(spark, os.path.join(root, "forecasts"), SERIES_KEYS).select(*SERIES_KEYS, *RESULT)
