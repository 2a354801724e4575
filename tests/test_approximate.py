"""Approximate POS reports stay within their stated error bounds of exact answers."""

import math

import duckdb
import pytest

from shelfcast.plans.feeds import approx_distinct_cards, approx_line_value_quantiles
from tests.conftest import data_dir

STRICT_DAY = ("CASE WHEN CAST(TRANSACTIONDATE AS VARCHAR) SIMILAR TO '[0-9]{8}' "
              "THEN try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d')::DATE END")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_card_estimates_are_within_five_percent(spark, scale):
    base = data_dir(scale)
    exact = duckdb.sql(f"""
        WITH d AS (SELECT *, {STRICT_DAY} AS day FROM '{base}/pos_lines.parquet')
        SELECT STORENUMBER, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week,
               count(DISTINCT POSCARDNUMBER) AS cards, count(*) AS lines
        FROM d WHERE day IS NOT NULL GROUP BY 1, 2""").fetchall()
    want = {(None if s is None else int(s), w): (c, n) for s, w, c, n in exact}
    got = {(None if r.store is None else int(r.store), r.week): (r.cards, r.lines)
           for r in approx_distinct_cards(spark, base).collect()}
    assert set(got) == set(want)
    for key, (cards, lines) in got.items():
        exact_cards, exact_lines = want[key]
        assert lines == exact_lines
        assert abs(cards - exact_cards) <= 0.05 * exact_cards


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_line_value_quantiles_have_ranks_near_the_target(spark, scale):
    base = data_dir(scale)
    lines = duckdb.sql(f"""
        SELECT STORENUMBER, TOTALNETPRICEAMOUNT FROM (
          SELECT *, row_number() OVER (PARTITION BY FILENAME, ROWNUMBER) AS rn FROM '{base}/pos_lines.parquet')
        WHERE rn = 1 AND TOTALNETPRICEAMOUNT IS NOT NULL""").fetchall()
    by_store = {}
    for store, value in lines:
        by_store.setdefault(None if store is None else int(store), []).append(value)
    for r in approx_line_value_quantiles(spark, base).collect():
        values = sorted(by_store[None if r.store is None else int(r.store)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate must be one of the store's values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
