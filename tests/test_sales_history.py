"""The clean history's quarantine, and items bought together against a plain count."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.types import StructType

from shelfcast.operators.baskets import baskets, frequent_groups, paired_items
from shelfcast.operators.harmonize import CATEGORY_FEED
from shelfcast.operators.history import daily_history, judged_rows
from shelfcast.plans.feeds import clean_sales_history, items_bought_together
from shelfcast.sources.tables import POS_LINES, STORE_CATEGORY_DAYS, read_table
from tests.conftest import data_dir


def test_rows_are_judged_with_their_reason(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, 1, "Toys", 2, 5), (day, 1, "TOYS ", 2, 5), (day, 1, "Pets", 1, 3), (day, 1, "pets", 1, 4), (day, 1, " ", 1, 1),
            (None, 1, "Toys", 1, None), (None, 1, "Toys", 1, None)]
    judged = judged_rows(spark.createDataFrame(rows, STORE_CATEGORY_DAYS.fieldNames()), CATEGORY_FEED)
    assert sorted((r.category or "", r.copies, r.reason or "") for r in judged.collect()) == [
        ("", 1, "no item"), ("PETS", 1, "contradictory"), ("PETS", 1, "contradictory"), ("TOYS", 2, ""), ("TOYS", 2, "no date, sales")]
    assert [tuple(r) for r in daily_history(judged).collect()] == [("WG", day, "1", None, "TOYS", 2.0, 5.0)]


def test_everything_delivered_is_accounted_for(spark, tmp_path):
    base = data_dir("odd")
    clean_sales_history(spark, base, str(tmp_path))
    aside = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {r.feed for r in aside.select("feed").distinct().collect()} == {"store_item_days", "pos_lines", "store_category_days"}
    undated = read_table(spark, base, "store_item_days").where("DATE is null").count()
    assert aside.where("feed = 'store_item_days' and reason like 'no date%'").groupBy().sum("copies").first()[0] == undated > 0


@pytest.mark.parametrize("support", ["0.001", "0.02"])
def test_item_groups_equal_a_plain_count(spark, support):
    pos = read_table(spark, data_dir("sf0.001"), "pos_lines")
    found = baskets(pos.unionByName(pos.limit(500)))
    held = [sorted(r["items"]) for r in found.collect()]
    counts = Counter(group for items in held if len(items) < 16 for k in range(1, len(items) + 1) for group in combinations(items, k))
    large = [set(items) for items in held if len(items) >= 16]
    expected = {}
    for group, n in counts.items():
        n += sum(items.issuperset(group) for items in large)
        if len(group) > 1 and n >= float(support) * len(held):
            expected[group] = n
    got = {tuple(r["items"]): r for r in frequent_groups(found, support).collect()}
    alone = Counter(i for items in held for i in items)
    for group, n in expected.items():
        r, chance = got[group], 1.0
        for item in group:
            chance *= alone[item] / len(held)
        assert (r.baskets, r.support, r.lift) == (n, pytest.approx(n / len(held)), pytest.approx(n / len(held) / chance))
    for group in got.keys() - expected.keys():  # groups that only large baskets hold
        assert sum(items.issuperset(group) for items in large) == got[group].baskets >= float(support) * len(held)
    for group in got:  # each smaller group within a listed one is listed too
        assert len(group) == 2 or all(part in got for part in combinations(group, len(group) - 1))


def test_only_items_of_frequent_pairs_reach_the_search(spark):
    found = spark.createDataFrame([(0, [1, 2, 3]), (1, [1, 2]), (2, [1, 3, 4]), (3, [4]), (4, [2, 4])], "basket long, items array<long>")
    alone = spark.createDataFrame([(i, i) for i in (1, 2, 3, 4)], "item long, number int")
    kept = paired_items(found, alone, 2).collect()
    assert sorted(sorted(r.numbers) for r in kept) == [[1, 2], [1, 2, 3], [1, 3]]


def test_no_baskets_give_no_groups(spark):
    assert frequent_groups(baskets(spark.createDataFrame([], StructType(POS_LINES.fields)))).collect() == []


def test_the_stored_lines_have_groups(spark):
    assert items_bought_together(spark, data_dir("sf0.001")).where("lift > 1").count() > 0
