from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from staffloom.operators.subqueries import apply_report, joined_on, not_in
from staffloom.session import settings
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    create_df,
    capture_write_plans,
)

OUTER_ROWS = [
    (1, 10),
    (1, 10),
    (1, 25),
    (2, 0),
    (3, 0),
    (None, 0),
    (2, None),
    *[(1, 0)] * 50,
]
SALES = [(1, 10), (1, 20), (1, 30), (2, 5), (None, 7), (2, None)]


@pytest.fixture
def callers(spark):
    return create_df(spark, "shop int, least int", *OUTER_ROWS)


@pytest.fixture
def sales(spark):
    return create_df(spark, "shop int, amount int", *SALES)


def get_top_two_amounts(shop, threshold) -> list[int]:
    shop_amounts = (
        amount
        for sale_shop, amount in SALES
        if None not in (amount, threshold, shop) and sale_shop == shop
    )
    return sorted(amount for amount in shop_amounts if amount > threshold)[-2:]


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_multi_row_report_matches_row_by_row_evaluation(
    spark, callers, sales, keep_unmatched
):
    def report(shop, threshold):
        above_threshold_df = sales.filter(
            joined_on("shop", shop) & (F.col("amount") > threshold)
        )
        return above_threshold_df.select("amount").orderBy(F.desc("amount")).limit(2)

    with settings(spark, LARGE_INPUT_CONF):
        actual = collect_multiset(
            apply_report(callers, report, ["shop", F.col("least")], keep_unmatched)
        )
    assert actual == Counter(
        (*row, amount)
        for row in OUTER_ROWS
        for amount in get_top_two_amounts(*row) or [None] * keep_unmatched
    )


def test_limit_applies_per_outer_row_with_computed_argument(callers, sales):
    def report(shop):
        return (
            sales.filter(joined_on("shop", F.abs(shop)))
            .select("amount")
            .orderBy(F.desc("amount"))
            .limit(1)
        )

    expected = Counter(
        (*row, amount)
        for row in OUTER_ROWS
        for amount in get_top_two_amounts(row[0], 0)[-1:]
    )
    assert collect_multiset(apply_report(callers, report, ["shop"])) == expected


def test_report_handles_null_arguments_and_zero_counts(callers, sales):
    def report(shop):
        return sales.filter(F.col("shop").eqNullSafe(shop)).select(
            F.count("*").alias("sales")
        )

    counts_df = apply_report(callers, report, ["shop"])
    assert collect_multiset(counts_df) == Counter(
        (*row, sum(shop == row[0] for shop, _ in SALES)) for row in OUTER_ROWS
    )


def test_accepts_sql_table_function_as_report(spark, callers, sales):
    sales.createOrReplaceTempView("shop_sales")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sales_of(wanted INT) RETURNS TABLE "
        "RETURN SELECT amount FROM shop_sales WHERE shop = wanted"
    )
    expected = Counter(
        (*row, amount)
        for row in OUTER_ROWS
        for shop, amount in SALES
        if shop == row[0] is not None
    )
    assert collect_multiset(apply_report(callers, "sales_of", ["shop"])) == expected


def test_rejects_nested_loop_joins_and_column_name_collisions(callers, sales):
    with pytest.raises(ValueError, match="nested loop"):
        apply_report(
            callers,
            lambda threshold: sales.filter(F.col("amount") > threshold).select(
                "amount"
            ),
            ["least"],
        )
    with pytest.raises(ValueError, match="joined_on"):
        apply_report(
            callers,
            lambda shop: sales.filter(F.col("shop") == -shop).select("amount").limit(1),
            ["shop"],
        )
    with pytest.raises(ValueError, match="both have shop"):
        apply_report(
            callers, lambda shop: sales.filter(F.col("shop") == shop), ["shop"]
        )


def make_keys(seed: int, count: int, null_fraction: float) -> list[tuple]:
    rng = Random(seed)
    weights = [null_fraction, *[(1 - null_fraction) / 7] * 7]
    keys = (tuple(rng.choices([None, *range(7)], weights, k=3)) for _ in range(count))
    return [key for key in keys if seed % 2 or key != (None, None, None)]


@pytest.mark.parametrize(
    ("others", "session"),
    [
        (make_keys(2, 25, 0.2), {}),
        (make_keys(4, 25, 0.2) * 20, LARGE_INPUT_CONF),
        (make_keys(6, 60, 0), {}),
        ([(None, None, None)], LARGE_INPUT_CONF),
        ([], {}),
    ],
    ids=["nulls", "nulls and hot keys", "no nulls", "all null", "empty"],
)
def test_not_in_matches_sql_with_nulls_in_every_column(
    spark, monkeypatch, others, session
):
    left_df = create_df(
        spark, "a int, b int, c int", *make_keys(1, 300, 0.25), *[(None, 1, 2)] * 100
    )
    right_df = create_df(spark, "x bigint, b int, z int", *others)
    with settings(spark, session):
        plans = capture_write_plans(spark, monkeypatch)
        actual = collect_multiset(
            not_in(left_df, right_df, {"a": "x", "b": "b", "c": "z"})
        )
    expected_df = spark.sql(
        "SELECT * FROM {rows} WHERE (a, b, c) NOT IN (SELECT * FROM {held})",
        rows=left_df,
        held=right_df,
    )
    assert actual == collect_multiset(expected_df)
    assert bool(actual) == (others != [(None, None, None)])
    assert "NestedLoop" not in "".join(plans)
    assert not session or "Broadcast" not in "".join(plans)


def test_nulls_never_match_when_null_may_match_is_false(spark):
    left_df = create_df(
        spark, "name string, n int", ("Ann ", 1), ("Ann", None), ("Bo", 2), ("Cy", 3)
    )
    right_df = create_df(
        spark, "name string, n int", ("ANN", 1), ("Ann", None), ("Bo", None)
    )
    assert collect_multiset(
        not_in(left_df, right_df, ["name", "n"], null_may_match=False)
    ) == collect_multiset(left_df) - Counter([("Ann ", 1)])
