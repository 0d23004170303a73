from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staffloom.operators import ordering, windows
from staffloom.operators.skew import HOT_GROUP_SETTING, split_hot_groups
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, collect_multiset, create_df


@pytest.fixture
def scores(spark):
    """Return scores with two hot groups (one with a null key) and enough ties and nulls to span several slices."""
    rng = Random(3)
    rows = [
        (
            key,
            rng.choice([1, 1, 1, None, None, key % 40]),
            rng.choice([None, 5, 5, 5, rng.randrange(12)]),
        )
        for key in range(600)
    ]
    return create_df(spark, "id int, team int, score int", *rows)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, scores, partitions
):
    with settings(spark, LARGE_INPUT_CONF):
        numbered_df, count = ordering.assign_row_numbers(
            scores.repartition(partitions),
            [F.desc("score"), "id"],
            "n",
            first=50,
            step=-3,
        )
        actual = collect_multiset(numbered_df, "id", "n")
    sorted_rows = sorted(
        scores.collect(), key=lambda row: (row.score is None, -(row.score or 0), row.id)
    )
    assert count == 600
    assert actual == Counter(
        (row.id, 50 - 3 * index) for index, row in enumerate(sorted_rows)
    )


@pytest.mark.parametrize("leading_rows", [10_000, 5])
def test_pagination_returns_each_row_once(spark, monkeypatch, leading_rows):
    monkeypatch.setattr(ordering, "MAX_LEADING_ROWS", leading_rows)
    pages = [
        collect_multiset(
            ordering.get_page(spark.range(10), [F.desc("id")], "place", page_number, 4)
        )
        for page_number in (1, 2, 3, 4)
    ]
    assert [len(page) for page in pages] == [4, 4, 2, 0]
    assert sum(pages, Counter()) == Counter(
        (9 - index, index + 1) for index in range(10)
    )


def test_rejects_invalid_page_rank_and_limit(scores):
    with pytest.raises(ValueError):
        ordering.get_page(scores, ["id"], "place", 0, 5)
    with pytest.raises(ValueError):
        ordering.nth_highest(scores, "score", [0], "place")
    with pytest.raises(ValueError):
        ordering.top_per_group(scores, ["team"], ["id"], 0)


def test_top_per_group_supports_large_limits(spark):
    df = spark.range(0, 9000, 1, 4).withColumn("team", F.col("id") < 500)
    top_df = ordering.top_per_group(df, ["team"], [F.desc("id")], 1001)
    assert collect_multiset(top_df, "id") == Counter(
        zip([*range(500), *range(7999, 9000)])
    )


def test_nth_highest_returns_null_for_out_of_range_rank(spark):
    values_df = create_df(spark, "value int", (9,), (9,), (4,), (None,))
    assert collect_multiset(
        ordering.nth_highest(values_df, "value", [3, 2, 2], "place")
    ) == Counter([(2, 4), (3, None)])


def test_split_hot_groups_isolates_largest_groups_and_preserves_rows(spark, scores):
    with settings(spark, {HOT_GROUP_SETTING: "1", "spark.sql.shuffle.partitions": "2"}):
        regular_df, hot_df = split_hot_groups(scores, ["team"])
    assert set(collect_multiset(hot_df, "team")) == {(1,), (None,)}
    assert collect_multiset(regular_df) + collect_multiset(hot_df) == collect_multiset(
        scores
    )
    assert split_hot_groups(scores, ["team"])[1] is None


@pytest.mark.parametrize(
    "session", [{}, LARGE_INPUT_CONF], ids=["whole groups", "sliced groups"]
)
def test_window_functions_match_native_windows(spark, scores, session):
    score = F.col("score")
    is_even = F.col("id") % 2 == 0
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy(score.desc(), "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = scores.select(
        "*",
        F.rank().over(team_window.orderBy(score.desc())),
        F.lag(score).over(ordered_window),
        F.lead(score).over(ordered_window),
        F.sum(score).over(team_window),
        F.count_if(is_even).over(preceding_window),
        F.min(F.when(is_even, score)).over(preceding_window),
    )
    with settings(spark, session):
        result_df = windows.with_windows(
            scores,
            ["team"],
            [score.desc()],
            ["id"],
            rank=windows.rank("score"),
            lag=windows.lag("score"),
            lead=windows.lead("score"),
            total=windows.group_sum(score),
            evens=windows.count_before(is_even),
            lowest=windows.min_before(F.when(is_even, score)),
        )
        assert collect_multiset(result_df) == collect_multiset(expected_df)
