from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from staffloom.operators.keys import KeyCounter, key_usage
from tests.support import collect_multiset, create_df


def test_counter_continues_across_allocations(spark):
    first = KeyCounter(seed=100, step=10).draw(spark.range(2), ["id"], "key")
    empty = first.counter.draw(spark.range(0), ["id"], "key")
    second = empty.counter.draw(spark.range(1), ["id"], "key")
    assert collect_multiset(first.rows) + collect_multiset(second.rows) == Counter(
        [(0, 100), (1, 110), (0, 120)]
    )
    assert [allocation[2:] for allocation in (first, empty, second)] == [
        (100, 110),
        (None, None),
        (120, 120),
    ]


@pytest.mark.parametrize(
    ("counter", "stored_keys", "next_key"),
    [
        (KeyCounter(), [], 1),
        (KeyCounter(), [3, 8], 9),
        (KeyCounter(), [-8, -3], -2),
        (KeyCounter(last=999), [3, 8], 1000),
        (KeyCounter(step=-1), [3, 8], 2),
    ],
)
def test_counter_advances_past_stored_keys_and_never_rewinds(
    spark, counter, stored_keys, next_key
):
    assert (
        counter.beyond(create_df(spark, "key bigint", *zip(stored_keys)), "key").next
        == next_key
    )


@pytest.mark.parametrize(
    "keys",
    [
        [5],
        [31, 32],
        [-1, 0],
        [31, 33, 64],
        [*range(-70, 70), 2**62],
        Random(1).sample(range(-300, 300), 400),
    ],
)
def test_counts_gaps_across_block_boundaries(spark, keys):
    gap_sizes = [
        next_key - prev_key - 1 for prev_key, next_key in pairwise(sorted(keys))
    ]
    expected = (
        len(keys),
        min(keys),
        max(keys),
        max(keys) + 1,
        sum(gap_sizes),
        sum(map(bool, gap_sizes)),
    )
    assert (
        tuple(key_usage(create_df(spark, "id bigint", *zip(keys)), "id").first())
        == expected
    )
