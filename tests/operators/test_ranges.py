from collections import Counter
from itertools import combinations
from random import Random

import pytest

from staffloom.operators import ranges
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, collect_multiset, get_final_plan, create_df

SCHEMA = "owner int, id int, low bigint, high bigint"


def make_ranges(count: int) -> list[tuple]:
    rng = Random(count)
    starts = [rng.randrange(-300, 300) for _ in range(count)]
    spans = [
        (
            rng.choice([1, 1, 2, None, key]),
            key,
            low,
            low + rng.choice([-2, 0, 1, 15, 16, 17, 255, 256]),
        )
        for key, low in enumerate(starts)
    ]
    return [
        *spans,
        (1, -1, -(2**63), 2**63 - 1),
        (1, -2, None, 5),
        (1, -3, 5, None),
        (1, -4, *spans[0][2:]),
    ]


def is_valid(span: tuple) -> bool:
    return None not in span[2:] and span[2] <= span[3]


def ranges_overlap(a: tuple, b: tuple) -> bool:
    return a[2] <= b[3] and b[2] <= a[3]


@pytest.mark.parametrize("keep_unmatched", [False, True])
@pytest.mark.parametrize(
    ("with_endless", "broadcast_bins", "join"),
    [
        (False, 200_000, "BroadcastHashJoin"),
        (True, 200_000, "BroadcastHashJoin"),
        (False, 0, "SortMergeJoin"),
    ],
    ids=["one width", "several widths", "too many to broadcast"],
)
def test_range_join_matches_brute_force(
    spark, monkeypatch, keep_unmatched, with_endless, broadcast_bins, join
):
    monkeypatch.setattr(ranges, "MAX_BROADCAST_BINS", broadcast_bins)
    spans = [span for span in make_ranges(30) if with_endless or span[1] != -1]
    values = [None, *[7] * 100, *range(-320, 620, 3)]
    points_df = create_df(spark, "value bigint", *zip(values))
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = ranges.range_join(
            points_df,
            "value",
            create_df(spark, SCHEMA, *spans),
            "low",
            "high",
            keep_unmatched,
        )
        assert keep_unmatched or join in get_final_plan(joined_df)

    def get_matching_range_ids(value):
        ids = [
            span[1]
            for span in filter(is_valid, spans)
            if value is not None and span[2] <= value <= span[3]
        ]
        return ids or [None] * keep_unmatched

    assert collect_multiset(joined_df, "value", "id") == Counter(
        (value, key) for value in values for key in get_matching_range_ids(value)
    )


@pytest.mark.parametrize(
    "direct_limit", [1000, 20, 0], ids=["direct", "mixed", "swept"]
)
def test_overlapping_pairs_match_brute_force(spark, monkeypatch, direct_limit):
    monkeypatch.setattr(ranges, "MAX_DIRECT_RANGES", direct_limit)
    spans = [*make_ranges(200), (77, 1, 0, 5), (77, 2, 5, 9)]
    expected = Counter(
        (a[0], min(a[1], b[1]), max(a[1], b[1]), max(a[2], b[2]), min(a[3], b[3]))
        for a, b in combinations(filter(is_valid, spans), 2)
        if a[0] is not None and a[0] == b[0] and ranges_overlap(a, b)
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert (
            collect_multiset(
                ranges.overlapping_pairs(
                    create_df(spark, SCHEMA, *spans), ["owner"], "id", "low", "high"
                )
            )
            == expected
        )


def test_overlap_counts_match_brute_force(spark):
    spans = make_ranges(150)
    valid_spans = list(filter(is_valid, spans))
    counts_df = ranges.with_overlap_counts(
        create_df(spark, SCHEMA, *spans), "low", "high", anyone=[], own=["owner"]
    )

    def count_overlaps(span):
        overlapping = [
            other
            for other in valid_spans
            if other is not span and ranges_overlap(span, other)
        ]
        return (
            span[1],
            len(overlapping),
            sum(span[0] is not None and other[0] == span[0] for other in overlapping),
        )

    assert collect_multiset(counts_df, "id", "anyone", "own") == Counter(
        map(count_overlaps, valid_spans)
    )
