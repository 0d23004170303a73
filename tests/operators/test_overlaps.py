from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from staffloom.operators import joins
from staffloom.operators.overlaps import overlap_join
from staffloom.session import settings
from tests.support import LARGE_INPUT_CONF, collect_multiset, get_final_plan, create_df

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def make_spans(count: int) -> list[tuple]:
    """Generate (owner, id, low, high) intervals. A third share the same bounds, and some reach the int64 limits."""
    rng = Random(count)
    starts = (rng.randrange(-200, 200) for _ in range(count))
    bounds = [
        (low, low + rng.choice([-2, 0, 0, 1, 2, 15, 16, 17, 300])) for low in starts
    ] + [(7, 9)] * (count // 2)
    bounds += [
        (LOWEST, HIGHEST),
        (LOWEST, LOWEST),
        (HIGHEST, HIGHEST),
        (None, 5),
        (5, None),
        (None, None),
    ]
    return [
        (rng.choice([1, 1, 2, None]), key, *span) for key, span in enumerate(bounds)
    ] * 2


def reference_overlaps(
    left: list[tuple], right: list[tuple], by_owner: bool, open_ended: bool
) -> Counter:
    def is_valid(span: tuple) -> bool:
        return span[2] is not None and (
            open_ended if span[3] is None else span[2] <= span[3]
        )

    pairs = Counter()
    for left_span in filter(is_valid, left):
        for right_span in filter(is_valid, right):
            start = max(left_span[2], right_span[2])
            end = min({left_span[3], right_span[3]} - {None}, default=None)
            if (end is None or start <= end) and (
                not by_owner or left_span[0] == right_span[0] is not None
            ):
                pairs[left_span[1], right_span[1], start, end] += 1
    return pairs


@pytest.mark.parametrize(
    ("sizes", "on", "open_ended", "session", "sign"),
    [
        ((90, 40), [], False, {}, "BuildRight"),
        ((40, 90), ["owner"], True, {}, "BuildLeft"),
        ((60, 70), [], True, LARGE_INPUT_CONF, "_left_strip"),
    ],
)
def test_every_overlap_is_found_exactly_once(
    spark, monkeypatch, sizes, on, open_ended, session, sign
):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    left, right = map(make_spans, sizes)
    dfs = (
        create_df(spark, f"owner int, {key} int, low long, high long", *spans)
        for key, spans in zip("ab", (left, right))
    )
    with settings(spark, session):
        join_inputs = (df if on else df.drop("owner") for df in dfs)
        pairs_df = overlap_join(*join_inputs, "low", "high", on, open_ended).drop(
            "owner"
        )
        plan = get_final_plan(pairs_df)
    assert collect_multiset(pairs_df) == reference_overlaps(
        left, right, bool(on), open_ended
    )
    assert sign in plan
    assert not any(node in plan for node in ("NestedLoop", "Cartesian", "Aggregate"))


def test_skewed_overlaps_are_spread_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 50)
    left_df, right_df = (
        spark.range(500).toDF(key).withColumns({"low": F.lit(3), "high": F.lit(3)})
        for key in "ab"
    )
    with settings(spark, LARGE_INPUT_CONF):
        partition_sizes = dict(
            overlap_join(left_df, right_df, "low", "high")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(partition_sizes.values()) == 500 * 500 > 4 * max(partition_sizes.values())
    )


def test_large_groups_of_adjacent_intervals_produce_no_pairs(spark):
    left_df, right_df = (
        spark.range(200_000)
        .toDF(key)
        .withColumns({"low": F.lit(low), "high": F.lit(low + 99)})
        for key, low in (("a", 1), ("b", 101))
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert overlap_join(left_df, right_df, "low", "high").count() == 0


def test_rejects_column_name_collisions_and_fractional_bounds(spark):
    spans_df = create_df(spark, "id int, low double, high double")
    with pytest.raises(ValueError, match="id"):
        overlap_join(spans_df, spans_df, "low", "high")
    with pytest.raises(TypeError, match="double"):
        overlap_join(spans_df, spans_df.drop("id"), "low", "high")
