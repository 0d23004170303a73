from collections import Counter

import pytest
from pyspark.sql import functions as F

from staffloom.operators import joins, layout
from staffloom.session import settings
from staffloom.sources.scratch import stored
from tests.support import LARGE_INPUT_CONF, collect_multiset, get_final_plan, create_df


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have team 0 and a quarter have a null team."""
    team = F.when(F.col("id") % 4 < 2, 0).when(F.col("id") % 4 == 2, F.col("id") % 99)
    return spark.range(0, 20_000, 1, 16).withColumn("team", team.cast("int"))


def largest_task_share(df) -> float:
    partition_sizes = collect_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, lopsided, how, null_safe):
    lookup_df = create_df(
        spark,
        "team bigint, name string",
        (0, "a"),
        (0, "b"),
        (7, "c"),
        (None, "d"),
        (2**40, "e"),
    )
    expected_df = (
        joins.join_null_safe(lopsided, lookup_df, ["team"], how)
        if null_safe
        else lopsided.join(lookup_df, "team", how)
    )
    with settings(spark, LARGE_INPUT_CONF):
        salted_df = joins.lookup_join(lopsided, lookup_df, "team", how, null_safe)
        assert "_piece" in get_final_plan(salted_df)
        assert collect_multiset(salted_df) == collect_multiset(expected_df)


def test_hot_key_is_spread_across_tasks_without_aqe(spark, lopsided):
    team_counts_df = lopsided.groupBy("team").count()
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.adaptive.enabled": "false"}):
        assert largest_task_share(lopsided.join(team_counts_df, "team")) > 0.6
        assert (
            largest_task_share(
                joins.lookup_join(lopsided, team_counts_df, "team", "inner")
            )
            < 0.3
        )
        assert (
            largest_task_share(
                joins.reconcile(lopsided, spark.range(200).toDF("team"), "team")
            )
            < 0.3
        )


def test_broadcast_strategy_enforces_size_limit(spark, monkeypatch, lopsided):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = joins.join_with_strategy(
            lopsided, spark.range(99), ["id"], "broadcast"
        )
        assert "BroadcastHashJoin" in get_final_plan(joined_df)
    with pytest.raises(ValueError, match="Cannot broadcast 2,024 bytes"):
        joins.join_with_strategy(
            lopsided,
            create_df(spark, "id bigint, note string", (1, "é" * 1000)),
            ["id"],
            "broadcast",
        )


def test_clustered_files_are_sorted_and_disjoint(spark):
    shuffled_df = (
        spark.range(3000).repartition(3).sortWithinPartitions(F.xxhash64("id"))
    )

    def collect_fragmentation(df):
        file_ranges_df = stored(layout.file_ranges(stored(df), "id"))
        return collect_multiset(
            layout.with_fragmentation(file_ranges_df, "min_key", "max_key", "others"),
            "in_key_order",
            "others",
            "advice",
        )

    with settings(spark, LARGE_INPUT_CONF):
        assert collect_fragmentation(shuffled_df) == Counter({(False, 2, "REBUILD"): 3})
        assert collect_fragmentation(
            layout.cluster_by_range(shuffled_df, ["id"])
        ) == Counter({(True, 0, "OK"): 8})


def test_advice_changes_strictly_above_each_threshold(spark):
    fragmentation_df = create_df(
        spark, "pct double", (10.0,), (10.1,), (30.0,), (30.1,)
    )
    advice = [
        row[0] for row in fragmentation_df.select(layout.advice(F.col("pct"))).collect()
    ]
    assert advice == ["OK", "REORGANIZE", "REORGANIZE", "REBUILD"]


@pytest.mark.parametrize(
    "other", [[(1, None)], [(None, 1), (1, None), (2, 2)], [(1, None), (2, 2), (2, 2)]]
)
def test_detects_missing_rows_swapped_values_and_changed_duplicate_counts(spark, other):
    df = create_df(spark, "a int, b int", (1, None), (1, None), (2, 2))
    layout.require_same_rows(df, df.repartition(3).select("b", "a"), "the same rows")
    with pytest.raises(layout.RowMismatchError):
        layout.require_same_rows(
            df, create_df(spark, "a int, b int", *other), "other rows"
        )
