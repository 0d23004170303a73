"""Resolve conflicting claims on unique items, accepting or rejecting each claimant atomically.

Claimants are processed in ascending order. A claimant wins and acquires all of its items if no earlier winner
holds any of them. A loser acquires nothing, so its items remain available to later claimants. This models
inserting batches sequentially under a unique constraint.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join, union_all
from staffloom.operators.skew import HotKeys
from staffloom.sources.scratch import stored

# Each task holds one slice's claims in memory. Every iteration resolves at least the first slice.
_CLAIMS_PER_SLICE = 50_000

# An item's state at a given point in its claim order. _FREE is the lowest, so max == _FREE means all are free.
_FREE, _HELD, _UNKNOWN = (ord(letter) for letter in "FHU")


def find_losing_claimants(
    claims: DataFrame, claimant: str, item: str, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return the losing claimants, given distinct, non-null (``claimant``, ``item``) pairs.

    Only contested items are considered. Each iteration range-partitions their claims by claimant and resolves what it
    can within each slice. Claimants that conflict with a winner are then removed, leaving only cross-slice conflict
    chains for the next iteration. ``hot_keys`` optionally supplies the skewed values of both columns.
    """
    hot_keys = hot_keys or HotKeys(claims, [claimant], [item])
    loser_dfs = [claims.select(claimant).limit(0)]
    while True:
        item_stats = claims.groupBy(item).agg(
            F.min(claimant).alias("_first"), F.count("*").alias("_length")
        )
        contested = stored(
            lookup_join(
                claims,
                item_stats.filter(F.col("_length") > 1),
                item,
                "inner",
                origin=hot_keys,
            )
        )
        num_slices = ceil(contested.count() / _CLAIMS_PER_SLICE)
        if not num_slices:
            return union_all(loser_dfs)
        by_claimant = _resolve_claims_within_slices(
            contested, claimant, item, num_slices
        ).groupBy(claimant)
        outcomes = stored(
            by_claimant.agg(
                F.bool_and("_won").alias("_won"), F.bool_or("_lost").alias("_lost")
            )
        )
        if num_slices == 1:
            return union_all([*loser_dfs, outcomes.filter("_lost").select(claimant)])
        winning_claims = lookup_join(
            contested, outcomes.filter("_won"), claimant, "left_semi", origin=hot_keys
        )
        with_holder = lookup_join(
            contested,
            winning_claims.select(item, F.col(claimant).alias("_holder")),
            item,
            "inner",
            origin=hot_keys,
        )
        loser_dfs.append(
            stored(
                with_holder.filter(F.col(claimant) != F.col("_holder"))
                .select(claimant)
                .distinct()
            )
        )
        claims = stored(
            lookup_join(
                contested.select(claimant, item),
                loser_dfs[-1],
                claimant,
                "left_anti",
                origin=hot_keys,
            )
        )


def _resolve_claims_within_slices(
    claims: DataFrame, claimant: str, item: str, num_slices: int
) -> DataFrame:
    """Compute ``_won`` and ``_lost`` for each claimant within each slice. Both are false if the outcome is unknown."""
    slice_window = Window.partitionBy("_slice").orderBy(claimant, item)
    numbered_claims = (
        claims.repartitionByRange(num_slices, claimant, item)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_place", F.row_number().over(slice_window))
    )
    # The first two states are sentinels: one for an unclaimed item, one for an item claimed in an earlier slice.
    previous_index = (
        F.lag("_place").over(Window.partitionBy("_slice", item).orderBy(claimant)) + 2
    )
    state_index = F.coalesce(
        previous_index, F.when(F.col(claimant) == F.col("_first"), 1).otherwise(2)
    )
    batches_by_slice = (
        numbered_claims.withColumn("_source", state_index)
        .groupBy("_slice", claimant)
        .agg(
            F.sort_array(F.collect_list(F.struct("_place", "_source")))[
                "_source"
            ].alias("sources"),
            ((F.col("_slice") == 0) | (F.min("_place") > 1)).alias("whole"),
        )
        .groupBy("_slice")
        .agg(
            F.sort_array(F.collect_list(F.struct(claimant, "sources", "whole"))).alias(
                "turns"
            )
        )
    )

    def get_item_states(states: Column, batch: Column) -> Column:
        return F.transform(
            batch["sources"],
            lambda index: F.ascii(F.substring(states, index, 1).cast("string")),
        )

    def apply_claims(states: Column, batch: Column) -> Column:
        """Append one byte per claim, encoding the item's state after this claimant is processed."""
        prior_states = get_item_states(states, batch)
        is_winner = batch["whole"] & (F.array_max(prior_states) == _FREE)
        states_if_lost = F.when(
            F.array_contains(prior_states, _HELD),
            F.concat_ws("", F.transform(prior_states, lambda code: F.char(code))),
        )
        updated_states = F.repeat(
            F.char(F.when(is_winner, _HELD).otherwise(_UNKNOWN)),
            F.size(batch["sources"]),
        )
        return F.concat(
            states, F.coalesce(states_if_lost, updated_states).cast("binary")
        )

    def get_outcome(states: Column, batch: Column) -> Column:
        won = F.array_max(get_item_states(states, batch)) == _FREE
        lost = F.array_contains(get_item_states(states, batch), _HELD)
        return F.struct(
            batch[claimant].alias(claimant), won.alias("_won"), lost.alias("_lost")
        )

    def get_outcomes(states: Column) -> Column:
        return F.transform("turns", lambda batch: get_outcome(states, batch))

    return batches_by_slice.select(
        F.inline(
            F.aggregate(
                "turns", F.lit(bytes([_FREE, _UNKNOWN])), apply_claims, get_outcomes
            )
        )
    )
