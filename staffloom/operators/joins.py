"""Equi-joins that stay evenly distributed when join keys are skewed."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.skew import HotKeys
from staffloom.session import shuffle_partitions
from staffloom.sources.scratch import fits_broadcast, stored

_JOIN_HINTS = {"hash": "shuffle_hash", "merge": "merge", "broadcast": "broadcast"}
MAX_BROADCAST_BYTES = 128 * 2**20

# Approximate rows per side in one tile of a many-to-many join, which limits a tile to about four million pairs.
TILE_ROWS = 2_000


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    null_safe: bool = False,
    origin: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise hot keys are salted: their rows are spread
    across tasks, and their lookup rows are replicated for each salt value. Detecting hot keys takes an extra scan
    of the keys in ``rows``, or in ``origin``, an upstream table that is cheaper to read. Several joins can share
    that scan by passing the same ``HotKeys`` as ``origin``.

    Adaptive query execution (AQE) remains a fallback, but is not enough. It relies on compressed size, which hides
    repeated rows, and it skips skew handling when the step before or after the join is partitioned by the same key.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = (
        origin
        if isinstance(origin, HotKeys)
        else HotKeys(rows if origin is None else origin, keys)
    )
    salt_count = None if fits_broadcast(lookup_df) else hot_keys.pieces(keys)
    if salt_count is not None:
        # Unlike a random salt, the partition ID is stable across task retries.
        rows = rows.withColumn("_piece", F.spark_partition_id() % salt_count)
        lookup_df = lookup_df.withColumn(
            "_piece", F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        keys.append("_piece")
    return (
        join_null_safe(rows, lookup_df, keys, how)
        if null_safe
        else rows.join(lookup_df, keys, how)
    ).drop("_piece")


def tiled_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int | None = None
) -> DataFrame:
    """Inner join two large tables whose keys may be skewed on both sides.

    Each side of a hot key is split into salt buckets, and each row is replicated for every bucket of the other side.
    Every pair of buckets forms a tile that can run in its own task. Both tables are read twice. A bucket holds about
    ``tile_rows`` rows (default ``TILE_ROWS``); use a lower value if each row pair is expensive to process.
    """
    sides, tile_rows = {"_left": left, "_right": right}, tile_rows or TILE_ROWS
    tagged_keys = union_all(
        df.select(*keys, F.lit(side).alias("_side")) for side, df in sides.items()
    )
    count_cols = [f"{side}_strips" for side in sides]
    salt_counts = (
        F.ceil(F.count_if(F.col("_side") == side) / tile_rows).alias(f"{side}_strips")
        for side in sides
    )
    hot_df = stored(
        tagged_keys.groupBy(*keys)
        .agg(*salt_counts)
        .filter(F.col(count_cols[0]) * F.col(count_cols[1]) > 1)
    )

    def salt(this_side: str, other_side: str) -> DataFrame:
        this_count, other_count = (
            F.coalesce(f"{side}_strips", F.lit(1)) for side in (this_side, other_side)
        )
        hashed_df = sides[this_side].withColumn(
            "_draw", F.xxhash64(F.spark_partition_id(), *sides[this_side].columns)
        )
        return (
            lookup_join(hashed_df, hot_df, keys, origin=sides[this_side])
            .withColumn(f"{this_side}_strip", F.pmod("_draw", this_count))
            .withColumn(
                f"{other_side}_strip", F.explode(F.sequence(F.lit(0), other_count - 1))
            )
            .drop("_draw", *count_cols)
        )

    join_keys = list(keys)
    if not hot_df.isEmpty():
        left, right, join_keys = (
            salt("_left", "_right"),
            salt("_right", "_left"),
            [*keys, "_left_strip", "_right_strip"],
        )
    # Otherwise Spark would coalesce partitions or broadcast a side based on input size, ignoring the join's fan-out.
    left, right = (
        df.repartition(shuffle_partitions(df.sparkSession), *join_keys)
        for df in (left, right)
    )
    return left.join(right.hint("merge"), join_keys).drop("_left_strip", "_right_strip")


def prefilter_for_join(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the rows matching ``batch`` on ``keys`` when that avoids a large shuffle.

    An outer or anti join cannot broadcast its left side, so a small batch would force a shuffle of a huge table. In
    that case a single scan selects the table's distinct matching rows. Otherwise the table is returned unchanged.
    """
    batch_keys = batch.select(*keys)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return stored(table.join(batch_keys, list(keys), "left_semi").distinct())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared columns using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_with_strategy(
    left: DataFrame, right: DataFrame, keys: Sequence[str], strategy: str | None = None
) -> DataFrame:
    """Inner join using the ``'hash'``, ``'merge'`` or ``'broadcast'`` strategy; None lets Spark choose.

    A broadcast first estimates the size of ``right`` and raises ``ValueError`` if it exceeds ``MAX_BROADCAST_BYTES``.
    """
    if strategy is not None and strategy not in _JOIN_HINTS:
        raise ValueError(
            f"Unknown join strategy {strategy!r}; choose from {', '.join(_JOIN_HINTS)}"
        )
    if (
        strategy == "broadcast"
        and (size := _estimate_size_bytes(right)) > MAX_BROADCAST_BYTES
    ):
        raise ValueError(
            f"Cannot broadcast {size:,} bytes, more than {MAX_BROADCAST_BYTES:,}; use 'hash' or 'merge'"
        )
    return lookup_join(
        left, right.hint(_JOIN_HINTS[strategy]) if strategy else right, keys, "inner"
    )


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size as eight bytes per row and per cell, plus the bytes of each variable-length value as text."""
    varlen_cols = (
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    )
    lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) for name in varlen_cols
    )
    return (
        rows.agg(F.sum(sum(lengths, F.lit(8 + 8 * len(rows.columns))))).first()[0] or 0
    )


def with_parent(
    rows: DataFrame, parents: DataFrame, key: str, parent_key: str, **columns: Column
) -> DataFrame:
    """Add ``columns`` computed from each row's parent, matching ``parent_key`` to ``key`` in ``parents``."""
    parent_cols = (expr.alias(name) for name, expr in columns.items())
    return lookup_join(
        rows, parents.select(F.col(key).alias(parent_key), *parent_cols), parent_key
    )


def reconcile(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Full outer join ``children`` to ``parents``, which must be unique on ``key``.

    ``has_child`` and ``has_parent`` flag which sides are present. A full outer join cannot salt hot keys,
    so this unions a left join with an anti join of the parents against the distinct child keys.
    """
    flagged_parents = parents.withColumn("has_parent", F.lit(True))
    joined_df = lookup_join(children, flagged_parents, key).withColumns(
        {"has_child": F.lit(True), "has_parent": F.col("has_parent").isNotNull()}
    )
    unmatched_parents = flagged_parents.join(
        children.select(key).distinct(), key, "left_anti"
    )
    return joined_df.unionByName(
        unmatched_parents.withColumn("has_child", F.lit(False)),
        allowMissingColumns=True,
    )
