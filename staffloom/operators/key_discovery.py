"""Discovery of all minimal keys (unique column combinations) of a table, without predefined candidates.

The columns in which two rows differ form a difference set, and a key must intersect every such set. The search tracks
the minimal hitting sets of the known difference sets and validates them in one pass over the table. Each failed
candidate yields row pairs with duplicate key values. Their difference sets prune that candidate and any other that
fails on the same pairs, and the next pass validates the remaining larger sets. This takes at most one pass per key
size, and most column sets are never tested. Only difference sets, never row values, are collected to the driver.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_keys
from staffloom.operators.ordering import top_per_group
from staffloom.session import run_concurrently
from staffloom.sources.literals import literal_rows
from staffloom.sources.scratch import stored

ColumnSet = frozenset[str]

# These three settings only affect the number of passes. Every key is validated against all rows.
HEAD_ROWS = 10_000
CANDIDATES_PER_PASS = 64
PAIRS_PER_CANDIDATE = 200

_RESULT_SCHEMA = "key_columns array<string>, has_null boolean, distinct_rows bigint"


def find_minimal_keys(table: DataFrame) -> DataFrame:
    """Return each minimal unique column combination as ``key_columns``, with a ``has_null`` flag.

    Values are compared as in a uniqueness rule. Exact duplicate rows are removed first, and ``distinct_rows``
    is the remaining row count. With fewer than two distinct rows, every single column is a key.
    """
    spark, names = table.sparkSession, table.columns
    normalized_df = table.select(*normalize_keys(table, names)).toDF(*names)
    distinct_df, difference_sets = run_concurrently(
        spark,
        lambda: stored(
            normalized_df.distinct().withColumn("_row", F.monotonically_increasing_id())
        ),
        lambda: _neighbour_difference_sets(normalized_df.limit(HEAD_ROWS)),
    )
    candidates, confirmed = (
        _refine_candidates({frozenset([name]) for name in names}, difference_sets),
        set(),
    )
    while untested := sorted(map(sorted, candidates - confirmed), key=len)[
        :CANDIDATES_PER_PASS
    ]:
        candidates = _refine_candidates(
            candidates, _differences_of_clashes(distinct_df, untested)
        )
        confirmed |= candidates.intersection(map(frozenset, untested))

    count, *non_null_counts = distinct_df.agg(
        F.count("*"), *map(F.count, names)
    ).first()
    nullable = {
        name
        for name, non_null_count in zip(names, non_null_counts, strict=True)
        if non_null_count < count
    }
    return literal_rows(
        spark,
        sorted((sorted(key), bool(key & nullable), count) for key in confirmed),
        _RESULT_SCHEMA,
    )


def _refine_candidates(
    candidates: set[ColumnSet], difference_sets: Iterable[ColumnSet]
) -> set[ColumnSet]:
    """Return the minimal sets that contain one of ``candidates`` and intersect all ``difference_sets``."""
    for difference_set in sorted(difference_sets, key=len):
        valid = {candidate for candidate in candidates if candidate & difference_set}
        extended = {
            candidate | {name}
            for candidate in candidates - valid
            for name in difference_set
        }
        candidates = valid | {
            superset
            for superset in extended
            if not any(other <= superset for other in valid)
        }
    return candidates


def _neighbour_difference_sets(sample_df: DataFrame) -> set[ColumnSet]:
    """Seed the search cheaply by sorting on each column in turn and comparing adjacent rows, which differ least."""
    names = sample_df.columns
    rows = sample_df.withColumn("_own", F.struct(*names))
    windows = (
        Window.partitionBy(name).orderBy(*names[index:], *names[:index])
        for index, name in enumerate(names)
    )
    neighbours = rows.select(
        "_own",
        F.array(*(F.lag("_own").over(window) for window in windows)).alias("_before"),
    )
    pairs = neighbours.select("_own", F.explode("_before").alias("_other")).filter(
        F.col("_other").isNotNull()
    )
    return _difference_sets(pairs, F.col("_own"), F.col("_other"), names)


def _differences_of_clashes(
    rows: DataFrame, candidates: Sequence[Sequence[str]]
) -> set[ColumnSet]:
    """Validate all ``candidates`` in one aggregation and return the difference sets of sampled duplicate-key pairs."""
    names = rows.drop("_row").columns
    grouping_cols = sorted({name for candidate in candidates for name in candidate})
    row_id_pair = F.array(F.min("_row"), F.max("_row")).alias("_pair")
    groups = rows.groupingSets(candidates, *grouping_cols).agg(
        F.grouping_id().alias("_candidate"), row_id_pair
    )
    duplicates = groups.filter(F.col("_pair")[0] != F.col("_pair")[1]).select(
        "_candidate", "_pair"
    )
    sampled_pairs = top_per_group(
        duplicates, ["_candidate"], [F.xxhash64("_pair"), "_pair"], PAIRS_PER_CANDIDATE
    )
    joined = rows.join(
        F.broadcast(sampled_pairs.select("_pair", F.explode("_pair").alias("_row"))),
        "_row",
    )
    pairs = joined.groupBy("_pair").agg(
        F.min(F.struct(*names)).alias("_one"), F.max(F.struct(*names)).alias("_other")
    )
    return _difference_sets(pairs, F.col("_one"), F.col("_other"), names)


def _difference_sets(
    pairs: DataFrame, one: Column, other: Column, names: Sequence[str]
) -> set[ColumnSet]:
    patterns = (
        pairs.select(*(one[name].eqNullSafe(other[name]).alias(name) for name in names))
        .distinct()
        .collect()
    )
    return {
        frozenset(name for name in names if not is_equal[name])
        for is_equal in patterns
        if not all(is_equal)
    }
