"""Data profiling: column statistics, candidate keys and relationship cardinality."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from staffloom.functions.numbers import coalesce_zero
from staffloom.functions.text import normalize_keys
from staffloom.operators.joins import any_of, union_all
from staffloom.session import shuffle_partitions

# A HyperLogLog (HLL) sketch with 2^14 buckets has a standard error of 0.8%.
_SKETCH_BITS = 14


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute exact ``row_count``, ``null_count``, ``distinct_count``, ``min_value`` and ``max_value`` per column.

    Each column is scanned separately and grouped in its native type. Min and max are cast to strings, with
    timestamps truncated to seconds.
    """

    def profile_column(name: str) -> DataFrame:
        is_timestamp = isinstance(
            rows.schema[name].dataType, TimestampType | TimestampNTZType
        )
        bounds = (agg_func("value").cast("string") for agg_func in (F.min, F.max))
        min_value, max_value = (
            F.substring_index(bound, ".", 1) if is_timestamp else bound
            for bound in bounds
        )
        return (
            rows.groupBy(F.col(name).alias("value"))
            .count()
            .agg(
                F.lit(name).alias("column_name"),
                coalesce_zero(F.sum("count")).alias("row_count"),
                coalesce_zero(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                    "null_count"
                ),
                F.count("value").alias("distinct_count"),
                min_value.alias("min_value"),
                max_value.alias("max_value"),
            )
        )

    return union_all(map(profile_column, rows.columns))


def estimated_profile(rows: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``approx_distinct`` per column in one scan, without shuffling rows."""

    def build_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.hll_sketch_estimate(_hll_sketch(name)).alias("approx_distinct"),
        )

    return (
        limit_partitions(rows)
        .agg(F.array(*map(build_stats, rows.columns)).alias("lines"))
        .select(F.inline("lines"))
    )


@dataclass(frozen=True)
class MergeableStatistics:
    """Mergeable statistics for ``columns`` that can be updated incrementally, without rescanning existing rows.

    The stored state is one row: ``row_count`` and a struct per column with its null count, min and max in the native
    type, and an HLL sketch. A value present in several parts is counted once, and merging does not increase the error.
    """

    columns: Sequence[str]

    def of_rows(self) -> list[Column]:
        """Return the aggregate expressions that compute the state for a table or for each of its groups."""
        aggs = (
            (F.count_if(F.isnull(name)), F.min(name), F.max(name), _hll_sketch(name))
            for name in self.columns
        )
        return self._stored_form(F.count("*"), aggs)

    def merge(self, *parts: DataFrame) -> DataFrame:
        """Merge all state rows in ``parts`` into a single state row."""

        def merge_stats(stats: Column) -> tuple[Column, ...]:
            sketch = F.hll_union_agg(stats["sketch"], allowDifferentLgConfigK=True)
            return (
                coalesce_zero(F.sum(stats["nulls"])),
                F.min(stats["min"]),
                F.max(stats["max"]),
                sketch,
            )

        df = limit_partitions(
            union_all(part.select("row_count", *self.columns) for part in parts)
        )
        return df.agg(
            *self._stored_form(
                coalesce_zero(F.sum("row_count")),
                (merge_stats(F.col(name)) for name in self.columns),
            )
        )

    def report(self, statistics: DataFrame) -> DataFrame:
        """Report ``row_count``, ``null_count``, ``min_value``, ``max_value`` and ``approx_distinct`` per column.

        Min and max are cast to strings.
        """

        def build_report_row(name: str) -> Column:
            stats, row_count = F.col(name), F.col("row_count")
            return F.struct(
                F.lit(name).alias("column_name"),
                row_count,
                stats["nulls"].alias("null_count"),
                stats["min"].cast("string").alias("min_value"),
                stats["max"].cast("string").alias("max_value"),
                F.least(
                    F.hll_sketch_estimate(stats["sketch"]), row_count - stats["nulls"]
                ).alias("approx_distinct"),
            )

        return statistics.select(
            F.inline(F.array(*map(build_report_row, self.columns)))
        )

    def shared_share(self, left: DataFrame, right: DataFrame, column: str) -> float:
        """Estimate the Jaccard similarity of the distinct values of ``column`` from two stored states."""
        estimate = F.hll_sketch_estimate(F.col(column)["sketch"])
        counts = [
            self.merge(*parts).select(estimate).first()[0]
            for parts in ([left], [right], [left, right])
        ]
        return (counts[0] + counts[1] - counts[2]) / max(counts[2], 1)

    def _stored_form(
        self, row_count: Column, col_aggs: Iterable[Sequence[Column]]
    ) -> list[Column]:
        fields = ("nulls", "min", "max", "sketch")
        stats = (
            F.struct(*(agg.alias(name) for agg, name in zip(aggs, fields, strict=True)))
            for aggs in col_aggs
        )
        return [
            row_count.alias("row_count"),
            *(col.alias(name) for col, name in zip(stats, self.columns, strict=True)),
        ]


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )


def histogram_bounds(
    rows: DataFrame, column: str, steps: int, rank_error: float
) -> DataFrame:
    """Return the ``upper_bound`` of each ``step_no`` in an equi-depth histogram.

    Each bound is an actual column value whose rank error, as a fraction of the row count, is at most
    ``rank_error``. The last bound is the exact maximum.
    """
    if steps < 2:
        raise ValueError("A histogram needs at least two steps")
    quantiles = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(1, steps))})"
    )
    bounds = F.array_append(
        F.percentile_approx(column, quantiles, int(1 / rank_error)), F.max(column)
    )
    return (
        limit_partitions(rows)
        .agg(bounds.alias("bounds"))
        .select(F.posexplode("bounds").alias("index", "upper_bound"))
        .select((F.col("index") + 1).alias("step_no"), "upper_bound")
    )


def check_candidate_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row reporting whether ``columns`` qualify as a primary key: non-null and unique."""
    normalized_df = rows.select(*normalize_keys(rows, columns)).toDF(*columns)
    has_null = any_of(F.col(name).isNull() for name in columns)
    return (
        normalized_df.groupBy(*columns)
        .agg(F.count("*").alias("_rows"))
        .agg(
            F.lit(",".join(columns)).alias("candidate"),
            coalesce_zero(F.sum("_rows")).alias("row_count"),
            coalesce_zero(F.sum(F.when(has_null, F.col("_rows")))).alias("null_rows"),
            F.count_if(~has_null).alias("distinct_values"),
        )
        .withColumn("is_key", F.col("distinct_values") == F.col("row_count"))
    )


def cardinality(
    rows: DataFrame, left: str, right: str, key: Sequence[str] = ()
) -> DataFrame:
    """Return one row classifying the relationship between two columns as ``1:1``, ``1:N``, ``N:1`` or ``M:N``.

    Passing the table's ``key`` saves work if it is a subset of the two columns: the pairs then need no
    deduplication, and a column that is itself the key has a fan-out of exactly one.
    """
    pairs = rows.select(left, right).dropna()
    if not key or not set(key) <= {left, right}:
        pairs = pairs.distinct()

    def get_max_fanout(column: str, alias: str) -> DataFrame:
        if list(key) == [column]:
            return pairs.agg(
                F.count("*").alias("pair_count"),
                F.least(F.count("*"), F.lit(1)).alias(alias),
            )
        return (
            pairs.groupBy(column)
            .count()
            .agg(F.sum("count").alias("pair_count"), F.max("count").alias(alias))
        )

    stats = get_max_fanout(left, "max_right_per_left").unionByName(
        get_max_fanout(right, "max_left_per_right"), allowMissingColumns=True
    )
    many_right = F.col("max_right_per_left") > 1
    many_left = F.col("max_left_per_right") > 1
    label = (
        F.when(many_right & many_left, "M:N")
        .when(many_right, "1:N")
        .when(many_left, "N:1")
        .otherwise("1:1")
    )
    return stats.agg(
        *(coalesce_zero(F.max(name)).alias(name) for name in stats.columns)
    ).withColumn("cardinality", label)


def limit_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count regardless of file count, because a single task merges all partitions' sketches."""
    spark = rows.sparkSession
    return rows.coalesce(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )
