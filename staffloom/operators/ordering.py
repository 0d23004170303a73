"""Row numbering, pagination and top-N queries that avoid sorting a whole table in a single task.

An ``order`` must be a total ordering, so end it with a unique key as a tiebreaker. Results are then
deterministic regardless of input partitioning or task retries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.sources.literals import literal_rows
from staffloom.sources.scratch import stored

Order = Sequence[Column | str]

# Top-N queries up to this size use a heap in each task; larger ones number the whole table.
MAX_LEADING_ROWS = 10_000


class NumberedRows(NamedTuple):
    """Numbered rows and their total count."""

    rows: DataFrame
    count: int


def split_into_sorted_slices(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition ``rows`` by ``order`` into sorted slices, at most one per shuffle partition.

    ``_slice`` increases with the sort order, and ``_serial`` increments by 1 within a slice. The result is
    materialized because Spark samples the range boundaries, so recomputing it could produce different slices.
    """
    return stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def assign_row_numbers(
    rows: DataFrame, order: Order, output_col: str, first: int = 1, step: int = 1
) -> NumberedRows:
    """Add ``output_col`` with the gapless sequence ``first``, ``first + step`` and so on, following ``order``.

    Each slice is numbered independently. One row count per slice is collected to compute the global offsets.
    """
    sliced_df = split_into_sorted_slices(rows, order)
    offsets, count = [], 0
    for slice_id, min_serial, size in sorted(
        sliced_df.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets.append((slice_id, count - min_serial))
        count += size
    offsets_df = F.broadcast(
        literal_rows(rows.sparkSession, offsets, "_slice int, _shift bigint")
    )
    row_number = (F.col("_serial") + F.col("_shift")) * step + first
    return NumberedRows(
        sliced_df.join(offsets_df, "_slice").select(
            *rows.columns, row_number.alias(output_col)
        ),
        count,
    )


def rows_between(
    rows: DataFrame, order: Order, output_col: str, first: int, last: int
) -> DataFrame:
    """Return rows ``first`` through ``last`` in ``order``, with their 1-based row numbers in ``output_col``."""
    if last <= MAX_LEADING_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_df = (
            rows.orderBy(*order).limit(last).withColumn(output_col, row_number)
        )
    else:
        numbered_df = assign_row_numbers(rows, order, output_col).rows
    return numbered_df.filter(F.col(output_col).between(first, last))


def get_page(
    rows: DataFrame, order: Order, output_col: str, number: int, size: int
) -> DataFrame:
    """Return page ``number`` (1-based), with global row numbers in ``output_col``."""
    if number < 1 or size < 1:
        raise ValueError("The page number and the page size must be at least 1")
    return rows_between(rows, order, output_col, (number - 1) * size + 1, number * size)


def nth_highest(
    rows: DataFrame, column: str, ranks: Sequence[int], output_col: str
) -> DataFrame:
    """Return the nth highest distinct value of ``column`` for each n in ``ranks``, or null if there are too few."""
    sorted_ranks = sorted(set(ranks))
    if not sorted_ranks or sorted_ranks[0] < 1:
        raise ValueError("Ranks count from 1, and at least one is needed")
    distinct_values = rows.select(column).dropna().distinct()
    ranked_df = rows_between(
        distinct_values, [F.desc(column)], output_col, sorted_ranks[0], sorted_ranks[-1]
    )
    return literal_rows(rows.sparkSession, zip(sorted_ranks), f"{output_col} int").join(
        ranked_df, output_col, "left"
    )


def with_dense_rank(rows: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add the global dense rank of ``column``. The highest value ranks 1, and nulls get a null rank."""
    ranked_df = assign_row_numbers(
        rows.select(column).dropna().distinct(), [F.desc(column)], output_col
    ).rows
    return lookup_join(rows, ranked_df, column).select(*rows.columns, output_col)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group.

    The limit is first applied within each partition, so a skewed group receives at most ``n`` rows from each task.
    Spark does this automatically for small ``n``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")

    def limit_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return (
            df.withColumn("_place", row_number)
            .filter(F.col("_place") <= n)
            .drop("_place")
        )

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows.withColumn("_task", F.spark_partition_id()), *keys, "_task"
        ).drop("_task")
    return limit_per_group(rows, *keys)
