"""Skew-tolerant window functions that stay exact when a group is too large for one task.

A standard window sends a whole group to one task. Here a hot group is first split into contiguous sorted slices.
Each function is computed within a slice and then adjusted using aggregates of the group's other slices,
such as their row count or last value. Non-skewed groups form a single slice and need no adjustment.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staffloom.operators.joins import any_of, join_null_safe
from staffloom.operators.ordering import Order, split_into_sorted_slices
from staffloom.operators.skew import split_hot_groups


@dataclass(frozen=True)
class _SliceAggregate:
    """``summary`` aggregates one slice, and ``across`` combines those aggregates over a group's slices."""

    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    among_equal: tuple[str, ...] = ()


@dataclass(frozen=True)
class WindowFunction:
    """A window function computed per slice; ``correct(value, *aggregates)`` gives its result for the whole group."""

    within_slice: Callable[[WindowSpec], Column]
    carries: tuple[_SliceAggregate, ...]
    correct: Callable[..., Column]
    keeps_ties: bool = False


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(_before(window))


def _offset_function(
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[..., Column],
    column: str,
) -> WindowFunction:
    # Wrap the value in a struct to distinguish a null in the adjacent row from having no adjacent row.
    wrapped = F.struct(column)
    return WindowFunction(
        lambda window: offset_fn(wrapped).over(window),
        (
            _SliceAggregate(
                boundary_fn(wrapped, "_serial"),
                lambda value, window: offset_fn(value).over(window),
            ),
        ),
        lambda value, boundary_value: F.coalesce(value, boundary_value)[column],
    )


def lag(column: str) -> WindowFunction:
    """Get ``column`` from the previous row in the group."""
    return _offset_function(F.lag, F.max_by, column)


def lead(column: str) -> WindowFunction:
    """Get ``column`` from the next row in the group."""
    return _offset_function(F.lead, F.min_by, column)


def rank(*order_columns: str) -> WindowFunction:
    """Rank rows within the group. Rows that tie on ``order_columns`` share a rank and leave a gap after it."""
    return WindowFunction(
        lambda window: F.rank().over(window).cast("bigint"),
        (
            _SliceAggregate(F.count("*"), _sum_before),
            _SliceAggregate(F.count("*"), _sum_before, order_columns),
        ),
        lambda value, preceding_rows, preceding_ties: value
        + F.zeroifnull(preceding_rows)
        - F.zeroifnull(preceding_ties),
        keeps_ties=True,
    )


def group_sum(value: Column) -> WindowFunction:
    """Sum ``value`` over the whole group."""
    return WindowFunction(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        (
            _SliceAggregate(
                F.sum(value),
                lambda slice_total, window: F.sum(slice_total).over(
                    _unbounded_frame(window)
                ),
            ),
        ),
        lambda slice_total, group_total: F.coalesce(group_total, slice_total),
    )


def count_before(condition: Column) -> WindowFunction:
    """Count the preceding rows in the group that satisfy ``condition``."""
    return WindowFunction(
        lambda window: F.count_if(condition).over(_before(window)),
        (_SliceAggregate(F.count_if(condition), _sum_before),),
        lambda count, offset: count + F.zeroifnull(offset),
    )


def min_before(value: Column) -> WindowFunction:
    """Get the minimum ``value`` over the preceding rows in the group."""
    return WindowFunction(
        lambda window: F.min(value).over(_before(window)),
        (
            _SliceAggregate(
                F.min(value),
                lambda slice_min, window: F.min(slice_min).over(_before(window)),
            ),
        ),
        F.least,
    )


def with_windows(
    df: DataFrame,
    groups: Sequence[str],
    order: Order,
    tie_break: Order,
    **functions: WindowFunction,
) -> DataFrame:
    """Add a column for each of ``functions``, partitioned by ``groups`` and sorted by ``order``, then ``tie_break``.

    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    non_skewed_df, hot_df = split_hot_groups(df, groups)
    sliced_df = non_skewed_df.withColumn("_slice", F.lit(0))
    if hot_df is not None:
        hot_df = split_into_sorted_slices(hot_df, [*groups, *order, *tie_break])
        sliced_df = sliced_df.unionByName(hot_df.drop("_serial"))

    slice_window = Window.partitionBy(*groups, "_slice")
    slice_columns, aggregates, adjusted_columns = {}, {}, []
    for name, function in functions.items():
        window = (
            slice_window.orderBy(*order)
            if function.keeps_ties
            else slice_window.orderBy(*order, *tie_break)
        )
        function_aggregates = {
            f"_{name}_{i}": agg for i, agg in enumerate(function.carries)
        }
        slice_columns[name] = function.within_slice(window)
        aggregates |= function_aggregates
        adjusted_columns.append(
            function.correct(F.col(name), *map(F.col, function_aggregates)).alias(name)
        )

    result_df = sliced_df.withColumns(slice_columns)
    if hot_df is None:
        result_df = result_df.withColumns(dict.fromkeys(aggregates, F.lit(None)))
    else:
        for tie_columns in dict.fromkeys(
            agg.among_equal for agg in aggregates.values()
        ):
            matching_aggregates = {
                column: agg
                for column, agg in aggregates.items()
                if agg.among_equal == tie_columns
            }
            result_df = _join_slice_aggregates(
                result_df, hot_df, [*groups, *tie_columns], matching_aggregates
            )
    return result_df.select(*df.columns, *adjusted_columns)


def _join_slice_aggregates(
    df: DataFrame,
    hot_df: DataFrame,
    keys: list[str],
    aggregates: Mapping[str, _SliceAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("_slice")
    spans_slices = any_of(
        offset_fn("_slice").over(window).isNotNull() for offset_fn in (F.lag, F.lead)
    )
    aggregates_df = (
        hot_df.groupBy(*keys, "_slice")
        .agg(*(agg.summary.alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {"_is_cut": spans_slices}
            | {
                name: agg.across(F.col(name), window)
                for name, agg in aggregates.items()
            }
        )
    )
    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    return join_null_safe(
        df,
        F.broadcast(aggregates_df.filter("_is_cut").drop("_is_cut")),
        [*keys, "_slice"],
        "left",
    )
