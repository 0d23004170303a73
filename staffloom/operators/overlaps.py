"""Overlap joins between two tables of closed date or integer intervals.

Two intervals overlap if and only if the later start lies within the other interval. Each interval is decomposed into
aligned power-of-two bins that cover it exactly, at most two per width, and each start probes the one bin of each width
that contains it. An equi-join on the bins then matches every overlapping pair exactly once, in the bin of its later
start, and no other pairs. No filtering or deduplication is needed, and a thousand-year interval takes about 20 bins.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from staffloom.operators.joins import tiled_skew_join
from staffloom.session import run_concurrently
from staffloom.sources.scratch import fits_broadcast

MAX_BROADCAST_BINS = 200_000

_BIN_KEY = ("_left_is_later", "_bits", "_bin")


class _JoinSide(NamedTuple):
    """One side's valid intervals, with integer bounds in ``_start`` and ``_end``, and their summary statistics."""

    spans: DataFrame
    count: int
    first_start: int
    last_start: int
    longest: int


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    low: str,
    high: str,
    on: Sequence[str] = (),
    open_ended: bool = False,
) -> DataFrame:
    """Join the rows of ``left`` and ``right`` that match on the ``on`` columns and have overlapping intervals.

    Both tables store their interval bounds in ``low`` and ``high``. The result replaces them with the intersection,
    ``overlap_start`` and ``overlap_end``. Intervals that have a null bound or end before they start are excluded.
    With ``open_ended``, a null ``high`` means the interval has no upper bound.

    Both tables may be large. A side is broadcast only if both its file size and its bin count are small.
    """
    payload = [
        name for name in left.columns + right.columns if name not in (low, high, *on)
    ]
    if duplicate_cols := {name for name in payload if payload.count(name) > 1}:
        raise ValueError(
            f"Both tables have {', '.join(sorted(duplicate_cols))}; rename one of each"
        )
    prepare_tasks = (
        partial(_side, df, low, high, on, open_ended) for df in (left, right)
    )
    lhs, rhs = run_concurrently(left.sparkSession, *prepare_tasks)
    bounds = F.struct(low, high)
    left_bins = (
        _explode_to_bins(lhs, rhs, is_left=True)
        .withColumn("_left", bounds)
        .drop(low, high)
    )
    right_bins = (
        _explode_to_bins(rhs, lhs, is_left=False)
        .withColumn("_right", bounds)
        .drop(low, high)
    )

    join_keys = [*on, *_BIN_KEY]
    max_bins_per_row = 3 * max(_count_bin_widths(lhs, rhs), _count_bin_widths(rhs, lhs))
    smaller = min(rhs, lhs, key=lambda side: side.count)
    if smaller.count * max_bins_per_row > MAX_BROADCAST_BINS or not fits_broadcast(
        right if smaller is rhs else left
    ):
        pairs = tiled_skew_join(left_bins, right_bins, join_keys)
    elif smaller is rhs:
        pairs = left_bins.join(F.broadcast(right_bins), join_keys)
    else:
        pairs = F.broadcast(left_bins).join(right_bins, join_keys)
    starts, ends = (
        (F.col("_left")[name], F.col("_right")[name]) for name in (low, high)
    )
    return pairs.select(
        *on,
        *payload,
        F.greatest(*starts).alias("overlap_start"),
        F.least(*ends).alias("overlap_end"),
    )


def _side(
    rows: DataFrame, low: str, high: str, on: Sequence[str], open_ended: bool
) -> _JoinSide:
    def to_long(name: str) -> Column:
        if not isinstance(dtype := rows.schema[name].dataType, DateType | IntegralType):
            raise TypeError(
                f"{name} must hold dates or whole numbers, not {dtype.simpleString()}"
            )
        return (F.unix_date(name) if isinstance(dtype, DateType) else F.col(name)).cast(
            "bigint"
        )

    end = F.coalesce(to_long(high), F.lit(2**63 - 1)) if open_ended else to_long(high)
    intervals = (
        rows.dropna(subset=[low, *on])
        .withColumns({"_start": to_long(low), "_end": end})
        .filter("_start <= _end")
    )
    length = F.col("_end").cast("decimal(20,0)") - F.col("_start") + 1
    stats = intervals.agg(
        F.count("*"), F.min("_start"), F.max("_start"), F.max(length)
    ).first()
    return _JoinSide(intervals, *(int(value or 0) for value in stats))


def _count_bin_widths(interval_side: _JoinSide, probe_side: _JoinSide) -> int:
    """Return the number of bin widths ``interval_side`` needs when clipped to the range of ``probe_side``'s starts."""
    return (
        min(
            interval_side.longest,
            probe_side.last_start - probe_side.first_start + 1,
            2**63,
        ).bit_length()
        or 1
    )


def _explode_to_bins(side: _JoinSide, other: _JoinSide, is_left: bool) -> DataFrame:
    """Explode each interval into the bins containing its start and the bins covering later starts from ``other``."""
    start = F.col("_start")
    end = F.col("_end")
    bits = F.col("_bits")

    def add_widths(
        intervals: DataFrame, width_count: int, left_is_later: bool
    ) -> DataFrame:
        widths = F.explode(F.sequence(F.lit(0), F.lit(width_count - 1)))
        return intervals.withColumn("_left_is_later", F.lit(left_is_later)).withColumn(
            "_bits", widths
        )

    def to_bin(value: Column) -> Column:
        return F.call_function("shiftright", value, bits)

    def is_unaligned(value: Column) -> Column:
        return (F.call_function("shiftleft", to_bin(value), bits) != value).cast("int")

    start_bins = add_widths(
        side.spans, _count_bin_widths(other, side), is_left
    ).withColumn("_bin", to_bin(start))

    # When starts are equal, the left one is treated as later, so a left interval does not cover its own start.
    lower = F.greatest(F.try_add(start, F.lit(int(is_left))), F.lit(other.first_start))
    upper = F.least(end, F.lit(other.last_start))
    first = to_bin(lower) + is_unaligned(lower)
    last = to_bin(upper) - is_unaligned(F.bitwise_not(upper))
    # Fully contained bins merge pairwise into wider bins, except for an odd first bin and an even last bin.
    unpaired_bins = F.array(
        F.when(first.bitwiseAND(1) == 1, first), F.when(last.bitwiseAND(1) == 0, last)
    )
    covering_bins = (
        add_widths(
            side.spans.filter(start < end) if is_left else side.spans,
            _count_bin_widths(side, other),
            not is_left,
        )
        .filter(first <= last)
        .withColumn("_bin", F.explode(unpaired_bins))
        .dropna(subset="_bin")
    )
    return start_bins.unionByName(covering_bins).drop("_start", "_end")
