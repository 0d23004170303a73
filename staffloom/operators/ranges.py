"""Joins and counts over closed ranges of dates or numbers.

Spark runs a pure range condition as a nested loop join. Everything here is an equi-join or an aggregation
whose cost scales with the size of the result. A range with a null bound, or that ends before it starts, is
treated as empty and ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import assign_row_numbers
from staffloom.session import shuffle_partitions
from staffloom.sources.scratch import materialize_unless_small, stored

# Bin widths are 1, 16, 256 and so on up to 2^60, and a range is split into at most 17 bins of one width.
_BITS_PER_WIDTH = 4
_MAX_BITS = 60
_MAX_BINS = 2**_BITS_PER_WIDTH + 1
_BIN_KEY = ["_width", "_bin"]
MAX_BROADCAST_BINS = 200_000

# Groups with up to this many ranges use a direct self-join; larger groups use a sweep line.
MAX_DIRECT_RANGES = 128
_BITS_PER_BLOCK = 6


def _filter_valid_ranges(ranges: DataFrame, low: str, high: str) -> DataFrame:
    return ranges.filter(F.col(low) <= F.col(high))


def _as_bigint(rows: DataFrame, column: str) -> Column:
    is_date = isinstance(rows.schema[column].dataType, DateType)
    return (F.unix_date(column) if is_date else F.col(column)).cast("bigint")


def _bin(number: Column) -> Column:
    return F.call_function("shiftright", number, F.col("_width"))


def range_join(
    points: DataFrame,
    value: str,
    ranges: DataFrame,
    low: str,
    high: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join each point to every range that contains its ``value``, optionally keeping unmatched points.

    Each range is split into bins sized to its length, and each point probes one bin per width in use, so
    a range that runs to the year 9999 costs no more than a two-week range. The bins are broadcast if there
    are few enough of them.
    """
    bins, widths, can_broadcast = _bin_ranges(
        _filter_valid_ranges(ranges, low, high), low, high
    )
    in_range = F.col(value).between(F.col(low), F.col(high))

    def add_bin_keys(rows: DataFrame) -> DataFrame:
        width = F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
        return rows.withColumn("_width", width).withColumn(
            "_bin", _bin(_as_bigint(points, value))
        )

    def join_to_ranges(rows: DataFrame) -> DataFrame:
        if can_broadcast:
            return (
                add_bin_keys(rows)
                .join(F.broadcast(bins), _BIN_KEY)
                .filter(in_range)
                .drop(*_BIN_KEY)
            )
        return (
            lookup_join(add_bin_keys(rows), stored(bins), _BIN_KEY, "inner")
            .filter(in_range)
            .drop(*_BIN_KEY)
        )

    if not keep_unmatched:
        return join_to_ranges(points)
    if can_broadcast and len(widths) == 1:
        in_bin = F.shiftright(_as_bigint(points, value), widths[0]) == F.col("_bin")
        return points.join(F.broadcast(bins), in_bin & in_range, "left").drop(*_BIN_KEY)
    ranges_by_value = materialize_unless_small(
        join_to_ranges(points.select(value).distinct())
    )
    return lookup_join(points, ranges_by_value, value).select(
        *points.columns, *ranges.columns
    )


def _bin_ranges(
    ranges: DataFrame, low: str, high: str
) -> tuple[DataFrame, list[int], bool]:
    """Return the ranges exploded by ``_width`` and ``_bin``, the widths in use, and whether a broadcast is safe."""
    start = _as_bigint(ranges, low)
    end = _as_bigint(ranges, high)
    length = end.cast("decimal(20,0)") - start + 1
    width = F.least(
        F.floor(F.log2(length) / _BITS_PER_WIDTH) * _BITS_PER_WIDTH, F.lit(_MAX_BITS)
    ).cast("int")
    count, total_length, widths = ranges.agg(
        F.count("*"), F.sum(length), F.collect_set(width)
    ).first()

    min_width = min(widths, default=0)
    bins_at_min_width = (int(total_length or 0) >> min_width) + 2 * count
    if bins_at_min_width <= MAX_BROADCAST_BINS:
        # The bins fit in a broadcast even at the smallest width, so use it throughout and probe once per point.
        width, widths = F.lit(min_width), [min_width]
    bins = ranges.withColumn("_width", width).withColumn(
        "_bin", F.explode(F.sequence(_bin(start), _bin(end)))
    )
    return bins, widths, min(bins_at_min_width, count * _MAX_BINS) <= MAX_BROADCAST_BINS


def overlapping_pairs(
    ranges: DataFrame, group: Sequence[str], key: str, low: str, high: str
) -> DataFrame:
    """Return each pair of overlapping ranges within a group exactly once.

    ``key`` must be unique within a group. The result has the ``group`` columns, ``<key>_a`` and ``<key>_b``
    (the lower and the higher key), and the intersection as ``overlap_start`` and ``overlap_end``.
    """
    valid = materialize_unless_small(
        _filter_valid_ranges(ranges, low, high).select(*group, key, low, high).dropna()
    )
    range_structs = valid.select(*group, F.struct(key, low, high).alias("_a"))
    large_groups = materialize_unless_small(
        valid.groupBy(*group)
        .count()
        .filter(F.col("count") > MAX_DIRECT_RANGES)
        .drop("count")
    )
    a, b = F.col("_a"), F.col("_b")

    def self_join_overlaps(df: DataFrame) -> DataFrame:
        joined = df.join(df.withColumnRenamed("_a", "_b"), list(group))
        return joined.filter(
            (a[key] < b[key]) & (a[low] <= b[high]) & (b[low] <= a[high])
        )

    if large_groups.isEmpty():
        pairs = self_join_overlaps(range_structs)
    else:
        small_df, large_df = (
            lookup_join(range_structs, large_groups, group, how)
            for how in ("left_anti", "left_semi")
        )
        pairs = self_join_overlaps(small_df).unionByName(
            _sweep_line_pairs(large_df, group, key, low, high)
        )
    return pairs.select(
        *group,
        F.least(a[key], b[key]).alias(f"{key}_a"),
        F.greatest(a[key], b[key]).alias(f"{key}_b"),
        F.greatest(a[low], b[low]).alias("overlap_start"),
        F.least(a[high], b[high]).alias("overlap_end"),
    )


def _sweep_line_pairs(
    range_structs: DataFrame, group: Sequence[str], key: str, low: str, high: str
) -> DataFrame:
    """Pair each range with the ranges that start within it, using a sweep line.

    With all start and end events numbered in order, these are the ranges whose start event falls between
    the range's own two events. Every event in between belongs to an overlapping range, so joining on
    blocks of event numbers processes little more than the result, and spreads a group over many tasks.
    """
    a = F.col("_a")
    events = range_structs.withColumn("_closes", F.explode(F.lit([False, True])))
    event_position = F.when(F.col("_closes"), a[high]).otherwise(a[low])
    numbered = (
        assign_row_numbers(
            events, [*group, event_position, "_closes", a[key]], "_number"
        )
        .rows.groupBy(*group, "_a")
        .agg(F.min("_number").alias("_opens_at"), F.max("_number").alias("_closes_at"))
    )
    first_block, last_block = (
        F.shiftright(name, _BITS_PER_BLOCK) for name in ("_opens_at", "_closes_at")
    )
    range_blocks = numbered.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block))
    )
    start_events = numbered.select(
        first_block.alias("_block"), a.alias("_b"), F.col("_opens_at").alias("_other")
    )
    # A fixed partition count stops Spark from coalescing partitions by input size, which is far below the output size.
    return (
        range_blocks.repartition(
            shuffle_partitions(range_structs.sparkSession), "_block"
        )
        .join(start_events, "_block")
        .filter(
            (F.col("_opens_at") < F.col("_other"))
            & (F.col("_other") < F.col("_closes_at"))
        )
        .select(*group, "_a", "_b")
    )


def with_overlap_counts(
    ranges: DataFrame, low: str, high: str, **groups: Sequence[str]
) -> DataFrame:
    """Add one column per keyword, counting the other ranges that overlap this one and match on the listed columns.

    No pairs are generated. The count is the ranges that start by this one's end, minus those that end before
    its start, and both are running sums over the distinct bounds. A task sorts the distinct bounds of one
    group, which for dates are limited by the calendar regardless of row count. Null group keys never match.
    """
    result = valid = _filter_valid_ranges(ranges, low, high)
    for name, group in groups.items():
        running_counts = _running_counts(valid, low, high, group)
        for bound, count_column in ((high, "_opened"), (low, "_closed")):
            counts_at_bound = running_counts.select(
                *group, F.col("_bound").alias(bound), count_column
            )
            result = lookup_join(result, counts_at_bound, [*group, bound], origin=valid)
        overlap_count = F.zeroifnull(F.col("_opened") - F.col("_closed") - 1)
        result = result.withColumn(name, overlap_count).drop("_opened", "_closed")
    return result.select(*ranges.columns, *groups)


def _running_counts(
    ranges: DataFrame, low: str, high: str, group: Sequence[str]
) -> DataFrame:
    """For each group and distinct ``_bound``, count the ranges ``_opened`` at or before it and ``_closed`` before it."""
    running_window = Window.partitionBy(*group).orderBy("_bound")
    return stored(
        ranges.select(
            *group, F.posexplode(F.array(low, high)).alias("_is_end", "_bound")
        )
        .dropna()
        .groupBy(*group, "_bound")
        .agg(
            (F.count("*") - F.sum("_is_end")).alias("_opening"),
            F.sum("_is_end").alias("_closing"),
        )
        .select(
            *group,
            "_bound",
            F.sum("_opening").over(running_window).alias("_opened"),
            (F.sum("_closing").over(running_window) - F.col("_closing")).alias(
                "_closed"
            ),
        )
    )
