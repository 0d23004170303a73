"""Count the matches of a non-equi join on two inequalities and no join key, without materializing any row pairs.

This is 2D dominance counting: each distinct value pair is a point, and each row counts the right-side rows (partners)
that precede it on both axes. Points are range-partitioned into *bands* on the first axis and *strips* on the second,
forming a grid. Each match falls into one of three cases:

- same band as the row: counted within one task;
- earlier band, same strip: also counted within one task;
- earlier band and earlier strip: computed from prefix sums over the grid cells.

To avoid skew, duplicate points are pre-aggregated and a frequent value can be split across bands.
"""

from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import split_into_sorted_slices

_DIGIT_BITS = 4


class Inequality(NamedTuple):
    """The join predicate ``partner.column <op> row.column``. For example, '>' matches partners with a greater value."""

    column: str
    op: Literal["<", "<=", ">", ">="]

    def coordinate(self, is_partner: bool) -> Column:
        """Return the sort key. Inclusive operators add a tiebreaker that sorts a partner just before an equal row."""
        if self.op not in ("<", "<=", ">", ">="):
            raise ValueError(f"Unknown comparison {self.op!r}")
        value = F.col(self.column)
        tiebreaker = F.when(value.isNotNull(), is_partner == (self.op == ">="))
        return (
            F.struct(value.alias("value"), tiebreaker.alias("tie"))
            if self.op.endswith("=")
            else value
        )

    def order(self, coordinate_col: str, partners_first: bool = True) -> Column:
        """Return the sort order that puts a row's partners before it, or after it if ``partners_first`` is false."""
        return (
            F.desc(coordinate_col)
            if self.op.startswith(">") == partners_first
            else F.asc(coordinate_col)
        )


def with_partner_counts(
    df: DataFrame,
    partners: DataFrame,
    first: Inequality,
    second: Inequality,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the number of ``partners`` that satisfy both inequalities. Nulls never match.

    Self-joins are supported. For best performance, use the lower-cardinality column in ``second``.
    """

    def with_coordinates(table: DataFrame, is_partner: bool) -> DataFrame:
        return table.withColumns(
            {"_x": first.coordinate(is_partner), "_y": second.coordinate(is_partner)}
        )

    def to_weighted_points(table: DataFrame, weight: int) -> DataFrame:
        non_null_df = table.dropna(subset=[first.column, second.column])
        return with_coordinates(non_null_df, bool(weight)).select(
            "_x", "_y", F.lit(weight).alias("_weight")
        )

    # Break ties on the leading axis so that tied points are never counted as matches for each other.
    total_weight = F.sum("_weight").alias("_weight")
    points = (
        to_weighted_points(df, 0)
        .union(to_weighted_points(partners, 1))
        .groupBy("_x", "_y")
        .agg(total_weight)
    )
    points = split_into_sorted_slices(
        points, [first.order("_x"), second.order("_y", False)]
    ).withColumnRenamed("_slice", "_band")
    band_y_totals = split_into_sorted_slices(
        points.groupBy("_band", "_y").agg(total_weight),
        [second.order("_y"), F.desc("_band")],
    )
    band_y_totals = band_y_totals.withColumnRenamed("_slice", "_strip")
    band_stats = band_y_totals.groupBy("_band").agg(
        F.count("*").alias("values"), F.max("_strip").alias("strip")
    )
    last_band, max_cardinality, last_strip = band_stats.agg(
        *(F.zeroifnull(F.max(column)) for column in band_stats.columns)
    ).first()

    y_rank = (
        F.dense_rank().over(Window.partitionBy("_band").orderBy(second.order("_y"))) - 1
    )
    points = _with_dominance_sum(
        points.withColumn("_rank", y_rank),
        "_band",
        "_rank",
        max_cardinality - 1,
        "_in_band",
    )
    band_y_totals = _with_dominance_sum(
        band_y_totals, "_strip", "_band", last_band, "_in_strip"
    ).join(_grid_prefix_sums(band_y_totals, last_strip), ["_band", "_strip"])
    counts = points.join(band_y_totals, ["_band", "_y"]).select(
        "_x",
        "_y",
        (F.col("_in_band") + F.col("_in_strip") + F.col("_in_cells")).alias("_count"),
    )
    # Spark estimates a join's size as the product of its input sizes, so the counts are broadcast only once measured.
    joined_df = lookup_join(
        with_coordinates(df, is_partner=False), counts, ["_x", "_y"]
    )
    return joined_df.select(*df.columns, F.zeroifnull("_count").alias(output_col))


def _with_dominance_sum(
    df: DataFrame, partition_col: str, rank_col: str, max_rank: int, output_col: str
) -> DataFrame:
    """Add the total ``_weight`` of rows in the same partition with both a lower ``_serial`` and a lower ``rank_col``.

    Ranks are compared by their most significant differing digit. For each digit position, rows that share all higher
    digits are scanned in order, with a running sum per digit value. Each partition needs only local sorts in one task.
    """
    digit_values = range(1, 2**_DIGIT_BITS)
    df = df.repartition(partition_col).withColumn(output_col, F.lit(0))
    for shift in reversed(range(0, max_rank.bit_length(), _DIGIT_BITS)):
        digit_expr = f"shiftright({rank_col}, {shift}) & {digit_values[-1]}"
        window_spec = f"PARTITION BY {partition_col}, _higher ORDER BY _serial ROWS UNBOUNDED PRECEDING"
        cases = (
            f"WHEN {value} THEN sum(if(_digit < {value}, _weight, 0)) OVER ({window_spec})"
            for value in digit_values
        )
        df = df.withColumns(
            {
                "_digit": F.expr(digit_expr),
                "_higher": F.shiftright(rank_col, shift + _DIGIT_BITS),
            }
        )
        df = df.withColumn(
            output_col,
            F.expr(f"{output_col} + CASE _digit {' '.join(cases)} ELSE 0 END"),
        )
    return df.drop("_digit", "_higher")


def _grid_prefix_sums(band_y_totals: DataFrame, last_strip: int) -> DataFrame:
    """Compute ``_in_cells`` for each grid cell: the total weight of cells with an earlier ``_band`` and ``_strip``."""

    def sum_preceding(value_col: str, order_col: str, partition_col: str) -> Column:
        window_spec = (
            Window.partitionBy(partition_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(value_col).over(window_spec))

    all_strips = F.explode(F.sequence(F.lit(0), F.lit(last_strip)))
    empty_cells = (
        band_y_totals.select("_band").distinct().select("_band", all_strips, F.lit(0))
    )
    cells = (
        band_y_totals.select("_band", "_strip", "_weight")
        .union(empty_cells)
        .groupBy("_band", "_strip")
    )
    return (
        cells.agg(F.sum("_weight").alias("_weight"))
        .withColumn("_along_band", sum_preceding("_weight", "_strip", "_band"))
        .select(
            "_band",
            "_strip",
            sum_preceding("_along_band", "_band", "_strip").alias("_in_cells"),
        )
    )
