"""Z-order clustering on multiple keys, so that a filter on any one of them skips most of a table's files.

Each key is mapped to its quantile rank, which weights all keys equally regardless of their distributions.
Interleaving the bits of the ranks gives a row's position on the Z-order curve, and rows that are close on that
curve are close in every key.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType

from staffloom.operators.layout import cluster_by_range
from staffloom.operators.profile import limit_partitions

# With two keys this gives four million cells, or several per file in a 100 TB table.
RANK_BITS = 11

# The curve's largest jumps are between these 16 tiles. A file spanning such a jump would match most filters.
_TILE_BITS = 4
_TEXT_BYTES = 6


def cluster_by_z_order(
    df: DataFrame, keys: Sequence[str], tile_column: str
) -> DataFrame:
    """Z-order ``df`` by ``keys`` for writing, and add ``tile_column`` to partition the output by.

    Keys may be numbers, dates, timestamps or strings, of which only the leading bytes are used. Nulls sort first.
    The quantiles are approximate, which affects data skipping but never which rows are returned.
    """
    if not 1 < len(keys) <= _TILE_BITS:
        raise ValueError(
            f"Give 2 to {_TILE_BITS} keys; with more, a filter on one of them would skip almost nothing"
        )
    numeric_keys = [_as_number(df, key) for key in keys]
    probabilities = _double_array_literal(
        step / 2**RANK_BITS for step in range(1, 2**RANK_BITS)
    )
    quantiles = (
        limit_partitions(df)
        .agg(*(F.percentile_approx(value, probabilities) for value in numeric_keys))
        .first()
    )

    # Binary search over the quantiles yields each rank's bits, most significant first, as the curve requires.
    rank_columns = [f"_rank_{i}" for i in range(len(keys))]
    boundaries = [
        _double_array_literal(key_quantiles or []) for key_quantiles in quantiles
    ]
    ranked_df = df.withColumns(dict.fromkeys(rank_columns, F.lit(0)))
    for bit in reversed(range(RANK_BITS)):
        comparisons = (
            value > F.get(bounds, F.col(rank) + (2**bit - 1))
            for value, bounds, rank in zip(numeric_keys, boundaries, rank_columns)
        )
        increments = (F.when(is_above, 2**bit).otherwise(0) for is_above in comparisons)
        ranked_df = ranked_df.withColumns(
            {
                rank: F.col(rank) + increment
                for rank, increment in zip(rank_columns, increments)
            }
        )
    interleaved_bits = [
        f"getbit({rank}, {bit})"
        for bit in range(RANK_BITS)
        for rank in reversed(rank_columns)
    ]
    ranked_df = ranked_df.withColumn(
        "_z",
        F.expr(
            " + ".join(f"{bit} * {2**i}L" for i, bit in enumerate(interleaved_bits))
        ),
    )
    tiled_df = ranked_df.select(
        *df.columns,
        "_z",
        F.shiftright("_z", len(interleaved_bits) - _TILE_BITS)
        .cast("int")
        .alias(tile_column),
    )
    # The row hash spreads a very frequent key combination across several files.
    return cluster_by_range(
        tiled_df, [tile_column, "_z", F.xxhash64(*df.columns)]
    ).drop("_z")


def _as_number(df: DataFrame, key: str) -> Column:
    data_type = df.schema[key].dataType
    if isinstance(data_type, StringType):
        return F.conv(
            F.rpad(F.hex(F.substring(key, 1, _TEXT_BYTES)), 2 * _TEXT_BYTES, "0"),
            16,
            10,
        ).cast("double")
    if isinstance(data_type, DateType):
        return F.unix_date(key).cast("double")
    return (
        F.col(key).cast("timestamp")
        if isinstance(data_type, TimestampNTZType)
        else F.col(key)
    ).cast("double")


def _double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array from a single string, since ``F.lit`` would make one JVM call per value."""
    return F.split(F.lit(",".join(map(repr, values))), ",").try_cast("array<double>")
