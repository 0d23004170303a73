"""Checksums for comparing tables without shuffling their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash, cast to decimal so that it can be summed over a table without overflow."""
    # xxhash64 skips nulls, so add null flags to distinguish rows such as (x, null) and (null, x).
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")


def checksum(df: DataFrame) -> str:
    """Return a checksum of ``df`` that is independent of row order."""
    return "{}:{}".format(*df.agg(F.count("*"), F.sum(row_hash(df.columns))).first())


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check that two DataFrames have the same rows, including duplicates, using row counts and 64-bit hash sums."""

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            F.lit(sign).alias("rows"), (row_hash(left.columns) * sign).alias("hashes")
        )

    return not any(
        select_signed_hashes(left, 1)
        .union(select_signed_hashes(right, -1))
        .agg(F.sum("rows"), F.sum("hashes"))
        .first()
    )
