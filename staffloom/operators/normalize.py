"""Decomposition of flat tables into normal forms."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import all_of, any_of, lookup_join


def explode_delimited(
    rows: DataFrame, column: str, separator: str, output_col: str
) -> DataFrame:
    """Explode the delimited list in ``column`` into one row per non-blank entry (first normal form)."""
    exploded_df = rows.withColumn(
        output_col, F.explode(F.split(column, re.escape(separator)))
    )
    return exploded_df.drop(column).filter(F.trim(output_col) != "")


def extract_lookup_table(
    rows: DataFrame, determinant: str, dependents: Sequence[str]
) -> DataFrame:
    """Return one row per non-null ``determinant`` with its dependent columns (second and third normal form).

    Among rows where all ``dependents`` are non-null, the most frequent combination is chosen, with ties broken by the
    lowest values. ``variants`` counts the distinct combinations, so a value above 1 means the functional dependency
    is violated. ``row_count`` counts all rows for the determinant.
    """
    is_complete = all_of(F.col(name).isNotNull() for name in dependents)
    candidate = F.when(
        is_complete, F.struct((-F.col("_rows")).alias("_rarity"), *dependents)
    )
    return (
        rows.dropna(subset=determinant)
        .groupBy(determinant, *dependents)
        .agg(F.count("*").alias("_rows"))
        .groupBy(determinant)
        .agg(
            F.min(candidate).alias("_winner"),
            F.count_if(is_complete).alias("variants"),
            F.sum("_rows").alias("row_count"),
        )
        .select(
            determinant,
            *(f"_winner.{name}" for name in dependents),
            "variants",
            "row_count",
        )
    )


def rejoin_lookup_table(
    rows: DataFrame, table: DataFrame, determinant: str, dependents: Sequence[str]
) -> DataFrame:
    """Join ``dependents`` from the lookup ``table`` onto ``rows``, keeping the original values as ``own_<column>``.

    ``differs`` flags rows whose values were not preserved by the decomposition.
    """
    aliases = {name: f"own_{name}" for name in dependents}
    differs = any_of(
        ~F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    joined_df = lookup_join(
        rows.withColumnsRenamed(aliases),
        table.select(determinant, *dependents),
        determinant,
    )
    return joined_df.withColumn("differs", differs)
