"""Grouped counts and sums that are materialized once and then maintained incrementally from change logs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.operators.changes import DELETE, INSERT
from staffloom.operators.joins import any_of


@dataclass(frozen=True)
class Summary:
    """An aggregation grouped by ``keys``: a ``row_count``, ``sums`` of columns and ``counts`` of SQL conditions.

    ``row_count`` and the keys of the two mappings name the output columns. The materialized summary also counts
    the non-null values in each sum, which is needed to distinguish a sum of 0 from a sum of no values.
    """

    keys: Sequence[str]
    row_count: str
    sums: Mapping[str, str] = field(default_factory=dict)
    counts: Mapping[str, str] = field(default_factory=dict)

    def build(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` into the summary to materialize."""
        return self._net(rows.withColumn("_sign", F.lit(1)))

    def refresh(self, summary: DataFrame, log: DataFrame) -> DataFrame:
        """Apply the changes in ``log`` to the materialized ``summary``, preserving its column types.

        Changes commute, so their order and batching don't matter. To guarantee this, a group is dropped only when
        all its aggregates are 0: with out-of-order changes, its row count alone may temporarily be 0.
        """
        op = F.col("op")
        signed_images = F.array(
            F.when(op != INSERT, F.col("old").withField("_sign", F.lit(-1))),
            F.when(op != DELETE, F.col("new").withField("_sign", F.lit(1))),
        )
        delta = self._net(log.select(F.inline(signed_images)).dropna(subset="_sign"))
        aggregate_columns = [
            column for column in summary.schema if column.name not in self.keys
        ]
        return (
            summary.unionByName(delta)
            .groupBy(*self.keys)
            .agg(
                *(
                    F.sum(column.name).cast(column.dataType).alias(column.name)
                    for column in aggregate_columns
                )
            )
            .filter(any_of(F.col(column.name) != 0 for column in aggregate_columns))
        )

    def report(self, summary: DataFrame) -> DataFrame:
        """Return the non-empty groups of the materialized ``summary``, with null for a sum of no values."""
        sums = (
            F.when(F.col(f"{name}_values") != 0, F.col(name)).alias(name)
            for name in self.sums
        )
        return summary.filter(F.col(self.row_count) != 0).select(
            *self.keys, self.row_count, *sums, *self.counts
        )

    def _net(self, signed_rows: DataFrame) -> DataFrame:
        sign = F.col("_sign")
        terms = {self.row_count: sign}
        for name, column in self.sums.items():
            terms[name] = F.when(sign > 0, F.col(column)).otherwise(-F.col(column))
            terms[f"{name}_values"] = F.when(F.col(column).isNotNull(), sign)
        terms |= {
            name: F.when(F.expr(condition), sign)
            for name, condition in self.counts.items()
        }
        totals = signed_rows.groupBy(*self.keys).agg(
            *(F.sum(term).alias(name) for name, term in terms.items())
        )
        return totals.fillna(0, subset=list(terms))
