"""Column defaults and schema migration: adding, casting and dropping columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MARKER = "DEFAULT"


def fill_defaults(
    rows: DataFrame,
    *defaults: Mapping[str, Column],
    parsed: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply defaults to columns missing from ``rows`` and to values that are exactly the string ``DEFAULT``.

    Nulls are preserved. If several ``defaults`` define a column, the last takes precedence. ``parsed``
    gives the typed expression for a column that arrives as a string, used for values other than ``DEFAULT``.
    """
    column_exprs = dict(parsed or {})
    dtypes = dict(rows.dtypes)
    for column, default in {
        name: value for layer in defaults for name, value in layer.items()
    }.items():
        if column not in dtypes:
            column_exprs[column] = default
        elif dtypes[column] == "string":
            input_value = column_exprs.get(column, F.col(column))
            column_exprs[column] = F.when(
                F.col(column) == DEFAULT_MARKER, default
            ).otherwise(input_value)
    return rows.withColumns(column_exprs)


class Migration(NamedTuple):
    """The migrated table (``rows``), and the keys and original values of rows with a failed cast (``misfits``)."""

    rows: DataFrame
    misfits: DataFrame


def migrate_schema(
    table: DataFrame,
    key: Sequence[str],
    add: Mapping[str, Column] | None = None,
    retype: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> Migration:
    """Add and backfill columns, change types and drop columns, in one pass.

    A value that cannot be cast to its new type becomes null and is flagged in ``<column>_misfit``.
    """
    casts = {
        column: F.col(column).try_cast(data_type)
        for column, data_type in (retype or {}).items()
    }
    flags = {
        f"{column}_misfit": F.col(column).isNotNull() & value.isNull()
        for column, value in casts.items()
    }
    cast_failures = table.filter(
        F.array_contains(F.array(F.lit(False), *flags.values()), True)
    ).select(*key, *casts)
    return Migration(
        table.withColumns({**casts, **(add or {}), **flags}).drop(*drop), cast_failures
    )
