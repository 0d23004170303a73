"""Correlated subqueries as equi-joins: lateral joins to a parameterized report, and null-aware ``NOT IN``."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_keys
from staffloom.operators.joins import join_null_safe, lookup_join
from staffloom.session import run_concurrently
from staffloom.sources.scratch import fits_broadcast, stored

# A correlated subquery: takes one outer column reference per argument and returns the rows for that outer row.
Report = Callable[..., DataFrame]

# A key's null bitmasks are collected to the driver, and this caps their number at 65,536.
MAX_KEY_COLUMNS = 16


def apply_report(
    rows: DataFrame,
    report: Report | str,
    arguments: Sequence[Column | str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Lateral join each row to the rows that ``report`` returns for its ``arguments``, adding the report's columns.

    ``report`` is a function or the name of a SQL table function. A function may filter, join, order and limit, and
    aggregate in a ``select``. It is evaluated once per distinct set of arguments, nulls included, however many rows
    share that set. With ``keep_unmatched``, rows with an empty result are kept, with nulls in the report's columns.

    A report that only uses its unmodified arguments in equality predicates is evaluated before joining the outer rows.
    One that would need a nested loop join is rejected; see ``joined_on`` for how to avoid that.
    """
    arg_columns = [f"_argument_{index}" for index in range(len(arguments))]
    outer_df = rows.select("*", *arguments).toDF(*rows.columns, *arg_columns)
    report_df = _lateral_join(outer_df.select(*arg_columns).distinct(), report)
    if re.search(
        "CartesianProduct|NestedLoopJoin",
        report_df._jdf.queryExecution().sparkPlan().toString(),
    ):
        raise ValueError(
            "The report needs a nested loop. Tie it to an argument with joined_on, or use a range join"
        )
    if duplicate_columns := set(rows.columns) & set(report_df.columns):
        raise ValueError(
            f"The rows and the report both have {', '.join(sorted(duplicate_columns))}"
        )
    how = "left" if keep_unmatched else "inner"
    return lookup_join(
        outer_df, stored(report_df), arg_columns, how, null_safe=True
    ).drop(*arg_columns)


def joined_on(column: Column | str, argument: Column) -> Column:
    """Build a ``column == argument`` predicate that stays inside a report as its join key.

    Use it in a report that limits or aggregates, and also computes with an argument or has a range condition.
    Spark would pull a plain equality up out of such a report, leaving a nested loop join inside it.
    """
    return F.coalesce(column) == argument


def _lateral_join(calls: DataFrame, report: Report | str) -> DataFrame:
    if isinstance(report, str):
        query = f"SELECT * FROM {{calls}}, LATERAL IDENTIFIER(:report)({', '.join(calls.columns)})"
        return calls.sparkSession.sql(query, args={"report": report}, calls=calls)
    arguments = [F.col(name).outer() for name in calls.columns]
    # Unless the report returns its arguments, Spark applies a limit across calls that differ only in a computed argument.
    return calls.lateralJoin(
        report(*arguments).select("*", F.struct(*arguments).alias("_echo"))
    ).drop("_echo")


def not_in(
    rows: DataFrame,
    subquery: DataFrame,
    key: Sequence[str] | Mapping[str, str],
    null_may_match: bool = True,
) -> DataFrame:
    """Return the ``rows`` whose ``key`` definitely differs from every key in ``subquery``, as in SQL's ``NOT IN``.

    ``key`` lists columns of both tables, or maps those of ``rows`` to those of ``subquery``. Two keys definitely differ
    if some column is non-null in both and unequal. Every row is kept if ``subquery`` is empty. If
    ``null_may_match`` is false, a key containing a null matches nothing, as in ``NOT EXISTS``.

    Spark's own ``NOT IN`` broadcasts ``subquery`` regardless of size, and compares all pairs for a composite key.
    Here, keys without nulls go through an ordinary anti join. The remaining rows are compared once per null pattern
    present on the other side, on the columns that are non-null in both patterns, which is also an equi-join.
    """
    column_mapping = (
        dict(key) if isinstance(key, Mapping) else dict(zip(key, key, strict=True))
    )
    if not 0 < len(column_mapping) <= MAX_KEY_COLUMNS:
        raise ValueError(f"A key has 1 to {MAX_KEY_COLUMNS} columns")
    key_columns = [f"_key_{index}" for index in range(len(column_mapping))]
    keyed = rows.withColumns(
        dict(zip(key_columns, normalize_keys(rows, list(column_mapping)), strict=True))
    )
    subquery_keys = subquery.select(
        *normalize_keys(subquery, list(column_mapping.values()))
    ).toDF(*key_columns)
    unmatched = lookup_join(keyed, subquery_keys.distinct(), key_columns, "left_anti")
    if null_may_match:
        unmatched = stored(unmatched)
        possible_matches = _possible_null_matches(
            unmatched.select(*key_columns), subquery_keys
        )
        unmatched = lookup_join(
            unmatched, possible_matches, key_columns, "left_anti", null_safe=True
        )
    return unmatched.select(*rows.columns)


def _possible_null_matches(keys: DataFrame, subquery_keys: DataFrame) -> DataFrame:
    """Return the distinct ``keys`` that might match one of ``subquery_keys`` because of a null on either side."""
    key_columns = keys.columns
    null_mask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(key_columns)
    )
    join_keys = ["_own_nulls", *(f"_shown{name}" for name in key_columns)]

    def explode_null_masks(df: DataFrame) -> Column:
        return F.explode(
            F.lit(df.agg(F.collect_set(null_mask)).first()[0]).cast("array<int>")
        )

    def mask_keys(df: DataFrame, left_mask: Column, right_mask: Column) -> DataFrame:
        combined_mask = F.col("_own_nulls").bitwiseOR(F.col("_other_nulls"))
        masked_keys = (
            F.when(combined_mask.bitwiseAND(2**bit) == 0, F.col(name))
            for bit, name in enumerate(key_columns)
        )
        with_masks = (
            df.withColumn("_own_nulls", left_mask)
            .withColumn("_other_nulls", right_mask)
            .filter(combined_mask != 0)
        )
        return with_masks.withColumns(
            dict(zip(join_keys[1:], masked_keys, strict=True))
        )

    left_masks, right_masks = run_concurrently(
        keys.sparkSession,
        lambda: explode_null_masks(keys),
        lambda: explode_null_masks(subquery_keys),
    )
    probe_df = stored(mask_keys(keys.distinct(), null_mask, right_masks))
    lookup_df = mask_keys(subquery_keys, left_masks, null_mask).select(*join_keys)
    if fits_broadcast(probe_df):
        lookup_df = join_null_safe(
            lookup_df, probe_df.select(*join_keys), join_keys, "left_semi"
        )
    return stored(
        lookup_join(
            probe_df, lookup_df.distinct(), join_keys, "left_semi", null_safe=True
        )
        .select(*key_columns)
        .distinct()
    )
