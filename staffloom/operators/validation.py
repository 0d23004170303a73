"""Data quality validation for full tables and incoming batches.

All row-level rules are evaluated in a single scan. Each cross-row rule adds one join against a lookup table
with at most one row per value, so the join cannot fan out and hot keys can be split. The hot keys of all
rules are detected in a single scan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_keys, text_length
from staffloom.operators.joins import (
    all_of,
    any_of,
    prefilter_for_join,
    lookup_join,
    union_all,
)
from staffloom.operators.rules import (
    Check,
    ForeignKey,
    NotExistsIn,
    Rule,
    RulesBroken,
    Unique,
)
from staffloom.operators.skew import HotKeys
from staffloom.session import run_concurrently
from staffloom.sources.scratch import fits_broadcast, materialize_unless_small

TableReader = Callable[[str], DataFrame]


class _RuleEvaluation(NamedTuple):
    """The input rows with the helper columns the rules need, and a violation predicate for each rule."""

    rows: DataFrame
    breaks: list[tuple[Rule, Column]]

    def by(self, attribute: str) -> dict[str, Column]:
        """Combine the violation predicates with OR for each rule ``name`` or ``kind``, in alphabetical order."""
        values = sorted({getattr(rule, attribute) for rule, _ in self.breaks})
        return {
            value: any_of(
                violated
                for rule, violated in self.breaks
                if getattr(rule, attribute) == value
            )
            for value in values
        }


def with_broken_rules(
    df: DataFrame, rules: Sequence[Rule], key: Sequence[str], read_table: TableReader
) -> DataFrame:
    """Add ``broken_rules``: the sorted, comma-separated names of the rules a row violates, or '' if none.

    ``key`` uniquely identifies a row, and ``read_table`` loads the other tables that the rules reference.
    """
    evaluation = _evaluate_rules(df, rules, key, read_table)
    rule_names = (
        F.when(violated, name) for name, violated in evaluation.by("name").items()
    )
    return evaluation.rows.select(
        *df.columns, F.concat_ws(",", *rule_names).alias("broken_rules")
    )


def find_violations(
    read_table: TableReader,
    rules: Mapping[str, Sequence[Rule]],
    keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return one row per table row and violated rule: ``table_name``, ``rule_name``, ``kind``, ``row_key``."""

    def find_table_violations(table: str) -> DataFrame:
        evaluation = _evaluate_rules(
            read_table(table), rules[table], keys[table], read_table
        )
        rule_kinds = {rule.name: rule.kind for rule in rules[table]}
        predicates = evaluation.by("name")
        violations = [
            F.when(
                violated,
                F.struct(
                    F.lit(name).alias("rule_name"),
                    F.lit(rule_kinds[name]).alias("kind"),
                ),
            )
            for name, violated in predicates.items()
        ]
        row_key = F.concat_ws(":", *keys[table]).alias("row_key")
        return (
            evaluation.rows.filter(any_of(predicates.values()))
            .select(
                F.lit(table).alias("table_name"),
                F.inline(F.array(*violations)),
                row_key,
            )
            .dropna(subset="rule_name")
        )

    return union_all(find_table_violations(table) for table in rules if rules[table])


def build_scorecard(
    read_table: TableReader,
    rules: Mapping[str, Sequence[Rule]],
    keys: Mapping[str, Sequence[str]],
    by: str = "kind",
) -> DataFrame:
    """Count the rules, checked rows and violating rows per table and rule ``kind`` (or ``name``).

    A row that violates several of the rules is counted once. ``trusted`` is true if there are no violating rows.
    """

    def score_table(table: str) -> DataFrame:
        evaluation = _evaluate_rules(
            read_table(table), rules[table], keys[table], read_table
        )
        metrics = [
            F.struct(
                F.lit(value).alias(by),
                F.lit(
                    len(
                        {
                            rule.name
                            for rule in rules[table]
                            if getattr(rule, by) == value
                        }
                    )
                ).alias("rule_count"),
                F.count("*").alias("rows_checked"),
                F.count_if(violated).alias("violating_rows"),
            )
            for value, violated in evaluation.by(by).items()
        ]
        metrics_df = evaluation.rows.agg(F.array(*metrics).alias("lines"))
        return metrics_df.select(F.lit(table).alias("table_name"), F.inline("lines"))

    scorecard_df = union_all(score_table(table) for table in rules if rules[table])
    return scorecard_df.withColumn("trusted", F.col("violating_rows") == 0)


def require_valid(
    df: DataFrame, rules: Sequence[Rule], key: Sequence[str], read_table: TableReader
) -> None:
    """Raise ``RulesBroken`` if ``df`` violates any rules, listing each with its violating row count."""
    if not rules:
        return
    evaluation = _evaluate_rules(df, rules, key, read_table)
    counts_df = evaluation.rows.agg(
        *(
            F.count_if(violated).alias(name)
            for name, violated in evaluation.by("name").items()
        )
    )
    if violations := [
        f"{name} ({count} rows)"
        for name, count in counts_df.first().asDict().items()
        if count
    ]:
        raise RulesBroken(", ".join(violations))


def find_invalid_cells(
    df: DataFrame,
    key: Sequence[str],
    required_columns: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Return one row per cell that is required but null (``missing``) or exceeds its maximum length (``too_long``)."""

    def check_column(column: str) -> Column:
        length = text_length(column)
        is_missing = F.col(column).isNull() & F.lit(column in required_columns)
        problem = F.when(is_missing, "missing").when(
            length > F.lit(max_lengths.get(column)), "too_long"
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            problem.alias("problem"),
            length.alias("value_length"),
        )

    checks = [
        check_column(column)
        for column in dict.fromkeys([*required_columns, *max_lengths])
    ]
    invalid_df = df.filter(any_of(check["problem"].isNotNull() for check in checks))
    return invalid_df.select(*key, F.inline(F.array(*checks))).dropna(subset="problem")


def find_duplicate_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return the normalized values that occur in more than one row, with their ``row_count`` and ``first_key``."""
    normalized_columns = [
        value.alias(name)
        for name, value in zip(columns, normalize_keys(df, columns), strict=True)
    ]
    return (
        df.groupBy(*normalized_columns)
        .agg(F.count("*").alias("row_count"), F.min(key).alias("first_key"))
        .filter(F.col("row_count") > 1)
    )


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the values of a candidate primary key that are duplicated or contain a null (``has_null``).

    ``distinct_rows`` is 1 when all ``row_count`` rows are exact duplicates, which are easy to deduplicate.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("has_null", any_of(F.col(name).isNull() for name in key))
        .filter((F.col("row_count") > 1) | F.col("has_null"))
    )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], key: Sequence[str], read_table: TableReader
) -> _RuleEvaluation:
    join_keys_by_rule = {
        rule_index: {
            f"_value{rule_index}_{i}": value
            for i, value in enumerate(normalize_keys(df, list(rule.columns)))
        }
        for rule_index, rule in enumerate(rules)
        if not isinstance(rule, Check)
    }
    normalized_df = df.withColumns(
        {
            name: value
            for join_keys in join_keys_by_rule.values()
            for name, value in join_keys.items()
        }
    )
    hot_keys = HotKeys(normalized_df, *join_keys_by_rule.values())

    def build_check(rule_index: int) -> tuple[DataFrame, Column]:
        rule = rules[rule_index]
        join_columns = list(join_keys_by_rule[rule_index])
        marker_column = f"_rule{rule_index}"
        if isinstance(rule, Unique):
            return _build_unique_check(
                rule, normalized_df, join_columns, key, marker_column
            )
        return _build_cross_table_check(
            rule, normalized_df.select(*join_columns), read_table, marker_column
        )

    joined_df = df
    predicates = [
        (rule, F.expr(f"({rule.condition}) IS FALSE"))
        for rule in rules
        if isinstance(rule, Check)
    ]
    checks = run_concurrently(
        df.sparkSession,
        *(partial(build_check, rule_index) for rule_index in join_keys_by_rule),
    )
    for (rule_index, join_keys), (lookup_df, violated) in zip(
        join_keys_by_rule.items(), checks, strict=True
    ):
        keyed_df = joined_df.withColumns(join_keys)
        null_safe = isinstance(rules[rule_index], Unique)
        joined_df = lookup_join(
            keyed_df, lookup_df, list(join_keys), null_safe=null_safe, origin=hot_keys
        ).drop(*join_keys)
        predicates.append((rules[rule_index], violated))
    return _RuleEvaluation(joined_df, predicates)


def _build_unique_check(
    rule: Unique,
    df: DataFrame,
    join_columns: list[str],
    key: Sequence[str],
    marker_column: str,
) -> tuple[DataFrame, Column]:
    """Return a lookup of duplicate values with ``marker_column`` set, and the post-join violation predicate."""
    row_key = F.col(key[0]) if len(key) == 1 else F.struct(*key)
    marker_value = (
        {"lowest": F.min, "highest": F.max}[rule.spare](row_key)
        if rule.spare
        else F.lit(True)
    )
    counts_df = (
        df.filter(rule.where)
        .groupBy(*join_columns)
        .agg(marker_value.alias(marker_column), F.count("*").alias("_rows"))
    )
    duplicates_df = materialize_unless_small(
        counts_df.filter(F.col("_rows") > 1).drop("_rows")
    )
    violated = F.expr(f"({rule.where}) IS TRUE") & F.col(marker_column).isNotNull()
    return duplicates_df, (
        violated & (F.col(marker_column) != row_key) if rule.spare else violated
    )


def _build_cross_table_check(
    rule: ForeignKey | NotExistsIn,
    keys_df: DataFrame,
    read_table: TableReader,
    marker_column: str,
) -> tuple[DataFrame, Column]:
    """Return a lookup of distinct keys with ``marker_column`` set, and the post-join violation predicate.

    The lookup holds the referenced table's keys if they can be broadcast. Otherwise the distinct keys of both sides
    are compared first, and the rows are joined only to the violating keys, which are usually few.
    """
    is_foreign_key = isinstance(rule, ForeignKey)
    join_columns = keys_df.columns
    ref_df = read_table(rule.parent if is_foreign_key else rule.table)
    ref_keys_df = prefilter_for_join(
        keys_df,
        ref_df.select(*normalize_keys(ref_df, list(rule.columns.values()))).toDF(
            *join_columns
        ),
        join_columns,
    )
    if not is_foreign_key or "string" in dict(ref_keys_df.dtypes).values():
        ref_keys_df = ref_keys_df.distinct()
    is_matched = F.col(marker_column).isNotNull()
    if fits_broadcast(ref_keys_df):
        all_non_null = all_of(F.col(column).isNotNull() for column in rule.columns)
        return ref_keys_df.withColumn(marker_column, F.lit(True)), (
            all_non_null & ~is_matched if is_foreign_key else is_matched
        )
    violating_keys_df = (
        keys_df.dropna()
        .distinct()
        .join(ref_keys_df, join_columns, "left_anti" if is_foreign_key else "left_semi")
    )
    return (
        materialize_unless_small(violating_keys_df).withColumn(
            marker_column, F.lit(True)
        ),
        is_matched,
    )
