"""Bulk inserts, updates and deletes with change data capture (CDC).

Every change includes a change log with one row per affected row: ``op`` (INSERT, UPDATE or DELETE) and the row
image structs ``old`` and ``new``. ``old`` is undefined for an INSERT and ``new`` is undefined for a DELETE. Change
feeds are converted to the same schema, so audit trails and summaries can consume either source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staffloom.operators.joins import any_of, prefilter_for_join, lookup_join
from staffloom.operators.ordering import top_per_group
from staffloom.operators.rules import RulesBroken

INSERT, UPDATE, DELETE = OPS = ("INSERT", "UPDATE", "DELETE")

_MAX_ID_BLOCKS = 128


@dataclass(frozen=True)
class Change:
    """The table state ``after`` a change and the ``log`` of affected rows. Both are evaluated lazily.

    A plain delete also sets ``marked``: all rows, with ``op`` set on the deleted ones, so that retained and
    deleted rows can be written in one pass.
    """

    after: DataFrame
    log: DataFrame
    marked: DataFrame | None = None

    @property
    def inserted(self) -> DataFrame:
        """The after images of inserted and updated rows."""
        return after_images(self.log)

    @property
    def deleted(self) -> DataFrame:
        """The before images of updated and deleted rows."""
        return before_images(self.log)

    def then(self, next_change: "Change") -> "Change":
        """Combine this change with ``next_change``, which was applied to its result."""
        return Change(next_change.after, self.log.unionByName(next_change.log))


def after_images(log: DataFrame) -> DataFrame:
    """Return the new row values for the inserts and updates in a change log."""
    return log.filter(F.col("op") != DELETE).select("new.*")


def before_images(log: DataFrame) -> DataFrame:
    """Return the old row values for the updates and deletes in a change log."""
    return log.filter(F.col("op") != INSERT).select("old.*")


def undone(log: DataFrame) -> DataFrame:
    """Return the inverse change log, which rolls back ``log``."""
    op = F.col("op")
    inverse_op = F.when(op == INSERT, DELETE).when(op == DELETE, INSERT).otherwise(op)
    return log.withColumns({"op": inverse_op, "old": F.col("new"), "new": F.col("old")})


def build_change_log(
    op: str, df: DataFrame, columns: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Build the change log for inserting or deleting the rows of ``df``, with ``extra_cols`` as top-level columns."""
    image = F.struct(*columns)
    return df.select(
        F.lit(op).alias("op"), image.alias("old"), image.alias("new"), *extra_cols
    )


def insert_rows(table: DataFrame, source_df: DataFrame, *extra_cols: str) -> Change:
    """Insert ``source_df``, cast to the table's schema. Missing columns are filled with null.

    Source columns that are not in the table are dropped, but ``extra_cols`` are included in the change log.
    """
    typed_df = source_df.to(
        StructType([*table.schema, *source_df.select(*extra_cols).schema]).toNullable()
    )
    return Change(
        table.unionByName(typed_df.drop(*extra_cols)),
        build_change_log(INSERT, typed_df, table.columns, *extra_cols),
    )


def delete_where(
    table: DataFrame, condition: Column, columns: Sequence[str] | None = None
) -> Change:
    """Delete the rows where ``condition`` is true. Rows where it is null are retained.

    Pass the table's original ``columns`` if others were joined in to evaluate the condition.
    """
    columns = columns or table.columns
    retained_df = table.filter(~condition.eqNullSafe(True)).select(*columns)
    marked_df = table.select(*columns, F.when(condition, DELETE).alias("op"))
    return Change(
        retained_df,
        build_change_log(DELETE, table.filter(condition), columns),
        marked_df,
    )


def update_where(
    table: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    columns: Sequence[str] | None = None,
) -> Change:
    """Update the rows where ``condition`` is true. Assignments read the old values and preserve column types.

    Pass the table's original ``columns`` if others were joined in to evaluate the assignments.
    """
    columns = columns or table.columns
    if unknown_cols := set(assignments) - set(columns):
        raise ValueError(f"No such column: {', '.join(sorted(unknown_cols))}")

    def apply_assignment(name: str) -> Column:
        value = assignments[name].cast(table.schema[name].dataType)
        return F.when(condition, value).otherwise(F.col(name)).alias(name)

    updated_cols = [
        apply_assignment(name) if name in assignments else name for name in columns
    ]
    log = table.filter(condition).select(
        F.lit(UPDATE).alias("op"),
        F.struct(*columns).alias("old"),
        F.struct(*updated_cols).alias("new"),
    )
    return Change(table.select(*updated_cols), log)


def update_from(
    table: DataFrame, source_df: DataFrame, key: str, columns: Sequence[str]
) -> Change:
    """Update ``columns`` from the ``source_df`` row with the same ``key``. Source nulls overwrite existing values."""
    if not source_df.groupBy(key).count().filter(F.col("count") > 1).dropna().isEmpty():
        raise ValueError(
            f"The source has several rows for one {key}, so the update would be ambiguous"
        )
    joined_df = table.join(
        source_df.select(key, F.struct(*columns).alias("_source")), key, "left"
    )
    assignments = {name: F.col("_source")[name] for name in columns}
    return update_where(
        joined_df, F.col("_source").isNotNull(), assignments, table.columns
    )


class StagedResult(NamedTuple):
    """The combined change from successful stages, each stage's outcome, and the error message if one failed."""

    change: Change
    outcomes: list[Literal["kept", "undone", "skipped"]]
    failure: str | None


def apply_in_stages(
    table: DataFrame, stages: Sequence[Callable[[DataFrame], Change]]
) -> StagedResult:
    """Apply stages in order, stopping at the first failure and keeping the last valid state.

    Each stage receives the previous stage's output and raises ``RulesBroken`` to roll back its change.
    """
    committed = insert_rows(table, table.limit(0))
    for index, stage in enumerate(stages):
        try:
            committed = committed.then(stage(committed.after))
        except RulesBroken as exc:
            return StagedResult(
                committed,
                ["kept"] * index + ["undone"] + ["skipped"] * (len(stages) - index - 1),
                str(exc),
            )
    return StagedResult(committed, ["kept"] * len(stages), None)


def feed_to_change_log(
    feed: DataFrame, key: str, columns: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Convert a change feed with flat ``old_<column>`` and ``new_<column>`` columns to a change log.

    Rows whose op is not INSERT, UPDATE or DELETE are dropped. ``key`` is a top-level column, and is also
    included in the row images if it is listed in ``columns``.
    """

    def build_image(side: str) -> Column:
        fields = (
            name if name == key else f"{side}_{name} AS {name}" for name in columns
        )
        return F.expr(f"struct({', '.join(fields)})").alias(side)

    return feed.filter(F.col("op").isin(*OPS)).select(
        "op", build_image("old"), build_image("new"), key, *extra_cols
    )


def get_latest_changes(
    log: DataFrame, key: str, sequence_col: str, applied: DataFrame | None = None
) -> DataFrame:
    """Return the latest change per key by ``sequence_col``, if it is newer than those already ``applied``."""
    return filter_newer_changes(
        top_per_group(log, [key], [F.desc(sequence_col)]),
        key,
        sequence_col,
        applied,
        origin=log,
    )


def filter_newer_changes(
    log: DataFrame,
    key: str,
    sequence_col: str,
    applied: DataFrame | None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Keep changes whose ``sequence_col`` exceeds the highest already ``applied`` for their ``key``, including deletes.

    This prevents late or duplicate deliveries from overwriting a row or restoring a deleted one. ``origin`` is a
    DataFrame that contains the keys of ``log`` and is cheaper to compute.
    """
    if applied is None:
        return log
    origin = log if origin is None else origin
    relevant_applied = prefilter_for_join(
        origin, applied.select(key, sequence_col).dropna(), [key]
    )
    high_water_marks = relevant_applied.groupBy(key).agg(
        F.max(sequence_col).alias("_applied")
    )
    is_stale = (F.col(sequence_col) <= F.col("_applied")).eqNullSafe(True)
    return (
        lookup_join(log, high_water_marks, key, origin=origin)
        .filter(~is_stale)
        .select(*log.columns)
    )


def upsert(table: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``source_df`` into ``table``, replacing rows that match on ``key`` and inserting the rest."""
    return (
        table.join(source_df.select(key), key, "left_anti")
        .unionByName(source_df)
        .select(*table.columns)
    )


def apply_change_log(table: DataFrame, log: DataFrame, key: str) -> Change:
    """Apply a change log with one change per ``key``. Both INSERT and UPDATE are treated as upserts.

    The table is joined only to the changed keys, which avoids shuffling it as long as they fit in a broadcast.
    """
    unchanged_df = table.join(log.select(key), key, "left_anti")
    return Change(
        unchanged_df.unionByName(after_images(log)).select(*table.columns), log
    )


def resolve_upserts(table: DataFrame, writes: DataFrame, key: str) -> DataFrame:
    """Resolve upserts and deletes, one per ``key``, against ``table`` and return the effective change log."""
    is_delete = F.col("op") == DELETE
    row_exists = F.col("old").isNotNull()
    op = F.when(is_delete, DELETE).when(row_exists, UPDATE).otherwise(INSERT)
    return (
        _with_current_row(table, writes, key)
        .filter(row_exists | ~is_delete)
        .withColumn("op", op)
    )


def _with_current_row(table: DataFrame, writes: DataFrame, key: str) -> DataFrame:
    current_df = prefilter_for_join(writes, table, [key]).select(
        key, F.struct(*table.columns).alias("old")
    )
    return writes.drop("old").join(current_df, key, "left")


def resolve_view_writes(
    table: DataFrame, writes: DataFrame, key: str, writable_cols: Sequence[str]
) -> DataFrame:
    """Translate writes to a view, one per ``key``, into a change log for its base ``table``.

    An UPDATE sets only ``writable_cols``. Updates and deletes of missing rows and inserts of existing rows
    are ignored. ``old`` is replaced with the stored row, regardless of the value supplied by the write.
    """
    updated_image = F.struct(
        *(
            f"{'new' if name in writable_cols else 'old'}.{name}"
            for name in table.columns
        )
    )
    return (
        _with_current_row(table, writes, key)
        .filter((F.col("op") == INSERT) == F.col("old").isNull())
        .withColumn(
            "new", F.when(F.col("op") == UPDATE, updated_image).otherwise(F.col("new"))
        )
    )


def differing_columns(left: Column, right: Column, columns: Sequence[str]) -> Column:
    """Return the names of the ``columns`` that differ between two row images, sorted and comma-separated."""
    return F.concat_ws(
        ",",
        *(
            F.when(~left[name].eqNullSafe(right[name]), name)
            for name in sorted(columns)
        ),
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, key: str) -> Change:
    """Compute the change between two snapshots using exact value comparison.

    The change log also includes ``key`` and, for updates, ``changed_columns``.
    """
    image = F.struct(*old_df.columns)
    before, after = F.col("old"), F.col("new")
    op = F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    changed_columns = F.when(
        op == UPDATE, differing_columns(before, after, old_df.columns)
    )
    log = (
        old_df.select(key, image.alias("old"))
        .join(new_df.select(key, image.alias("new")), key, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            op.alias("op"), "old", "new", key, changed_columns.alias("changed_columns")
        )
    )
    return Change(new_df, log)


def exclude_seen_ids(
    df: DataFrame, id_column: str, seen_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Drop rows whose key (``id_column`` plus ``extra_keys``) appears in ``seen_df``, with no lookback limit.

    Only the ID blocks present in ``df`` are read. IDs increase over time, so Parquet data skipping prunes most
    of a long history, and a late-arriving row adds only its own block to the scan.
    """
    for bits in range(12, 61, 6):
        block_bounds = df.groupBy(F.shiftright(id_column, bits)).agg(
            F.min(id_column), F.max(id_column)
        )
        if len(blocks := block_bounds.take(_MAX_ID_BLOCKS + 1)) <= _MAX_ID_BLOCKS:
            break
    range_filter = any_of(
        [
            F.lit(False),
            *(F.col(id_column).between(min_id, max_id) for _, min_id, max_id in blocks),
        ]
    )
    join_keys = [id_column, *extra_keys]
    candidates_df = prefilter_for_join(
        df, seen_df.select(*join_keys).filter(range_filter), join_keys
    )
    return lookup_join(df, candidates_df, join_keys, "left_anti").select(*df.columns)


def deduplicate_deliveries(
    deliveries: DataFrame, id_column: str, seen_df: DataFrame | None
) -> DataFrame:
    """Deduplicate ``deliveries`` and drop IDs already in ``seen_df``. Rows sharing an ID must be exact duplicates."""
    return (
        deliveries
        if seen_df is None
        else exclude_seen_ids(deliveries, id_column, seen_df)
    ).distinct()
