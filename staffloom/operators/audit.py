"""Build audit records from a change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.functions.text import normalize_keys
from staffloom.operators.changes import DELETE, INSERT, UPDATE
from staffloom.operators.joins import any_of


def build_audit_records(
    change_log: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    *extra_cols: str,
    null_changes: bool = True,
) -> DataFrame:
    """Return one audit record per insert, per delete, and per update that changes any of ``tracked_cols``.

    Each record has ``action``, ``key``, ``old_<column>`` and ``new_<column>`` for each tracked column, and
    ``extra_cols`` from the change log. Text is normalized before comparison. If ``null_changes`` is false,
    transitions to or from null do not count as changes.
    """
    op = F.col("op")
    value_cols = [
        F.when(op != excluded_op, F.col(side)[column]).alias(f"{side}_{column}")
        for column in tracked_cols
        for side, excluded_op in (("old", INSERT), ("new", DELETE))
    ]
    record_key = F.when(op == DELETE, F.col("old")[key]).otherwise(F.col("new")[key])
    audit_df = change_log.select(
        op.alias("action"), record_key.alias(key), *value_cols, *extra_cols
    )
    normalized_pairs = [
        normalize_keys(audit_df, [f"old_{column}", f"new_{column}"])
        for column in tracked_cols
    ]
    has_changed = any_of(
        ~old.eqNullSafe(new) if null_changes else old != new
        for old, new in normalized_pairs
    )
    return audit_df.filter((F.col("action") != UPDATE) | has_changed)
