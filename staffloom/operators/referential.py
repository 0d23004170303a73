"""Referential actions: propagate deletes and key updates from parent rows to the rows that reference them."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.changes import (
    DELETE,
    Change,
    delete_where,
    build_change_log,
    before_images,
    update_where,
)
from staffloom.operators.joins import all_of, any_of, lookup_join, union_all
from staffloom.operators.rules import (
    ReferentialAction,
    ForeignKey,
    NotExistsIn,
    Rule,
    RulesBroken,
    Unique,
    required,
)
from staffloom.operators.validation import TableReader, require_valid
from staffloom.sources.scratch import materialize_unless_small, stored

Rules = Mapping[str, Sequence[Rule]]

_NEW = "_new"


def foreign_keys(rules: Rules) -> list[tuple[str, ForeignKey]]:
    """Return every foreign key as a (table name, foreign key) pair."""
    return [
        (table, rule)
        for table, table_rules in rules.items()
        for rule in table_rules
        if isinstance(rule, ForeignKey)
    ]


def foreign_keys_to(parent: str, rules: Rules) -> Iterator[tuple[str, ForeignKey]]:
    """Yield a (table name, foreign key) pair for each foreign key that references ``parent``."""
    return ((table, fk) for table, fk in foreign_keys(rules) if fk.parent == parent)


def get_referencing_rows(
    child_df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return the rows of ``child_df`` that reference a row of ``parent_df``."""
    return lookup_join(
        child_df, _as_child_keys(parent_df, fk), list(fk.columns), "left_semi"
    ).select(*child_df.columns)


def delete_with_actions(
    tables: TableReader, rules: Rules, table: str, keys: DataFrame
) -> dict[str, Change]:
    """Delete the rows of ``table`` that match ``keys`` and apply each foreign key's ``on_delete`` action.

    Cascades run to any depth, parents before children. Returns a change for each affected table.
    Raises ``RulesBroken`` if, in the final state, a row would still reference a deleted row or
    a default value would have no parent row.
    """
    state = _WorkingTables(tables)
    rows = tables(table)
    deleted_by_table = {
        table: stored(
            rows.join(materialize_unless_small(keys), keys.columns, "left_semi")
        )
    }
    remaining = rows.join(deleted_by_table[table], keys.columns, "left_anti").select(
        *rows.columns
    )
    state.add(
        table,
        Change(
            remaining, build_change_log(DELETE, deleted_by_table[table], rows.columns)
        ),
    )
    for parent in _cascade_order(table, rules):
        for child, fk in foreign_keys_to(parent, rules):
            if parent not in deleted_by_table:
                deleted_by_table[parent] = stored(
                    before_images(
                        state.changes[parent].log.filter(F.col("op") == DELETE)
                    )
                )
            deleted_keys = _as_child_keys(deleted_by_table[parent], fk)
            if fk.on_delete == ReferentialAction.CASCADE:
                state.add(child, _delete_matching(state.read(child), deleted_keys))
            elif fk.on_delete != ReferentialAction.NO_ACTION:
                state.add(
                    child,
                    _reset_foreign_key(
                        state.read(child), fk, fk.on_delete, deleted_keys
                    ),
                )
    for parent, deleted in deleted_by_table.items():
        for child, fk in foreign_keys_to(parent, rules):
            _require_referential_integrity(state, child, fk, fk.on_delete, deleted)
    return state.changes


def rekey_with_actions(
    tables: TableReader,
    rules: Rules,
    table: str,
    key: str | Sequence[str],
    new_keys: DataFrame,
) -> dict[str, Change]:
    """Update keys of ``table`` simultaneously and apply each foreign key's ``on_update`` action.

    ``new_keys`` has one row per changed ``key`` with its ``new_key``, which is a struct when ``key`` is a list of columns.
    The keys must remain unique. Where a foreign key is itself part of a referenced key, the update cascades to any
    depth, and only the changed keys are propagated. Rows are matched on their original values, so keys can be
    swapped, and a table reached through several cascade paths is still updated only once.

    Returns a change for each affected table. Raises ``RulesBroken`` if a ``NO_ACTION`` foreign key
    references a changed key, or a default value would have no parent row.
    """
    mappings_by_table = {table: [_to_key_mapping(key, new_keys)]}
    pending_checks = []
    for child, fk in _update_order(
        table, _to_key_mapping(key, new_keys).columns, rules
    ):
        mapping = stored(
            _key_mapping_from_log(
                _apply_key_mappings(
                    tables(fk.parent), mappings_by_table[fk.parent]
                ).log,
                fk,
            )
        )
        pending_checks.append(
            (child, fk, mapping.select(*fk.columns).toDF(*fk.columns.values()))
        )
        if fk.on_update in (ReferentialAction.SET_NULL, ReferentialAction.SET_DEFAULT):
            value = F.lit(
                fk.default if fk.on_update == ReferentialAction.SET_DEFAULT else None
            )
            mapping = mapping.withColumn(
                _NEW, F.struct(*(value.alias(name) for name in fk.columns))
            )
        if fk.on_update != ReferentialAction.NO_ACTION:
            mappings_by_table.setdefault(child, []).append(mapping)
    state = _WorkingTables(tables)
    for affected_table, mappings in mappings_by_table.items():
        state.add(affected_table, _apply_key_mappings(tables(affected_table), mappings))
    for child, fk, old_keys in pending_checks:
        _require_referential_integrity(state, child, fk, fk.on_update, old_keys)
    return state.changes


def require_valid_new_keys(
    rows: DataFrame, key: str | Sequence[str], new_keys: DataFrame
) -> None:
    """Raise ``RulesBroken`` if ``new_keys`` changes a key twice or produces a null or duplicate key."""
    mapping = _to_key_mapping(key, new_keys)
    columns = mapping.drop(_NEW).columns
    new_key_columns = {f"{_NEW}_{name}": name for name in columns}
    checks = [
        Unique("changed_twice", columns),
        required("null_key", *new_key_columns),
        Unique("given_twice", list(new_key_columns)),
        NotExistsIn("key_in_use", "unchanged", new_key_columns),
    ]
    flattened = mapping.select(
        *columns,
        *(F.col(_NEW)[name].alias(alias) for alias, name in new_key_columns.items()),
    )
    require_valid(
        flattened, checks, columns, lambda _: rows.join(mapping, columns, "left_anti")
    )


def require_no_new_orphans(
    before: Mapping[str, DataFrame], tables: TableReader, rules: Rules
) -> None:
    """Raise ``RulesBroken`` if a row of ``tables`` has become an orphan.

    ``before`` holds the previous state of the changed tables. Existing orphans are allowed, and one that
    happens to match a new parent key does not offset a new orphan.
    """

    def count_new_orphans(child: str, fk: ForeignKey) -> DataFrame:
        columns = list(fk.columns)
        parent_keys = _as_child_keys(tables(fk.parent), fk)

        def count_orphans(
            rows: DataFrame, known_keys: DataFrame, sign: int
        ) -> DataFrame:
            counts = (
                rows.select(*columns)
                .dropna()
                .groupBy(*columns)
                .agg((F.count("*") * sign).alias("_rows"))
            )
            return counts.join(known_keys, columns, "left_anti")

        all_keys = (
            parent_keys.union(_as_child_keys(before[fk.parent], fk))
            if fk.parent in before
            else parent_keys
        )
        deltas = count_orphans(tables(child), parent_keys, 1).union(
            count_orphans(before.get(child, tables(child)), all_keys, -1)
        )
        return deltas.agg(
            F.lit(f"{child}.{fk.name}").alias("rule"), F.sum("_rows").alias("rows")
        )

    fks = foreign_keys(rules)
    orphan_counts = [
        count_new_orphans(child, fk)
        for child, fk in fks
        if child in before or fk.parent in before
    ]
    if (
        violations := orphan_counts
        and union_all(orphan_counts).filter(F.col("rows") > 0).collect()
    ):
        raise RulesBroken(
            ", ".join(f"{rule} ({count} new orphans)" for rule, count in violations)
        )


class _WorkingTables:
    """A view of the tables with the changes so far applied."""

    def __init__(self, tables: TableReader):
        self._tables = tables
        self.changes: dict[str, Change] = {}

    def read(self, table: str) -> DataFrame:
        return (
            self.changes[table].after if table in self.changes else self._tables(table)
        )

    def add(self, table: str, change: Change) -> None:
        self.changes[table] = (
            self.changes[table].then(change) if table in self.changes else change
        )


def _as_child_keys(parent_df: DataFrame, fk: ForeignKey) -> DataFrame:
    return parent_df.select(*fk.columns.values()).toDF(*fk.columns)


def _cascade_order(table: str, rules: Rules) -> list[str]:
    """Return ``table`` and the tables its deletes cascade to, parents first. A cycle raises an error."""
    parents_of: dict[str, set[str]] = {table: set()}
    pending = [table]
    while pending:
        parent = pending.pop()
        for child, fk in foreign_keys_to(parent, rules):
            if fk.on_delete == ReferentialAction.CASCADE:
                if child not in parents_of:
                    pending.append(child)
                parents_of.setdefault(child, set()).add(parent)
    return list(TopologicalSorter(parents_of).static_order())


def _flag_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return lookup_join(rows, keys.withColumn("_hit", F.lit(True)), keys.columns)


def _delete_matching(rows: DataFrame, keys: DataFrame) -> Change:
    return delete_where(_flag_matches(rows, keys), F.col("_hit"), rows.columns)


def _reset_foreign_key(
    rows: DataFrame, fk: ForeignKey, action: ReferentialAction, keys: DataFrame
) -> Change:
    value = F.lit(fk.default if action == ReferentialAction.SET_DEFAULT else None)
    return update_where(
        _flag_matches(rows, keys),
        F.col("_hit"),
        dict.fromkeys(fk.columns, value),
        rows.columns,
    )


def _update_order(
    table: str, key: Sequence[str], rules: Rules
) -> list[tuple[str, ForeignKey]]:
    """Return the foreign keys affected by updating ``key``, each after those that change the columns it references.

    A table may reference itself, but a cycle of keys that update one another raises an error.
    """
    fks = foreign_keys(rules)

    def find_referencing_fks(parent: str, columns: Iterable[str]) -> set[int]:
        candidates = (index for index, (_, fk) in enumerate(fks) if fk.parent == parent)
        return {
            index
            for index in candidates
            if not set(columns).isdisjoint(fks[index][1].columns.values())
        }

    dependencies: dict[int, set[int]] = {
        index: set() for index in find_referencing_fks(table, key)
    }
    pending = list(dependencies)
    while pending:
        child, fk = fks[upstream := pending.pop()]
        if fk.on_update != ReferentialAction.NO_ACTION:
            for index in find_referencing_fks(child, fk.columns) - {upstream}:
                if index not in dependencies:
                    pending.append(index)
                dependencies.setdefault(index, set()).add(upstream)
    return [fks[index] for index in TopologicalSorter(dependencies).static_order()]


def _to_key_mapping(key: str | Sequence[str], new_keys: DataFrame) -> DataFrame:
    """Convert ``new_keys`` to a key mapping: the old key columns plus a struct of their new values."""
    if isinstance(key, str):
        return new_keys.select(key, F.struct(F.col("new_key").alias(key)).alias(_NEW))
    return new_keys.select(*key, F.col("new_key").alias(_NEW))


def _key_mapping_from_log(log: DataFrame, fk: ForeignKey) -> DataFrame:
    """Derive the key mapping for the columns of ``fk`` from the parent's change ``log``."""

    def extract_key(image: str) -> Column:
        return F.struct(
            *(
                F.col(image)[parent_col].alias(child_col)
                for child_col, parent_col in fk.columns.items()
            )
        )

    keys = log.select(extract_key("old").alias("old"), extract_key("new").alias(_NEW))
    return keys.filter(F.col("old") != F.col(_NEW)).distinct().select("old.*", _NEW)


def _apply_key_mappings(rows: DataFrame, mappings: Sequence[DataFrame]) -> Change:
    """Apply all ``mappings`` to the original values of ``rows``. If two set the same column, the first takes precedence."""
    joined, values, matches = rows, {}, []
    for index, mapping in reversed(list(enumerate(mappings))):
        columns, new_key = mapping.drop(_NEW).columns, F.col(f"{_NEW}_{index}")
        joined = lookup_join(
            joined,
            mapping.withColumnRenamed(_NEW, f"{_NEW}_{index}"),
            columns,
            origin=rows,
        )
        matches.append(new_key.isNotNull())
        values |= {
            name: F.when(matches[-1], new_key[name]).otherwise(
                values.get(name, F.col(name))
            )
            for name in columns
        }
    return update_where(joined, any_of(matches), values, rows.columns)


def _require_referential_integrity(
    state: _WorkingTables,
    child: str,
    fk: ForeignKey,
    action: ReferentialAction,
    old_keys: DataFrame,
) -> None:
    if action == ReferentialAction.NO_ACTION:
        child_keys = state.read(child).select(*fk.columns).distinct()
        if not get_referencing_rows(child_keys, fk, old_keys).isEmpty():
            raise RulesBroken(
                f"{child}.{fk.name}: rows still refer to the changed rows of {fk.parent}"
            )
    elif action == ReferentialAction.SET_DEFAULT and fk.default is not None:
        is_default = all_of(
            F.col(column) == fk.default for column in fk.columns.values()
        )
        if state.read(fk.parent).filter(is_default).isEmpty():
            raise RulesBroken(
                f"{child}.{fk.name}: {fk.parent} would lack the default {fk.default!r}"
            )
