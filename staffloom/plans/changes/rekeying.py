"""Key updates that cascade through foreign keys, for any tables in an output directory."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from staffloom.operators.changes import Change
from staffloom.operators.referential import (
    Rules,
    rekey_with_actions,
    require_no_new_orphans,
    require_valid_new_keys,
)
from staffloom.plans.bookkeeping import build_updated_summary
from staffloom.sources.checksums import checksum
from staffloom.sources.warehouse import Release, Snapshot, Warehouse


def change_keys(
    warehouse: Warehouse,
    rules: Rules,
    table: str,
    key: str | Sequence[str],
    new_keys: DataFrame,
) -> Snapshot:
    """Apply ``new_keys`` to ``table``, run the referential actions in ``rules``, and publish all changed tables.

    See ``rekey_with_actions`` for the arguments. Nothing is published if the update would create duplicate keys or
    orphaned rows. The operation is idempotent, so a rerun doesn't revert a key swap.
    """
    build = partial(_change_keys, rules=rules, table=table, key=key, new_keys=new_keys)
    return warehouse.publish_once(
        f"change_keys/{table}/{key}/{checksum(new_keys)}", build
    )


def _change_keys(
    release: Release,
    rules: Rules,
    table: str,
    key: str | Sequence[str],
    new_keys: DataFrame,
) -> None:
    require_valid_new_keys(release.read(table), key, new_keys)
    write_and_verify(
        release, rules, rekey_with_actions(release.read, rules, table, key, new_keys)
    )


def write_and_verify(
    release: Release,
    rules: Rules,
    changes: Mapping[str, Change],
    before: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the changed tables, then read them back to verify that no rows were newly orphaned.

    ``before`` provides the previous state of any tables that are not yet in the release.
    """
    previous_tables = {
        table: release.read(table) for table in changes.keys() - (before or {})
    } | dict(before or {})
    tables = {
        table: change.after.select(*previous_tables[table].columns)
        for table, change in changes.items()
    }
    release.write(
        tables
        | (
            build_updated_summary(release, changes["employees"].log)
            if "employees" in changes
            else {}
        )
    )
    require_no_new_orphans(previous_tables, release.read, rules)
