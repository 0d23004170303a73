"""Declarative integrity constraints, checked by ``validation`` and used for referential actions by ``referential``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from typing import Literal


class RulesBroken(ValueError):
    """Raised when a change is rejected because its result would violate a constraint."""


class ReferentialAction(StrEnum):
    """The action applied to child rows when their parent row is deleted or its key is updated."""

    NO_ACTION = "no_action"
    CASCADE = "cascade"
    SET_NULL = "set_null"
    SET_DEFAULT = "set_default"


@dataclass(frozen=True)
class Check:
    """A row-level SQL ``condition``. Only false is a violation, so a condition that evaluates to null passes."""

    name: str
    condition: str
    kind: str = "check"


@dataclass(frozen=True)
class Unique:
    """Requires ``columns`` to be unique among the rows matching the SQL condition ``where``. Nulls compare equal.

    All rows with a duplicated value violate the rule, unless ``spare`` exempts the one with the lowest or the
    highest row key.
    """

    name: str
    columns: Sequence[str]
    where: str = "true"
    spare: Literal["lowest", "highest"] | None = None
    kind: str = "unique"


@dataclass(frozen=True)
class NotExistsIn:
    """Requires the values in ``columns`` to be absent from the mapped columns of the stored ``table``. Nulls pass."""

    name: str
    table: str
    columns: Mapping[str, str]
    kind: str = "unique"


@dataclass(frozen=True)
class ForeignKey:
    """Requires ``columns``, mapped to a unique key of the ``parent`` table, to match a parent row or contain a null."""

    name: str
    parent: str
    columns: Mapping[str, str]
    on_delete: ReferentialAction = ReferentialAction.NO_ACTION
    on_update: ReferentialAction = ReferentialAction.NO_ACTION
    default: object = None
    kind: str = "foreign_key"


# Rules that share a name count as one rule, which a row violates if it violates any of them.
Rule = Check | Unique | NotExistsIn | ForeignKey


def one_of(name: str, column: str, *values: str) -> Check:
    """Build a check that ``column`` is one of ``values``, ignoring case and trailing spaces."""
    escaped = (
        value.rstrip(" ").lower().replace("\\", "\\\\").replace("'", "\\'")
        for value in values
    )
    in_list = ", ".join(f"'{value}'" for value in escaped)
    return Check(name, f"lower(rtrim({column})) IN ({in_list})")


def required(name: str, *columns: str) -> Check:
    """Build a check that none of ``columns`` is null."""
    return Check(
        name,
        " AND ".join(f"{column} IS NOT NULL" for column in columns),
        kind="not_null",
    )


def max_lengths(name: str, limits: Mapping[str, int]) -> Check:
    """Build a check that no string exceeds its column's length limit, ignoring trailing spaces."""
    conditions = (
        f"length(rtrim({column})) <= {limit}" for column, limit in limits.items()
    )
    return Check(name, " AND ".join(conditions), kind="length")


def primary_key(name: str, *columns: str) -> tuple[Check, Unique]:
    """Build the not-null and unique constraints for a primary key on ``columns``."""
    not_null = Check(name, required(name, *columns).condition, kind="primary_key")
    return not_null, Unique(name, columns, kind="primary_key")


def exclude_rules(rules: Sequence[Rule], names: Sequence[str]) -> list[Rule]:
    """Return ``rules`` without those listed in ``names``. Raises ``ValueError`` for an unknown name."""
    if unknown := set(names) - {rule.name for rule in rules}:
        raise ValueError(f"No such rule: {', '.join(sorted(unknown))}")
    return [rule for rule in rules if rule.name not in names]
