"""Key updates that cascade through composite keys, multiple levels, and multiple paths to the same table."""

from collections import Counter
from dataclasses import replace
from graphlib import CycleError

import pytest

from staffloom.operators.referential import (
    rekey_with_actions,
    require_no_new_orphans,
    require_valid_new_keys,
)
from staffloom.operators.rules import ReferentialAction, ForeignKey, RulesBroken
from staffloom.plans.changes.departments import (
    department_renumber,
    renumber_with_project_keys,
)
from staffloom.plans.changes.rekeying import change_keys
from staffloom.session import settings
from staffloom.sources.warehouse import Warehouse, read_table
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    create_df,
    write_part,
    write_tables,
)

TO_SITE = ForeignKey(
    "fk_site", "sites", {"site": "id"}, on_update=ReferentialAction.CASCADE
)
TO_ROOM = ForeignKey(
    "fk_room",
    "rooms",
    {"site": "site", "room": "no"},
    on_update=ReferentialAction.CASCADE,
)
DESK_FK = ForeignKey(
    "fk_desk",
    "desks",
    {"place": "site", "room": "room", "desk": "no"},
    on_update=ReferentialAction.CASCADE,
)
NEXT_ROOM_FK = ForeignKey(
    "fk_next",
    "rooms",
    {"site": "site", "next": "no"},
    on_update=ReferentialAction.CASCADE,
)
FOREIGN_KEYS = {
    "lamps": [DESK_FK],
    "desks": [TO_ROOM, TO_SITE],
    "rooms": [NEXT_ROOM_FK, TO_SITE],
}


@pytest.fixture
def tables(spark):
    """Related tables in which the last room, desk and lamp are pre-existing orphans."""
    return {
        "sites": create_df(spark, "id int", (1,), (2,), (3,)),
        "rooms": create_df(
            spark,
            "site int, no int, next int",
            (1, 1, 2),
            (1, 2, None),
            (2, 1, 1),
            (3, 1, 1),
            (9, 1, 1),
        ),
        "desks": create_df(
            spark,
            "site int, room int, no int",
            (1, 1, 1),
            (2, 1, 7),
            (1, None, 1),
            (1, 8, 1),
        ),
        "lamps": create_df(
            spark,
            "place int, room int, desk int",
            *[(1, 1, 1)] * 40,
            (2, 1, 7),
            (1, None, 1),
            (1, 1, 5)
        ),
    }


def test_key_swap_cascades_to_all_levels_and_is_idempotent(
    spark, tables, empty_dir, output_dir
):
    Warehouse(spark, empty_dir, output_dir).publish_tables(**tables)
    key_map = create_df(spark, "id int, new_key int", (1, 2), (2, 1), (9, 10))
    with settings(spark, LARGE_INPUT_CONF):
        for _ in range(2):
            change_keys(
                Warehouse(spark, empty_dir, output_dir),
                FOREIGN_KEYS,
                "sites",
                "id",
                key_map,
            )
    assert {
        table: collect_multiset(read_table(spark, output_dir, table))
        for table in FOREIGN_KEYS
    } == {
        "rooms": Counter([(2, 1, 2), (2, 2, None), (1, 1, 1), (3, 1, 1), (9, 1, 1)]),
        "desks": Counter([(2, 1, 1), (1, 1, 7), (2, None, 1), (2, 8, 1)]),
        "lamps": Counter([*[(2, 1, 1)] * 40, (1, 1, 7), (1, None, 1), (1, 1, 5)]),
    }


@pytest.mark.parametrize(
    ("action", "lamp"),
    [
        (ReferentialAction.CASCADE, (3, 4, 7)),
        (ReferentialAction.SET_NULL, (None, None, None)),
    ],
)
def test_rekey_updates_all_columns_of_composite_key(spark, tables, action, lamp):
    key_map = create_df(
        spark,
        "site int, no int, new_key struct<site: int, no: int>",
        (2, 1, {"site": 3, "no": 4}),
    )
    foreign_keys = FOREIGN_KEYS | {"lamps": [replace(DESK_FK, on_update=action)]}
    changes = rekey_with_actions(
        tables.get, foreign_keys, "rooms", ["site", "no"], key_map
    )
    updated_rows = {
        table: collect_multiset(change.inserted) for table, change in changes.items()
    }
    assert updated_rows == {
        "rooms": {(3, 4, 4): 1},
        "desks": {(3, 4, 7): 1},
        "lamps": {lamp: 1},
    }


def test_rekey_raises_on_no_action_descendant_or_foreign_key_cycle(spark, tables):
    key_map = create_df(spark, "id int, new_key int", (2, 5))
    no_action_fks = FOREIGN_KEYS | {
        "lamps": [replace(DESK_FK, on_update=ReferentialAction.NO_ACTION)]
    }
    with pytest.raises(RulesBroken, match="lamps.fk_desk"):
        rekey_with_actions(tables.get, no_action_fks, "sites", "id", key_map)
    cyclic_fks = FOREIGN_KEYS | {
        "sites": [
            ForeignKey(
                "fk", "rooms", {"id": "site"}, on_update=ReferentialAction.CASCADE
            )
        ]
    }
    with pytest.raises(CycleError):
        rekey_with_actions(tables.get, cyclic_fks, "sites", "id", key_map)


def test_rejects_duplicate_conflicting_and_null_keys(spark, tables):
    key_map = create_df(spark, "id int, new_key int", (1, 3), (1, None), (2, 7), (8, 7))
    with pytest.raises(
        RulesBroken, match="changed_twice.*given_twice.*key_in_use.*null_key"
    ):
        require_valid_new_keys(tables["sites"], "id", key_map)


def test_detects_new_orphan_when_existing_orphan_is_resolved(spark, tables):
    updated_tables = tables | {"sites": create_df(spark, "id int", (1,), (2,), (9,))}
    with pytest.raises(RulesBroken, match=r"^rooms.fk_site \(1 new orphans\)$"):
        require_no_new_orphans(
            {"sites": tables["sites"]}, updated_tables.get, FOREIGN_KEYS
        )


def test_subsequent_renumber_cascades_to_published_numbered_tables(
    spark, tmp_path, output_dir
):
    def make_request(request_id: int, old_id: int, new_id: int) -> dict:
        return {
            "request_id": request_id,
            "kind": "renumber",
            "dept_id": old_id,
            "to_dept_id": new_id,
        }

    source_tables = {
        "departments": [{"dept_id": 1}],
        "employees": [{"emp_id": 8, "dept_id": 1}],
    }
    input_dir = write_tables(
        tmp_path / "in", **source_tables, dept_requests=[make_request(1, 1, 2)]
    )
    projects = create_df(
        spark, "project_id long, dept_id long, project_no long", (5, 1, 1)
    )
    assignments = create_df(
        spark,
        "emp_id long, project_id long, dept_id long, project_no long",
        (8, 5, 1, 1),
    )
    assert collect_multiset(
        renumber_with_project_keys(
            Warehouse(spark, input_dir, output_dir), projects, assignments
        )
    ) == Counter(
        [
            ("departments", "1", None, 1, 2),
            ("projects", "5", 1, 1, 2),
            ("emp_projects", "8:5", 1, 1, 2),
        ]
    )
    write_part(input_dir, "dept_requests", 1, [make_request(2, 2, 3)])
    department_renumber(spark, input_dir, output_dir)
    assert collect_multiset(read_table(spark, output_dir, "numbered_assignments")) == {
        (8, 5, 3, 1): 1
    }
    assert collect_multiset(read_table(spark, output_dir, "employees"), "dept_id") == {
        (3,): 1
    }
