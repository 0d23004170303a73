from collections import Counter
from dataclasses import replace
from decimal import Decimal
from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from staffloom.operators import changes
from staffloom.operators.audit import build_audit_records
from staffloom.operators.referential import delete_with_actions, rekey_with_actions
from staffloom.operators.reshape import fill_defaults, migrate_schema
from staffloom.operators.rules import ReferentialAction, Check, ForeignKey, RulesBroken
from staffloom.operators.summaries import Summary
from staffloom.operators.validation import require_valid
from staffloom.session import settings
from tests.support import collect_multiset, get_final_plan, create_df

SUMMARY = Summary(
    ["team"], "people", sums={"pay": "salary"}, counts={"on_duty": "status = 'on'"}
)

CHANGES = {
    "insert": lambda df: changes.insert_rows(
        df, create_df(df.sparkSession, "id int, team int", (9, 7))
    ),
    "delete": lambda df: changes.delete_where(df, F.col("salary") > 10),
    "move": lambda df: changes.update_where(
        df, F.col("team") == 1, {"team": F.lit(None)}
    ),
    "clear": lambda df: changes.update_where(df, F.lit(True), {"salary": F.lit(None)}),
    "join": lambda df: changes.update_from(
        df,
        create_df(df.sparkSession, "id int, status string", (1, None), (8, "on")),
        "id",
        ["status"],
    ),
    "diff": lambda df: changes.diff_snapshots(
        df, df.withColumn("id", F.col("id") + 1), "id"
    ),
}


@pytest.fixture
def people(spark):
    rows = [
        (1, 1, Decimal(10), "on"),
        (2, 1, Decimal(20), "off"),
        (3, 2, None, "on"),
        (4, None, Decimal(5), None),
    ]
    return create_df(
        spark, "id bigint, team bigint, salary decimal(10,2), status string", *rows
    )


@pytest.mark.parametrize("name", CHANGES)
def test_change_log_reconciles_and_incremental_refresh_matches_recompute(people, name):
    change = CHANGES[name](people)
    assert change.after.dtypes == people.dtypes
    assert collect_multiset(change.after) != collect_multiset(people)
    assert collect_multiset(change.after) + collect_multiset(
        change.deleted
    ) == collect_multiset(people) + collect_multiset(change.inserted)
    refreshed_df = SUMMARY.refresh(SUMMARY.build(people), change.log)
    assert refreshed_df.dtypes == SUMMARY.build(people).dtypes
    expected_df = change.after.groupBy("team").agg(
        F.count("*"), F.sum("salary"), F.count_if(F.col("status") == "on")
    )
    assert collect_multiset(SUMMARY.report(refreshed_df)) == collect_multiset(
        expected_df
    )


def test_summary_refresh_handles_out_of_order_changes(spark, people):
    insert_change = changes.insert_rows(
        people, create_df(spark, "id int, team int, salary int", (9, 7, 100))
    )
    update_change = changes.update_where(
        insert_change.after, F.col("id") == 9, {"salary": F.lit(130)}
    )
    summary_df = SUMMARY.refresh(
        SUMMARY.refresh(SUMMARY.build(people), update_change.log), insert_change.log
    )
    assert (7, 1, Decimal(130), 0) in collect_multiset(SUMMARY.report(summary_df))


def test_assignments_use_pre_update_values_and_null_condition_is_noop(people):
    swapped = changes.update_where(
        people, F.col("salary") > 10, {"id": F.col("team"), "team": F.col("id")}
    )
    assert collect_multiset(swapped.after, "id", "team") == Counter(
        [(1, 1), (1, 2), (3, 2), (4, None)]
    )
    assert collect_multiset(
        changes.delete_where(people, F.col("salary") > 0).after, "id"
    ) == Counter([(3,)])


def test_rejects_ambiguous_updates_and_unknown_columns(people):
    with pytest.raises(ValueError, match="ambiguous"):
        changes.update_from(people, people, "team", ["salary"])
    with pytest.raises(ValueError, match="salry"):
        changes.update_where(people, F.lit(True), {"salry": F.lit(1)})


def test_small_batch_against_large_table_avoids_sort_merge_join(spark):
    target_df = spark.range(100_000).withColumn("version", F.lit(5))
    batch_df = create_df(
        spark, "id bigint, version int", (1, 5), (2, 6), (-1, 1), (99_999, 4)
    )
    log_df = changes.build_change_log(
        changes.UPDATE, batch_df, target_df.columns, "id", "version"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "20k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        for result_df, expected_ids in (
            (
                changes.get_latest_changes(log_df, "id", "version", applied=target_df),
                [2, -1],
            ),
            (
                changes.resolve_view_writes(target_df, log_df, "id", ["version"]),
                [1, 2, 99_999],
            ),
            (
                changes.deduplicate_deliveries(
                    batch_df.union(batch_df), "id", target_df
                ),
                [-1],
            ),
        ):
            assert "SortMergeJoin" not in get_final_plan(result_df)
            assert collect_multiset(result_df, "id") == Counter(zip(expected_ids))


def test_stages_apply_sequentially_until_first_failure(people):
    def double_salaries(df):
        change = changes.update_where(
            df, F.col("team") == 1, {"salary": F.col("salary") * 2}
        )
        require_valid(change.inserted, [Check("cap", "salary < 100")], ["id"], {}.get)
        return change

    change, outcomes, failure = changes.apply_in_stages(people, [double_salaries] * 4)
    assert (outcomes, failure) == (
        ["kept", "kept", "undone", "skipped"],
        "cap (1 rows)",
    )
    assert collect_multiset(change.after.filter("team = 1"), "salary") == Counter(
        [(40,), (80,)]
    )


@pytest.mark.parametrize(("null_changes", "audited"), [(True, {2, 4}), (False, {2})])
def test_audit_ignores_case_whitespace_and_optionally_null_changes(
    people, null_changes, audited
):
    log_df = changes.update_where(people, F.lit(True), {"status": F.lit("ON ")}).log
    audit_df = build_audit_records(
        log_df, "id", ["salary", "status"], null_changes=null_changes
    )
    assert collect_multiset(audit_df, "id") == Counter(zip(audited))


def test_defaults_fill_markers_and_missing_columns_but_preserve_nulls(spark):
    df = create_df(spark, "status string", ("DEFAULT",), ("default",), (None,))
    filled_df = fill_defaults(
        df, {"status": F.lit("active"), "stock": F.lit(0)}, {"status": F.lit("pending")}
    )
    assert collect_multiset(filled_df) == Counter(
        [("pending", 0), ("default", 0), (None, 0)]
    )


def test_schema_migration_reports_only_failed_casts(spark):
    df = create_df(
        spark,
        "id int, size string, old int",
        (1, "7", 0),
        (2, "seven", 0),
        (3, None, 0),
    )
    migration = migrate_schema(
        df, ["id"], add={"new": F.lit("x")}, retype={"size": "int"}, drop=["old"]
    )
    assert collect_multiset(migration.rows) == Counter(
        [(1, 7, "x", False), (2, None, "x", True), (3, None, "x", False)]
    )
    assert collect_multiset(migration.misfits) == Counter([(2, "seven")])


class TestReferentialActions:
    TO_SITE = ForeignKey("fk_site", "sites", {"site": "id"}, default=0)
    TO_ROOM = ForeignKey(
        "fk_room", "rooms", {"room": "id"}, on_delete=ReferentialAction.CASCADE
    )

    @pytest.fixture
    def tables(self, spark):
        return {
            "sites": create_df(spark, "id int", (0,), (1,), (2,)),
            "rooms": create_df(
                spark, "id int, site int", (10, 1), (20, 2), (30, None), (40, 9)
            ),
            "desks": create_df(
                spark, "id int, room int, site int", (100, 10, 1), (200, 20, 2)
            ),
        }.get

    def delete_sites(self, tables, rules, *site_ids):
        return delete_with_actions(
            tables,
            rules,
            "sites",
            create_df(tables("sites").sparkSession, "id int", *zip(site_ids)),
        )

    @pytest.mark.parametrize(
        ("action", "room"),
        [
            (ReferentialAction.CASCADE, []),
            (ReferentialAction.SET_NULL, [(10, None)]),
            (ReferentialAction.SET_DEFAULT, [(10, 0)]),
        ],
    )
    def test_on_delete_affects_only_children_of_deleted_rows(
        self, tables, action, room
    ):
        result = self.delete_sites(
            tables, {"rooms": [replace(self.TO_SITE, on_delete=action)]}, 1, 1, 9
        )
        assert collect_multiset(result["sites"].deleted) == Counter([(1,)])
        assert collect_multiset(result["rooms"].after) == Counter(
            [*room, (20, 2), (30, None), (40, 9)]
        )

    def test_row_removed_by_cascade_does_not_block_delete(self, tables):
        rules = {
            "desks": [self.TO_SITE, self.TO_ROOM],
            "rooms": [replace(self.TO_SITE, on_delete=ReferentialAction.CASCADE)],
        }
        assert collect_multiset(
            self.delete_sites(tables, rules, 1)["desks"].after, "id"
        ) == Counter([(200,)])

    @pytest.mark.parametrize(
        ("action", "site"),
        [(ReferentialAction.NO_ACTION, 1), (ReferentialAction.SET_DEFAULT, 0)],
    )
    def test_rejects_delete_that_would_orphan_rows(self, tables, action, site):
        with pytest.raises(RulesBroken, match="fk_site"):
            self.delete_sites(
                tables, {"rooms": [replace(self.TO_SITE, on_delete=action)]}, site
            )

    def test_rejects_cyclic_cascades(self, tables):
        with pytest.raises(CycleError):
            self.delete_sites(
                tables,
                {
                    "sites": [
                        ForeignKey(
                            "fk", "sites", {"id": "id"}, ReferentialAction.CASCADE
                        )
                    ]
                },
                1,
            )

    def test_parent_key_swap_cascades_to_children(self, spark, tables):
        rules = {"rooms": [replace(self.TO_SITE, on_update=ReferentialAction.CASCADE)]}
        result = rekey_with_actions(
            tables,
            rules,
            "sites",
            "id",
            create_df(spark, "id int, new_key int", (1, 2), (2, 1)),
        )
        assert collect_multiset(result["rooms"].after) == Counter(
            [(10, 2), (20, 1), (30, None), (40, 9)]
        )
