import re
from collections import Counter
from datetime import date
from decimal import Decimal
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffloom.catalog import equivalent_sql
from staffloom.operators import layout
from staffloom.plans import orders, storage
from staffloom.plans.storage.copies import lookup_active_staff
from staffloom.session import settings
from staffloom.sources.generators import random_orders
from staffloom.sources.warehouse import Snapshot, read_table
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    collect_multiset,
    get_final_plan,
    read_records,
    write_part,
)


def get_column_ranges_per_file(df, column: str) -> list[tuple]:
    """Return the first and last non-null value of ``column`` per input file of ``df``, skipping files with none."""
    values_per_file = (
        pq.read_table(path.removeprefix("file://"))[column].drop_null()
        for path in sorted(df.inputFiles())
    )
    return [
        (values[0].as_py(), values[-1].as_py())
        for values in values_per_file
        if len(values)
    ]


def test_reseed_preserves_order_line_references(spark, awkward_dir, output_dir):
    key_map = orders.order_reseed(spark, awkward_dir, output_dir, seed=10, step=5)
    snapshot = Snapshot.of(spark, output_dir)

    def collect_joined_lines(read):
        return collect_multiset(
            read("order_items")
            .join(read("customer_orders"), "order_id")
            .drop("order_id")
        )

    assert collect_joined_lines(snapshot.read) == collect_joined_lines(
        snapshot.delivered
    )
    assert collect_multiset(
        snapshot.read("customer_orders"), "order_id"
    ) == collect_multiset(key_map, "new_order_id")
    orphans = snapshot.delivered("order_items").join(key_map, "order_id", "left_anti")
    assert collect_multiset(
        snapshot.read("order_items_orphaned").drop("problem")
    ) == collect_multiset(orphans)
    assert snapshot.records["keys/customer_orders"]["counter"] == {
        "seed": 10,
        "step": 5,
        "last": 10 + 5 * 299,
    }


def test_schema_migration_preserves_orders_and_reports_amount_overflows(
    spark, awkward_dir, output_dir
):
    migrated = orders.orders_schema_migration(spark, awkward_dir, output_dir)
    original = read_table(spark, output_dir, "customer_orders")
    is_overflow = F.abs("amount") > Decimal("999999.99")
    expected = original.withColumns(
        {
            "amount": F.when(~is_overflow, F.col("amount")),
            "is_paid": F.lit(False),
            "amount_misfit": is_overflow,
        }
    )
    assert collect_multiset(migrated.drop("guid_ref")) == collect_multiset(
        expected.drop("version")
    )
    assert dict(migrated.dtypes)["amount"] == "decimal(8,2)"
    overflows = read_table(spark, output_dir, "order_amount_misfits")
    assert (
        collect_multiset(overflows)
        == collect_multiset(original.filter(is_overflow), "order_id", "amount")
        != {}
    )

    guids = collect_multiset(migrated, "order_id", "guid_ref")
    assert (
        len(
            {
                guid
                for _, guid in guids
                if re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", guid)
            }
        )
        == original.count()
    )
    assert (
        collect_multiset(
            orders.orders_schema_migration(spark, awkward_dir, output_dir),
            "order_id",
            "guid_ref",
        )
        == guids
    )


def test_generated_orders_are_uniformly_distributed_and_in_range(spark, sample_dir):
    rows = orders.generate_test_orders(spark, sample_dir).collect()
    order_count = len(read_records(sample_dir, "customer_orders"))
    assert sorted(row.order_id for row in rows) == list(range(1, order_count + 1))
    assert all(
        100 <= row.amount <= 1000
        and date(2024, 1, 1) <= row.order_date <= date(2024, 12, 30)
        for row in rows
    )
    for columns, cardinality in (
        (["customer_id"], 10),
        (["status"], 4),
        (["region"], 4),
        (["status", "region"], 16),
    ):
        value_counts = Counter(tuple(row[name] for name in columns) for row in rows)
        assert len(value_counts) == cardinality
        assert all(
            abs(count / order_count - 1 / cardinality) < 3 / sqrt(order_count)
            for count in value_counts.values()
        )


def test_generated_orders_depend_on_seed_not_partitioning(spark):
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        three_partition_rows = collect_multiset(random_orders(spark, 200, seed=1))
    assert (
        collect_multiset(random_orders(spark, 200, seed=1))
        == three_partition_rows
        != collect_multiset(random_orders(spark, 200, seed=2))
    )


@pytest.mark.parametrize(
    ("strategy", "join"),
    [
        ("hash", "ShuffledHashJoin"),
        ("merge", "SortMergeJoin"),
        ("broadcast", "BroadcastHashJoin"),
    ],
)
def test_join_strategies_return_same_order_lines(spark, awkward_dir, strategy, join):
    order_lines = orders.current_order_lines(spark, awkward_dir, strategy=strategy)
    assert join in get_final_plan(order_lines)
    assert_matches_sql(
        order_lines, awkward_dir, equivalent_sql(orders.current_order_lines)
    )


def test_hires_in_year_clusters_by_date_and_pushes_down_filter(
    spark, sample_dir, output_dir
):
    with settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_final_plan(storage.hires_in_year(spark, sample_dir, output_dir))
    sorted_copy = read_table(spark, output_dir, "employees_in_order")
    assert (
        "GreaterThanOrEqual(hire_date,2022-01-01), LessThanOrEqual(hire_date,2022-12-31)"
        in plan
    )
    assert len(sorted_copy.inputFiles()) == 8
    assert (
        sum(
            first.year <= 2022 <= last.year
            for first, last in get_column_ranges_per_file(sorted_copy, "hire_date")
        )
        <= 2
    )
    assert collect_multiset(sorted_copy) == collect_multiset(
        read_table(spark, sample_dir, "employees")
    )


def test_sorted_copy_supports_descending_order(spark, small_dir, output_dir):
    storage.hires_in_year(
        spark, small_dir, output_dir, order_by=["-hire_date", "salary"]
    )
    ((first, last),) = get_column_ranges_per_file(
        read_table(spark, output_dir, "employees_in_order"), "hire_date"
    )
    assert first > last


@pytest.mark.parametrize("dept_id", [1, None])
def test_active_staff_lookup_filters_by_department_and_salary_range(
    spark, awkward_dir, output_dir, dept_id
):
    dept_rows = [
        row
        for row in storage.active_staff_copy(spark, awkward_dir, output_dir).collect()
        if row[1] == dept_id
    ]
    in_range_rows = [
        row
        for row in dept_rows
        if row.salary is not None and 50_000 <= row.salary <= 90_000
    ]
    assert collect_multiset(lookup_active_staff(spark, output_dir, dept_id)) == Counter(
        dept_rows
    )
    assert collect_multiset(
        lookup_active_staff(
            spark, output_dir, dept_id, (Decimal(50_000), Decimal(90_000))
        )
    ) == Counter(in_range_rows)


def test_bucketed_copies_join_without_shuffle_and_preserve_rows(
    spark, awkward_dir, output_dir
):
    with settings(spark, LARGE_INPUT_CONF):
        storage.employee_workload(spark, awkward_dir, output_dir)
        snapshot = Snapshot.of(spark, output_dir)
        bucketed = snapshot.read("emp_projects_bucketed")
        overflow = snapshot.read("emp_projects_overflow")
        assert "Exchange" not in get_final_plan(
            snapshot.read("employees_bucketed").join(bucketed, "emp_id")
        )
    assert not overflow.isEmpty()
    assert collect_multiset(bucketed) + collect_multiset(overflow) == collect_multiset(
        snapshot.delivered("emp_projects")
    )


@pytest.mark.parametrize(
    ("action", "files_after", "disorder_after"),
    [(None, 8, 0), ("REORGANIZE", 1, 0), ("OK", 3, 100)],
)
def test_compaction_changes_file_layout_and_preserves_rows(
    spark, awkward_dir, output_dir, action, files_after, disorder_after
):
    job = storage.orders_purge_and_compact
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_sql(
            job(spark, awkward_dir, output_dir, action=action),
            awkward_dir,
            equivalent_sql(job),
        )
    report = collect_multiset(
        read_table(spark, output_dir, "customer_orders_upkeep"),
        "moment",
        "files",
        "disorder_pct",
    )
    assert report == {("before", 3, 100): 1, ("after", files_after, disorder_after): 1}
    purged = Snapshot.of(spark, output_dir, version=1).read("customer_orders")
    assert collect_multiset(purged) == collect_multiset(
        read_table(spark, output_dir, "customer_orders")
    )


def test_reorganize_compacts_only_small_adjacent_files(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out put")
    key_ranges = [
        range(100 * part, 100 * part + (150 if part % 10 == 0 else 9 + part % 7))
        for part in range(40)
    ]
    for part, ids in enumerate([*key_ranges, range(10_000, 30_000)]):
        orders = [
            {"order_id": key, "status": "shipped", "order_date": date(2024, 1, 1)}
            for key in ids
        ]
        write_part(input_dir, "customer_orders", part, orders)
    storage.orders_purge_and_compact(
        spark, str(input_dir), output_dir, target_bytes=20_000
    )

    report = {
        row.moment: row
        for row in read_table(spark, output_dir, "customer_orders_upkeep").collect()
    }
    assert (report["before"].files, report["before"].advice) == (41, "REORGANIZE")
    assert 3 < report["after"].files < 9
    assert report["after"].disorder_pct == 0
    purged, compacted = (
        Snapshot.of(spark, output_dir, version).read("customer_orders")
        for version in (1, 2)
    )
    assert len(set(purged.inputFiles()) & set(compacted.inputFiles())) == 1
    assert collect_multiset(compacted) == collect_multiset(
        read_table(spark, str(input_dir), "customer_orders")
    )


@pytest.mark.parametrize("bits_per_run", [20, 1])
def test_file_health_report_checks_sort_order_of_all_adjacent_keys(
    spark, tmp_path, monkeypatch, bits_per_run
):
    monkeypatch.setattr(layout, "_BITS_PER_RUN", bits_per_run)
    cases = {
        (1, *range(127, 1, -1), 128): False,
        (1, 3, 2, 4): False,
        (1, None): False,
        (None, 1, 1, 2, 9): True,
    }
    for part, keys in enumerate(cases):
        write_part(tmp_path, "employees", part, [{"emp_id": key} for key in keys])
    report = storage.file_health_report(
        spark, str(tmp_path), keys={"employees": "emp_id"}
    )
    assert collect_multiset(report, "row_count", "in_key_order") == Counter(
        (len(keys), cases[keys]) for keys in cases
    )


def test_file_health_report_flags_unsorted_rows_and_overlapping_files(spark, tmp_path):
    for part, ids in enumerate(
        [[1, 5], [4, 6], *([key, key + 1] for key in range(10, 90, 10))]
    ):
        write_part(tmp_path, "projects", part, [{"project_id": key} for key in ids])
    write_part(tmp_path, "employees", 0, [{"emp_id": key} for key in (2, 3, 1)])
    report = storage.file_health_report(
        spark, str(tmp_path), keys={"projects": "project_id", "employees": "emp_id"}
    )
    assert collect_multiset(
        report,
        "table_name",
        "row_count",
        "overlapping_files",
        "disorder_pct",
        "advice",
        "is_unordered",
    ) == {
        ("projects", 2, 1, 20, "REORGANIZE", False): 2,
        ("projects", 2, 0, 20, "REORGANIZE", False): 8,
        ("employees", 3, 0, 0, "OK", True): 1,
    }
    assert collect_multiset(report, "size_bytes") == Counter(
        (path.stat().st_size,) for path in tmp_path.glob("*/*.parquet")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_file_health_report_row_counts_match_source(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    row_counts = dict(
        storage.file_health_report(spark, input_dir)
        .groupBy("table_name")
        .sum("row_count")
        .collect()
    )
    for table in storage.upkeep.SORT_KEYS:
        assert row_counts.get(table, 0) == len(read_records(input_dir, table))
