"""Lookup copies return the same rows as a full scan while reading far less data. All email addresses are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staffloom.catalog import equivalent_sql
from staffloom.operators.z_order import cluster_by_z_order
from staffloom.plans import storage
from staffloom.plans.storage import lookups
from staffloom.plans.storage.lookups import (
    EMPLOYEES_BY_EMAIL,
    LookupCopy,
    lookup_orders,
)
from staffloom.session import settings
from staffloom.sources.warehouse import Warehouse, read_table
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    collect_multiset,
    get_final_plan,
    create_df,
    write_tables,
)


def count_scanned_rows(df) -> int:
    """Return the number of rows scanned after data skipping, before Spark applies the filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_email_lookup_prunes_to_one_bucket_and_scans_no_rows_on_miss(
    spark, empty_dir, output_dir
):
    employees = spark.range(0, 40_000, 2).select(
        "id", F.format_string("User%d@example.com ", "id").alias("email")
    )
    snapshot = Warehouse(spark, empty_dir, output_dir).publish(
        EMPLOYEES_BY_EMAIL.write, rows=employees
    )
    assert (
        count_scanned_rows(
            EMPLOYEES_BY_EMAIL.find(
                snapshot, [f"user{n}@example.com" for n in (2001, 30_003, 555)]
            )
        )
        == 0
    )

    paths = [
        Path(path.removeprefix("file://"))
        for path in snapshot.read("employees_by_email").inputFiles()
    ]
    other_bucket_paths = [
        path for path in paths if 2000 not in pq.read_table(path)["id"].to_pylist()
    ]
    assert len(other_bucket_paths) == len(paths) - 1 > 0
    for path in other_bucket_paths:
        # Deliberately corrupt the file so the test fails if the lookup opens it.
        path.write_bytes(b"unreadable")
    assert collect_multiset(
        EMPLOYEES_BY_EMAIL.find(snapshot, ["USER2000@example.com", None])
    ) == {(2000, "User2000@example.com "): 1}


@pytest.mark.parametrize("listed_values", [0, 200], ids=["joined", "filtered"])
def test_lookup_finds_skewed_email_in_overflow_table(
    spark, tmp_path, output_dir, monkeypatch, listed_values
):
    monkeypatch.setattr(lookups, "MAX_LISTED_VALUES", listed_values)
    emails = ["none@example.com", "NONE@example.com "] * 40
    emails += ["", " ", "É@example.com", " é@example.com", "e@example.com"]
    requested_emails = [
        "None@example.com",
        "é@example.com ",
        "é@example.com",
        "",
        None,
        "new@example.com",
    ]
    input_dir = write_tables(
        tmp_path / "in",
        employees=[{"emp_id": key, "email": email} for key, email in enumerate(emails)],
        hire_requests=[
            {"request_id": key, "email": email}
            for key, email in enumerate(requested_emails)
        ],
    )
    with settings(spark, LARGE_INPUT_CONF):
        request_matches = storage.email_lookup(spark, input_dir, output_dir)
        assert listed_values or "Bucketed: true" in get_final_plan(request_matches)
    assert_matches_sql(request_matches, input_dir, equivalent_sql(storage.email_lookup))
    assert read_table(spark, output_dir, "employees_by_email_overflow").count() == 80
    address_matches = storage.email_lookup(
        spark, output_dir, addresses=["none@EXAMPLE.com", "  "]
    )
    assert collect_multiset(address_matches) == collect_multiset(
        read_table(spark, input_dir, "employees").filter("emp_id < 82")
    )


def test_lookup_copy_supports_any_key_column(spark, awkward_dir):
    by_department = LookupCopy("by_department", "dept_id")
    employees = read_table(spark, awkward_dir, "employees")
    snapshot = Warehouse(spark, awkward_dir).publish(
        by_department.write, rows=employees
    )
    assert collect_multiset(
        snapshot.read("by_department").drop("lookup_key")
    ) == collect_multiset(employees)
    assert collect_multiset(
        by_department.find(snapshot, [1, 2**40])
    ) == collect_multiset(employees.filter(F.col("dept_id").isin(1, 2**40)))
    assert by_department.find(snapshot, []).collect() == []


def test_selective_range_filter_on_either_key_skips_most_orders(
    spark, sample_dir, output_dir
):
    storage.orders_two_key_lookup(spark, sample_dir, output_dir)
    orders = read_table(spark, sample_dir, "customer_orders")
    date_filter = "order_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-07'"
    amount_filter = "amount BETWEEN 10 AND 25"
    for predicate, max_fraction in {
        date_filter: 0.3,
        amount_filter: 0.3,
        f"{date_filter} AND {amount_filter}": 0.1,
        "true": 1,
    }.items():
        matches = lookup_orders(spark, output_dir, predicate)
        assert count_scanned_rows(matches) <= max_fraction * orders.count()
        assert collect_multiset(matches) == collect_multiset(orders.filter(predicate))


def test_z_order_with_many_files_skips_most_rows_despite_skewed_keys(spark, tmp_path):
    name_col = F.format_string("n%03d", F.col("id") % 300)
    size_col = F.pow(1.1, F.floor(F.col("id") / 300))
    grid = spark.range(90_000).select(name_col.alias("name"), size_col.alias("size"))
    with settings(spark, {**LARGE_INPUT_CONF, "spark.sql.shuffle.partitions": "64"}):
        cluster_by_z_order(grid, ["name", "size"], "tile").write.partitionBy(
            "tile"
        ).parquet(str(tmp_path / "grid"))
    for predicate in ("name = 'n100'", "size = 1"):
        assert (
            300
            <= count_scanned_rows(
                spark.read.parquet(str(tmp_path / "grid")).filter(predicate)
            )
            < 0.2 * 90_000
        )


def test_z_order_preserves_rows_with_nulls_and_extreme_values(spark):
    numbers = [None, float("inf"), float("-inf"), 0.0, 1e300]
    rows = [
        (number, datetime(2025, 1, 1) + timedelta(n), None)
        for n, number in enumerate(numbers * 2)
    ]
    df = create_df(spark, "number double, moment timestamp_ntz, nothing int", *rows)
    assert collect_multiset(
        cluster_by_z_order(df, df.columns, "tile").drop("tile")
    ) == Counter(rows)
