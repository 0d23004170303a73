import re
from collections import Counter
from datetime import date, datetime
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staffloom.plans import changes, loading, quality
from staffloom.session import settings
from staffloom.sources.extracts import SchemaMismatchError
from staffloom.sources.warehouse import Snapshot, read_table
from tests.support import (
    LARGE_INPUT_CONF,
    collect_multiset,
    normalize_text,
    read_records,
    write_part,
    write_tables,
)


def is_date(text: str) -> bool:
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text) and date.fromisoformat(text))
    except ValueError:
        return False


def simulate_sequential_load(folder: str) -> Counter:
    """Return the expected outcome of each request when batches are inserted sequentially, as in a database."""
    employees = read_records(folder, "employees")
    emp_ids = {row["emp_id"] for row in employees}
    dept_ids = {row["dept_id"] for row in read_records(folder, "departments")}
    emails, last_key, outcomes = (
        {normalize_text(row["email"]) for row in employees},
        max(emp_ids, default=0),
        Counter(),
    )
    max_lengths = {
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "phone": 15,
        "job_title": 80,
    }

    def find_violations(request: dict, seen_emails: set) -> str:
        def violates(column, predicate) -> bool:
            return request[column] is not None and not predicate(request[column])

        violation_flags = {
            "bad_date": violates(
                "hire_date", lambda text: text == "DEFAULT" or is_date(text)
            ),
            "chk_age": violates("age", lambda age: 18 <= age <= 65),
            "chk_salary": violates("salary", lambda salary: salary > 0),
            "chk_status": violates(
                "status",
                lambda s: s == "DEFAULT"
                or normalize_text(s) in ("active", "inactive", "pending"),
            ),
            "fk_dept": violates("dept_id", dept_ids.__contains__),
            "fk_manager": violates("manager_id", emp_ids.__contains__),
            "not_null": None
            in (request["first_name"], request["last_name"], request["email"]),
            "too_long": any(
                len((request[name] or "").rstrip(" ")) > max_length
                for name, max_length in max_lengths.items()
            ),
            "uq_email": violates(
                "email",
                lambda email: normalize_text(email) not in emails
                and normalize_text(email) not in seen_emails,
            ),
        }
        return ",".join(
            name for name, is_violated in violation_flags.items() if is_violated
        )

    requests = sorted(
        read_records(folder, "hire_requests"),
        key=lambda row: (row["batch_id"], row["request_id"]),
    )
    for batch_id, batch in groupby(requests, key=lambda row: row["batch_id"]):
        batch_emails, violations = set(), {}
        for request in batch:
            violations[request["request_id"]] = find_violations(request, batch_emails)
            batch_emails.add(normalize_text(request["email"]))
        accepted = not any(violations.values())
        emails |= batch_emails if accepted else set()
        for request_id, rule_names in violations.items():
            last_key += accepted
            outcomes[
                request_id,
                batch_id,
                rule_names,
                accepted,
                last_key if accepted else None,
            ] = 1
    return outcomes


@pytest.mark.parametrize(
    ("tables", "session"),
    [("sample_dir", {}), ("awkward_dir", LARGE_INPUT_CONF), ("empty_dir", {})],
)
def test_batch_load_matches_sequential_load(spark, request, tables, session):
    input_dir = request.getfixturevalue(tables)
    with settings(spark, session):
        assert collect_multiset(
            loading.hire_batch_load(spark, input_dir)
        ) == simulate_sequential_load(input_dir)


def test_batch_load_spark_job_count_is_bounded_without_auto_broadcast(
    spark, sample_dir
):
    sc = spark.sparkContext
    sc.setJobGroup("batch load", "counted")
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            loading.hire_batch_load(spark, sample_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("batch load")) <= 65


def test_order_lines_add_key_is_idempotent(spark, awkward_dir, output_dir):
    outcomes = loading.order_lines_add_key(spark, awkward_dir, output_dir)
    order_lines = read_table(spark, output_dir, "order_items")
    assert collect_multiset(order_lines) == collect_multiset(
        outcomes.filter("outcome = 'kept'"), *order_lines.columns
    )
    assert collect_multiset(
        read_table(spark, output_dir, "order_items_quarantined")
    ) == collect_multiset(outcomes.filter("outcome <> 'kept'"))
    assert collect_multiset(
        loading.order_lines_add_key(spark, output_dir), "row_count", "outcome"
    ) == {(1, "kept"): order_lines.count()}


def test_accepted_hires_are_appended_audited_and_advance_key_counter(
    spark, awkward_dir, output_dir
):
    outcomes = loading.hire_batch_load(spark, awkward_dir, output_dir)
    snapshot = Snapshot.of(spark, output_dir)
    original = read_table(spark, awkward_dir, "employees")
    new_keys = collect_multiset(outcomes.filter("accepted"), "new_emp_id")
    hires = snapshot.read("employees").exceptAll(original)
    assert hires.dtypes == original.dtypes
    assert (
        collect_multiset(hires, "emp_id")
        == collect_multiset(
            snapshot.read("employee_audit").filter("action = 'INSERT'"), "emp_id"
        )
        == new_keys
    )
    assert set(collect_multiset(hires, "status")) == {
        ("active",),
        ("Pending ",),
        (None,),
    }
    assert collect_multiset(
        snapshot.read("hire_batches_refused"), "request_id"
    ) == collect_multiset(outcomes.filter("NOT accepted"), "request_id")
    assert (snapshot.records["keys/employees"]["last_key"],) == max(new_keys)


def test_batch_load_uses_employees_from_earlier_delivery(
    spark, awkward_dir, tmp_path, output_dir
):
    loading.normalize_phones(spark, awkward_dir, output_dir)
    write_part(
        tmp_path / "later",
        "hire_requests",
        0,
        read_records(awkward_dir, "hire_requests"),
    )
    assert collect_multiset(
        loading.hire_batch_load(spark, str(tmp_path / "later"), output_dir)
    ) == simulate_sequential_load(awkward_dir)


def test_generated_key_is_not_reused_after_delete(spark, tmp_path, output_dir):
    def write_delivery(name: str, existing_ids: list[int]) -> str:
        request = {"request_id": 1, "batch_id": 1, "submitted_at": datetime(2025, 1, 1)}
        return write_tables(
            tmp_path / name,
            employees=[{"emp_id": i} for i in existing_ids],
            hire_requests=[request],
        )

    assert collect_multiset(
        loading.hire_supplied_keys(spark, write_delivery("a", [3, 50]), output_dir),
        "new_emp_id",
    ) == {(51,): 1}
    assert collect_multiset(
        loading.hire_supplied_keys(spark, write_delivery("b", [3]), output_dir),
        "new_emp_id",
    ) == {(52,): 1}


def test_offboarded_employee_key_is_not_reused(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path / "in",
        employees=[{"emp_id": 3}, {"emp_id": 50, "status": "inactive"}],
        hire_requests=[
            {
                "request_id": 1,
                "batch_id": 1,
                "first_name": "A",
                "last_name": "B",
                "email": "c",
            }
        ],
    )
    changes.employee_offboarding(spark, input_dir, output_dir)
    assert collect_multiset(
        loading.hire_batch_load(spark, input_dir, output_dir), "new_emp_id"
    ) == {(51,): 1}


def test_subsequent_delivery_continues_shared_sequence(
    spark, small_dir, awkward_dir, output_dir
):
    loading.shared_sequence_keys(spark, small_dir, output_dir)
    keys = collect_multiset(
        loading.shared_sequence_keys(spark, awkward_dir, output_dir), "sequence_key"
    )
    source_tables = (
        read_records(input_dir, table)
        for input_dir in (small_dir, awkward_dir)
        for table in ("employees", "customer_orders")
    )
    assert keys == Counter(zip(range(1, sum(map(len, source_tables)) + 1)))


def test_custom_defaults_override_standard_defaults(spark, awkward_dir):
    filled = loading.hire_defaults_fill(
        spark, awkward_dir, defaults={"status": "new", "hire_date": date(2030, 1, 1)}
    )
    default_requests = read_table(spark, awkward_dir, "hire_requests").filter(
        "status = 'DEFAULT' AND hire_date = 'DEFAULT'"
    )
    assert collect_multiset(
        filled.filter("status = 'new' AND year(hire_date) = 2030"), "request_id"
    ) == collect_multiset(default_requests, "request_id")


def test_disabled_constraint_rejects_no_rows_and_is_untrusted(
    spark, awkward_dir, output_dir
):
    outcomes = loading.salary_cap_new_rows_only(
        spark, awkward_dir, output_dir, switched_off=["chk_salary_cap"]
    )
    assert set(collect_multiset(outcomes, "outcome")) == {
        ("kept",),
        ("tolerated",),
        ("accepted",),
    }
    violation_count = outcomes.filter("outcome = 'tolerated'").count()
    assert collect_multiset(read_table(spark, output_dir, "new_rule_trust")) == {
        ("chk_salary_cap", violation_count, True, False): 1
    }


def test_load_accounts_for_all_rows_and_violates_only_unchecked_constraints(
    spark, awkward_dir, output_dir
):
    report = loading.hr_database_load(spark, awkward_dir, output_dir)
    snapshot = Snapshot.of(spark, output_dir)
    for (table,) in collect_multiset(report, "table_name"):
        rejected = (
            snapshot.read(f"{table}_rejected")
            .filter("broken_rules <> ''")
            .drop("broken_rules")
        )
        assert collect_multiset(snapshot.read(table)) + collect_multiset(
            rejected
        ) == collect_multiset(snapshot.delivered(table))
    untrusted = collect_multiset(
        quality.rule_trust_report(spark, output_dir).filter("NOT trusted"),
        "table_name",
        "rule_name",
    )
    assert ("employees", "fk_manager") in untrusted
    assert untrusted <= collect_multiset(snapshot.read("unchecked_rules"))


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"project_id": [1]}, "project_name should be string but is missing"),
        ({"project_id": ["1"]}, "is string"),
    ],
)
def test_load_fails_on_schema_mismatch(spark, tmp_path, output_dir, columns, complaint):
    input_dir = write_tables(tmp_path / "input")
    pq.write_table(pa.table(columns), f"{input_dir}/projects.parquet/part-0.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        loading.hr_database_load(spark, input_dir, output_dir)
    assert Snapshot.of(spark, output_dir).version == 0


def test_orphan_assignment_cleanup_is_idempotent(spark, awkward_dir, output_dir):
    orphans = loading.orphan_assignment_cleanup(spark, awkward_dir, output_dir).drop(
        "missing"
    )
    cleaned, original = (
        read_table(spark, directory, "emp_projects")
        for directory in (output_dir, awkward_dir)
    )
    assert collect_multiset(cleaned) + collect_multiset(orphans) == collect_multiset(
        original
    )
    assert loading.orphan_assignment_cleanup(spark, output_dir).isEmpty()


def test_invalid_phone_entries_are_rejected_with_reason(spark, tmp_path, output_dir):
    # These phone numbers are synthetic test data.
    details = [
        {"detail_id": 4, "emp_id": 1, "phones": "work:+1; ;Home: +1 ;+2;fax:+3;home:"}
    ]
    phones = loading.normalize_phones(
        spark, write_tables(tmp_path / "in", employee_details=details), output_dir
    )
    assert collect_multiset(phones) == {(1, "+1", "home"): 1}
    assert collect_multiset(
        read_table(spark, output_dir, "phone_entries_rejected"),
        "detail_id",
        "entry",
        "problem",
    ) == Counter(
        [
            (4, "+2", "no_type"),
            (4, "fax:+3", "unknown_type"),
            (4, "home:", "bad_length"),
        ]
    )


def test_order_lines_with_mismatched_product_name_are_reported(
    spark, tmp_path, output_dir
):
    order_lines = [
        (1, 7, "Bolt"),
        (2, 7, "Bolt"),
        (3, 7, "bolt"),
        (4, None, "Loose"),
        (5, None, None),
    ]
    items = [
        dict(zip(("order_id", "product_id", "product_name"), line, strict=True))
        for line in order_lines
    ]
    loading.normalize_products(
        spark, write_tables(tmp_path / "in", order_items=items), output_dir
    )
    snapshot = Snapshot.of(spark, output_dir)
    assert "product_name" not in snapshot.read("order_lines").columns
    assert collect_multiset(
        snapshot.read("order_lines_renamed"), "order_id", "own_product_name"
    ) == {(3, "bolt"): 1, (4, "Loose"): 1}


def test_ambiguous_zip_codes_are_reported(spark, tmp_path, output_dir):
    rows = [(1, "01", "Alt"), (2, "01 ", "Zell"), (3, "02", "Alt"), (4, "02", None)]
    details = [
        {"detail_id": i, "emp_id": i, "zip_code": code, "city": city, "state": "N"}
        for i, code, city in rows
    ]
    loading.normalize_zip_codes(
        spark, write_tables(tmp_path / "in", employee_details=details), output_dir
    )
    snapshot = Snapshot.of(spark, output_dir)
    assert "city" not in snapshot.read("employee_addresses").columns
    assert collect_multiset(
        snapshot.read("zip_codes_ambiguous"), "zip_code", "variants"
    ) == {("01", 2): 1}
