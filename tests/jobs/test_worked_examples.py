"""Hand-computed results for a nine-employee dataset with ties, nulls, and a gap and an overlap between salary grades.

All names and numbers are synthetic.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from staffloom.catalog import all_jobs
from staffloom.sources.schemas import COLUMNS
from tests.support import write_tables

EVE = date(2023, 12, 31)
NEW_YEAR = date(2024, 1, 1)
DAY_AFTER = date(2024, 1, 2)
DECEMBER = date(2023, 12, 1)


def january(day: int) -> date:
    return date(2024, 1, day)


TABLES = {
    "departments: dept_id dept_name location budget": [
        (1, "Sales", "Quorrenholm", 1000),
        (2, "art", "QUORRENHOLM ", -1),
        (3, "SALES", " Quorrenholm", None),
    ],
    "salary_grades: grade min_salary max_salary label": [
        ("A", 10000, 49999, "Low"),
        ("B", 50000, 90000, "Mid"),
        ("C", 90000, 100000, "High"),
        ("D", None, 5, "Void"),
    ],
    "employees: emp_id first_name last_name dept_id status salary manager_id email phone age hire_date": [
        (1, "Ada", "X", 1, "active", 90000, None, "a@x", "555", 30, date(2020, 2, 29)),
        (2, "Bo", "X", 1, "Active ", 90000, 1, "A@x ", "555 ", 30, None),
        (3, "Cy", "X", 1, "active", 49999.5, 1, "c@x", "", 30, None),
        (4, "Di", "X", 1, "active", None, 3, "d@x", "4", None, None),
        (5, "Ed", "X", 2, "inactive", 20000, 1, "e@x", "5", 30, None),
        (6, "Flo", "X", 2, "active", 30000, 5, "f@x", "6", 30, None),
        (7, "Gus", "X", 3, None, 60000, 7, "g@x", "7", 30, None),
        (8, "Hal", '"É"', None, "active", 95000, 7, " a@x", None, 30, None),
        (9, "Ivy", "X", 99, "pending", 0, 404, "i@x", None, 17, None),
    ],
    "employee_details: detail_id emp_id phones": [
        (1, 1, "work:+2;mobile:+1"),
        (2, 1, " Work : +2;fax:+3;home:+2"),
        (3, 2, "+4"),
        (4, 50, "home:+5"),
    ],
    "projects: project_id project_name dept_id status budget start_date end_date": [
        (10, "Alpha", 1, "Active", 100, january(1), january(10)),
        (11, "Beta", 1, "on hold", -30, january(10), january(20)),
        (12, "alpha ", 2, "odd", None, january(5), january(6)),
        (15, "Open", 77, None, 5, january(1), None),
    ],
    "emp_projects: emp_id project_id role hours": [
        (1, 10, "lead", 50),
        (1, 11, "Lead ", 41),
        (1, 12, "member", None),
        (2, 10, "lead", 33),
        (3, 11, "intern", 40),
        (6, 66, "boss", 7),
        (50, 10, None, None),
    ],
    "customer_orders: order_id customer_id status amount order_date region": [
        (1, 1, "shipped", 10, EVE, "North"),
        (4, 1, "Shipped ", -4, EVE, "north "),
        (2, 2, "pending", 5, DAY_AFTER, None),
    ],
    "order_items: order_id version product_id product_name": [
        (1, 1, 7, "Bolt"),
        (1, 1, 7, "Bolt"),
        (1, 1, 8, "Nut"),
        (1, 1, 8, "nut"),
        (2, None, 7, "Bolt"),
        (9, 1, 7, "Bolt"),
    ],
    "promotions: promo_id promo_name start_date end_date": [
        (1, "Eve", EVE, EVE),
        (2, "Eve", DECEMBER, DAY_AFTER),
        (3, "Open", DECEMBER, None),
        (4, "Backwards", january(31), DECEMBER),
    ],
    "hire_requests: request_id first_name last_name email status": [
        (1, None, "é" * 51, " ", None),
        (2, "y" * 50 + "  ", "", None, "s" * 11),
    ],
    "employee_changes: change_id op emp_id old_salary new_salary old_status changed_by": [
        (5, "UPDATE", 41, 7, 6, "x", "e"),
        (1, "INSERT", 9, None, 1, None, "a"),
        (2, "DELETE", 40, None, None, None, "b"),
        (3, "INSERT", 41, None, 5, None, "c"),
        (4, "UPDATE", 41, 5, 6, None, "d"),
        (4, "UPDATE", 41, 5, 6, None, "d"),
    ],
}

EXPECTED = {
    "above_company_average": [
        (1, "Ada", 90000, 70999.9),
        (2, "Bo", 90000, 70999.9),
        (8, "Hal", 95000, 70999.9),
    ],
    "above_department_average": [
        (key, grade, name, 90000, "Sales", 76666.5, 13333.5)
        for key, name in ((1, "Ada"), (2, "Bo"))
        for grade in "BC"
    ],
    "company_salary_levels": [
        (8, 95000, 1),
        (1, 90000, 2),
        (2, 90000, 2),
        (3, 49999.5, 3),
        (6, 30000, 4),
        (4, None, None),
    ],
    "department_grade_grid": [
        (key, grade, name, label, headcount)
        for key, name, counts in (
            (1, "Sales", (0, 2, 2, 0)),
            (2, "art", (1, 0, 0, 0)),
            (3, "SALES", (0, 0, 0, 0)),
        )
        for grade, label, headcount in zip(
            "ABCD", ("Low", "Mid", "High", "Void"), counts, strict=True
        )
    ],
    "department_headcount": [
        (1, "Sales", 4, 4, 76666.5),
        (2, "art", 2, 1, 30000),
        (3, "SALES", 1, 0, None),
    ],
    "employee_salary_grades": [
        (1, "B", "Ada", 90000, "Mid"),
        (1, "C", "Ada", 90000, "High"),
        (2, "B", "Bo", 90000, "Mid"),
        (2, "C", "Bo", 90000, "High"),
        (5, "A", "Ed", 20000, "Low"),
        (6, "A", "Flo", 30000, "Low"),
        (7, "B", "Gus", 60000, "Mid"),
        (8, "C", "Hal", 95000, "High"),
    ],
    "grade_coverage": [
        ("A", "Low", 1, 1, 7),
        ("B", "Mid", 2, 4, 41),
        ("C", "High", 3, 5, 41),
        ("D", "Void", 0, 0, None),
    ],
    "grade_rollup": [
        ("detail", 1, "Sales", "B", 2, 90000),
        ("detail", 1, "Sales", "C", 2, 90000),
        ("subtotal", 1, "Sales", "ALL", 4, 90000),
        ("detail", 2, "art", "A", 2, 25000),
        ("subtotal", 2, "art", "ALL", 2, 25000),
        ("detail", 3, "SALES", "B", 1, 60000),
        ("subtotal", 3, "SALES", "ALL", 1, 60000),
        ("total", None, "ALL", "ALL", 7, 470000 / 7),
    ],
    "headcount_grouping_sets": [
        ("dept", 1, None, 4),
        ("dept", 2, None, 2),
        ("dept", 3, None, 1),
        ("dept", 99, None, 1),
        ("dept", None, None, 1),
        ("status", None, "active", 6),
        ("status", None, "inactive", 1),
        ("status", None, "pending", 1),
        ("status", None, None, 1),
        ("dept_status", 1, "active", 4),
        ("dept_status", 2, "active", 1),
        ("dept_status", 2, "inactive", 1),
        ("dept_status", 3, None, 1),
        ("dept_status", 99, "pending", 1),
        ("dept_status", None, "active", 1),
        ("all", None, None, 9),
    ],
    "high_paying_departments": [(1, 4, 76666.5), (None, 1, 95000)],
    "nth_highest_salaries": [(2, 90000), (3, 49999.5)],
    "paid_below_leads": [(3, "Cy", 49999.5, 2, 1, 90000)],
    "payroll_rollup": [
        ("detail", 1, "Sales", "active", 4, 229999.5, 76666.5),
        ("subtotal", 1, "Sales", "ALL STATUSES", 4, 229999.5, 76666.5),
        ("detail", 2, "art", "active", 1, 30000, 30000),
        ("detail", 2, "art", "inactive", 1, 20000, 20000),
        ("subtotal", 2, "art", "ALL STATUSES", 2, 50000, 25000),
        ("detail", 3, "SALES", None, 1, 60000, 60000),
        ("subtotal", 3, "SALES", "ALL STATUSES", 1, 60000, 60000),
        ("total", None, "GRAND TOTAL", "ALL STATUSES", 7, 339999.5, 339999.5 / 6),
    ],
    "salary_ranking": [
        (1, "Sales", "Ada X", 90000, 1, 13333.5, 39.1, None, 90000),
        (2, "Sales", "Bo X", 90000, 1, 13333.5, 39.1, 90000, 49999.5),
        (3, "Sales", "Cy X", 49999.5, 3, -26667, 21.7, 90000, None),
        (4, "Sales", "Di X", None, 4, None, None, 49999.5, None),
        (6, "art", "Flo X", 30000, 1, 0, 100, None, None),
    ],
    "departments_without_active_staff": [(3, "SALES", False)],
    "phone_directory": [(1, "Ada X", "home: +2 | mobile: +1 | work: +2", 3)],
    "staff_at_location": [
        (1, "Ada", "X", 1, 90000),
        (2, "Bo", "X", 1, 90000),
        (3, "Cy", "X", 1, 49999.5),
        (4, "Di", "X", 1, None),
        (5, "Ed", "X", 2, 20000),
        (6, "Flo", "X", 2, 30000),
    ],
    "staff_directory": [
        (1, 6, "Flo X", None, "art", 30000),
        (2, 1, "Ada X", None, "Sales", 90000),
        (3, 2, "Bo X", None, "Sales", 90000),
        (4, 3, "Cy X", None, "Sales", 49999.5),
        (5, 4, "Di X", None, "Sales", None),
    ],
    "staff_without_department": [(8, 'Hal "É"', None), (9, "Ivy X", 99)],
    "staff_without_phone": [(8, 'Hal "É"', " a@x"), (9, "Ivy X", "i@x")],
    "manager_report": [
        (1, "Ada X", 90000, "No Manager", None),
        (2, "Bo X", 90000, "Ada X", 90000),
        (3, "Cy X", 49999.5, "Ada X", 90000),
        (4, "Di X", None, "Cy X", 49999.5),
        (5, "Ed X", 20000, "Ada X", 90000),
        (6, "Flo X", 30000, "Ed X", 20000),
        (7, "Gus X", 60000, "Gus X", 60000),
        (8, 'Hal "É"', 95000, "Gus X", 60000),
        (9, "Ivy X", 0, "No Manager", None),
    ],
    "manager_span_totals": [
        (1, 3, 5, 189999.5, 2),
        (3, 1, 1, None, 1),
        (5, 1, 1, 30000, 1),
    ],
    "org_chart_active": [
        (1, 1, "Ada", 90000, "Ada"),
        (2, 2, "  Bo", 90000, "Ada > Bo"),
        (3, 2, "  Cy", 49999.5, "Ada > Cy"),
        (4, 3, "    Di", None, "Ada > Cy > Di"),
    ],
    "org_unreachable_staff": [
        (7, "in_cycle", 7),
        (8, "below_cycle", 7),
        (9, "missing_manager", 404),
    ],
    "paid_above_manager": [
        (6, "Flo", 30000, 5, "Ed", 20000),
        (8, "Hal", 95000, 7, "Gus", 60000),
    ],
    "assignment_roster": [
        (1, 10, "Ada X", "Sales", "Alpha", "lead", 50),
        (1, 11, "Ada X", "Sales", "Beta", "Lead ", 41),
        (1, 12, "Ada X", "Sales", "alpha ", "member", None),
        (2, 10, "Bo X", "Sales", "Alpha", "lead", 33),
        (3, 11, "Cy X", "Sales", "Beta", "intern", 40),
    ],
    "department_project_budgets": [
        (1, "Sales", 2, 70),
        (2, "art", 1, 0),
        (3, "SALES", 0, 0),
    ],
    "double_booked_staff": [
        (1, 10, 11, january(10), january(10), 1),
        (1, 10, 12, january(5), january(6), 2),
    ],
    "project_overlap_counts": [(10, 2, 1), (11, 1, 1), (12, 1, 0)],
    "project_staffing": [(10, "Alpha", 3, 41, 83)],
    "daily_order_calendar": [
        (EVE, 1, DECEMBER, 2, 6),
        (NEW_YEAR, 2, NEW_YEAR, 0, 0),
        (DAY_AFTER, 3, NEW_YEAR, 1, 5),
    ],
    "order_cube": [
        (0, 2023, "north", "shipped", 2, 6),
        (0, 2024, None, "pending", 1, 5),
        (1, 2023, "north", None, 2, 6),
        (1, 2024, None, None, 1, 5),
        (2, 2023, None, "shipped", 2, 6),
        (2, 2024, None, "pending", 1, 5),
        (3, 2023, None, None, 2, 6),
        (3, 2024, None, None, 1, 5),
        (4, None, "north", "shipped", 2, 6),
        (4, None, None, "pending", 1, 5),
        (5, None, "north", None, 2, 6),
        (5, None, None, None, 1, 5),
        (6, None, None, "shipped", 2, 6),
        (6, None, None, "pending", 1, 5),
        (7, None, None, None, 3, 11),
    ],
    "orders_in_promotions": [
        (1, 1, "Eve", EVE, 10),
        (1, 2, "Eve", EVE, 10),
        (4, 1, "Eve", EVE, -4),
        (4, 2, "Eve", EVE, -4),
        (2, 2, "Eve", DAY_AFTER, 5),
    ],
    "candidate_key_check": [
        ("employees", "emp_id", 9, 0, 9, True),
        ("employees", "email", 9, 0, 8, False),
        ("employees", "phone", 9, 2, 6, False),
        ("employees", "first_name,last_name,hire_date", 9, 8, 1, False),
        ("emp_projects", "emp_id", 7, 0, 5, False),
        ("emp_projects", "emp_id,project_id", 7, 0, 7, True),
        ("order_items", "order_id,product_id", 6, 0, 4, False),
        ("order_items", "order_id,version,product_id", 6, 1, 3, False),
    ],
    "constraint_summary": [
        ("departments", "unique", 1, 3, 2, False),
        ("departments", "check", 1, 3, 1, False),
        ("employees", "unique", 1, 9, 2, False),
        ("employees", "check", 3, 9, 1, False),
        ("employees", "foreign_key", 2, 9, 1, False),
        ("projects", "unique", 1, 4, 2, False),
        ("projects", "check", 3, 4, 2, False),
        ("projects", "foreign_key", 1, 4, 1, False),
        ("emp_projects", "check", 1, 7, 1, False),
        ("emp_projects", "foreign_key", 2, 7, 2, False),
    ],
    "duplicate_emails": [("a@x", 2, 1)],
    "employee_column_profile": [
        ("emp_id", 9, 0, 9, "1", "9"),
        ("first_name", 9, 0, 9, "Ada", "Ivy"),
        ("last_name", 9, 0, 2, '"É"', "X"),
        ("email", 9, 0, 9, " a@x", "i@x"),
        ("phone", 9, 2, 7, "", "7"),
        ("job_title", 9, 9, 0, None, None),
        ("salary", 9, 1, 7, "0.00", "95000.00"),
        ("age", 9, 1, 2, "17", "30"),
        ("status", 9, 1, 4, "Active ", "pending"),
        ("dept_id", 9, 1, 4, "1", "99"),
        ("manager_id", 9, 1, 5, "1", "404"),
        ("hire_date", 9, 8, 1, "2020-02-29", "2020-02-29"),
        ("created_at", 9, 9, 0, None, None),
    ],
    "identity_marks": [
        ("employees", 9, 1, 9, 10, 0, 0),
        ("projects", 4, 10, 15, 16, 2, 1),
        ("customer_orders", 3, 1, 4, 5, 1, 1),
    ],
    "order_item_key_check": [
        (1, 1, 7, 2, 1, False),
        (1, 1, 8, 2, 2, False),
        (2, None, 7, 1, 1, True),
    ],
    "order_lines_add_key": [
        (1, 1, 7, "Bolt", None, None, 2, "kept"),
        (1, 1, 8, "Nut", None, None, 1, "conflict"),
        (1, 1, 8, "nut", None, None, 1, "conflict"),
        (2, None, 7, "Bolt", None, None, 1, "null_key"),
        (9, 1, 7, "Bolt", None, None, 1, "orphan"),
    ],
    "phone_unique_check": [
        ("unique", "555", 2, 1),
        ("unique", None, 2, 8),
        ("unique_not_null", "555", 2, 1),
    ],
    "relationship_cardinality": [
        ("employee_detail", 4, 2, 1, "1:N"),
        ("employee_department", 8, 1, 4, "N:1"),
        ("manager_employee", 8, 3, 1, "1:N"),
        ("employee_project", 7, 3, 3, "M:N"),
        ("customer_order", 3, 2, 1, "1:N"),
    ],
    "required_value_check": [
        (1, "first_name", "missing", None),
        (1, "last_name", "too_long", 51),
        (2, "email", "missing", None),
        (2, "status", "too_long", 11),
    ],
    "change_feed_check": [
        (1, 9, "INSERT", "already_exists", None),
        (2, 40, "DELETE", "does_not_exist", None),
        (5, 41, "UPDATE", "old_values_differ", "salary,status"),
    ],
    "high_earner_lookup": [(1, "Ada", 90000, "Sales"), (2, "Bo", 90000, "Sales")],
    "order_folder_health": [
        (DECEMBER, 2, 1, 4, 1, 100, "REBUILD"),
        (NEW_YEAR, 1, 2, 2, 1, 100, "REBUILD"),
    ],
    "region_sales": [("north", 2, 6, 3), (None, 1, 5, 5)],
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    def cast_value(table: str, column: str, value: object) -> object:
        return (
            Decimal(str(value))
            if value is not None and "decimal" in COLUMNS[table][column]
            else value
        )

    tables = {}
    for header, rows in TABLES.items():
        table, *columns = header.replace(":", "").split()
        tables[table] = [
            {
                c: cast_value(table, c, value)
                for c, value in zip(columns, row, strict=True)
            }
            for row in rows
        ]
    return write_tables(tmp_path_factory.mktemp("company"), files=2, **tables)


def normalize_rows(rows) -> Counter:
    return Counter(
        tuple(round(float(v), 6) if isinstance(v, Decimal | float) else v for v in row)
        for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_result(spark, company, name):
    assert normalize_rows(all_jobs()[name](spark, company).collect()) == normalize_rows(
        EXPECTED[name]
    )


def test_json_export_preserves_nulls_order_and_quotes(spark, company):
    documents = dict(all_jobs()["employee_json_export"](spark, company).collect())
    assert len(documents) == 9
    assert documents[1] == (
        '{"emp_id":1,"name":"Ada X","salary":90000.00,"hire_date":"2020-02-29",'
        '"department":"Sales","projects":[10,11,12]}'
    )
    assert documents[8] == (
        '{"emp_id":8,"name":"Hal \\"É\\"","salary":95000.00,"hire_date":null,"department":null,"projects":[]}'
    )
