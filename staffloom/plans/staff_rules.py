"""Integrity constraints for the staff database."""

from staffloom.operators.rules import (
    ReferentialAction,
    Check,
    ForeignKey,
    Rule,
    Unique,
    one_of,
)

DEFAULT_DEPARTMENT = 0

# Allowed values for each categorical column.
EMPLOYEE_STATUSES = ("active", "inactive", "pending")
PROJECT_STATUSES = ("Active", "Completed", "On Hold")
PROJECT_ROLES = ("lead", "senior", "member", "intern")

# Required employee columns, and the maximum length of each text column in code points.
REQUIRED_EMPLOYEE_COLUMNS = ("first_name", "last_name", "email")
EMPLOYEE_TEXT_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone": 15,
    "job_title": 80,
}
STATUS_WIDTH = 10

CHK_BUDGET = Check("chk_budget", "budget >= 0")
EMPLOYEE_CHECKS = (
    Check("chk_salary", "salary > 0"),
    Check("chk_age", "age BETWEEN 18 AND 65"),
    one_of("chk_status", "status", *EMPLOYEE_STATUSES),
)

FK_DEPT = ForeignKey(
    "fk_dept",
    "departments",
    {"dept_id": "dept_id"},
    on_delete=ReferentialAction.SET_NULL,
    on_update=ReferentialAction.CASCADE,
    default=DEFAULT_DEPARTMENT,
)
FK_MANAGER = ForeignKey("fk_manager", "employees", {"manager_id": "emp_id"})
FK_EMP = ForeignKey(
    "fk_emp", "employees", {"emp_id": "emp_id"}, on_delete=ReferentialAction.CASCADE
)
FK_PROJECT = ForeignKey(
    "fk_project",
    "projects",
    {"project_id": "project_id"},
    on_delete=ReferentialAction.CASCADE,
)

# Parent tables are listed before their child tables.
RULES: dict[str, tuple[Rule, ...]] = {
    "departments": (Unique("uq_dept_name", ["dept_name"]), CHK_BUDGET),
    "employees": (Unique("uq_email", ["email"]), *EMPLOYEE_CHECKS, FK_DEPT, FK_MANAGER),
    "employee_details": (Unique("uq_emp", ["emp_id"]), FK_EMP),
    "projects": (
        Unique("uq_project_name", ["project_name"]),
        CHK_BUDGET,
        Check("chk_dates", "end_date > start_date"),
        one_of("chk_status", "status", *PROJECT_STATUSES),
        FK_DEPT,
    ),
    "emp_projects": (one_of("chk_role", "role", *PROJECT_ROLES), FK_EMP, FK_PROJECT),
}

# Projects numbered per department have a composite key that includes dept_id. Assignments reference both columns.
PROJECT_KEY = {"dept_id": "dept_id", "project_no": "project_no"}
NUMBERED_PROJECT_RULES: dict[str, tuple[Rule, ...]] = {
    "numbered_projects": (FK_DEPT,),
    "numbered_assignments": (
        ForeignKey(
            "fk_project",
            "numbered_projects",
            PROJECT_KEY,
            on_update=ReferentialAction.CASCADE,
        ),
    ),
}
