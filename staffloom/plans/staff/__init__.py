"""Staff lists and views."""

from staffloom.plans.staff.lists import (
    employee_json_export,
    phone_directory,
    salary_list_page,
    staff_at_location,
    staff_directory,
    staff_without_phone,
    top_paid_employees,
)
from staffloom.plans.staff.matching import (
    departments_without_active_staff,
    employee_department_match,
    staff_without_department,
)
from staffloom.plans.staff.views import (
    active_employee_view,
    department_staff_report,
    employee_full_report,
    public_employee_view,
)

__all__ = [
    "active_employee_view",
    "department_staff_report",
    "departments_without_active_staff",
    "employee_department_match",
    "employee_full_report",
    "employee_json_export",
    "phone_directory",
    "public_employee_view",
    "salary_list_page",
    "staff_at_location",
    "staff_directory",
    "staff_without_department",
    "staff_without_phone",
    "top_paid_employees",
]
