"""Bulk changes that preserve consistency across tables."""

from staffloom.plans.changes.departments import (
    blocked_department_closures,
    department_close,
    department_close_to_default,
    department_dissolve,
    department_renumber,
)
from staffloom.plans.changes.employees import (
    employee_offboarding,
    phone_backfill,
    view_write_through,
)
from staffloom.plans.changes.money import budget_transfers, staged_salary_raise
from staffloom.plans.changes.statements import conditional_employee_change

__all__ = [
    "blocked_department_closures",
    "budget_transfers",
    "conditional_employee_change",
    "department_close",
    "department_close_to_default",
    "department_dissolve",
    "department_renumber",
    "employee_offboarding",
    "phone_backfill",
    "staged_salary_raise",
    "view_write_through",
]
