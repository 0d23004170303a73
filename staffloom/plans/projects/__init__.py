"""Project staffing, budget and overlap reports."""

from staffloom.plans.projects.overlaps import (
    double_booked_staff,
    project_overlap_counts,
    project_promotion_overlaps,
)
from staffloom.plans.projects.staffing import (
    assignment_roster,
    department_project_budgets,
    project_staffing,
    top_project_per_employee,
)

__all__ = [
    "assignment_roster",
    "department_project_budgets",
    "double_booked_staff",
    "project_overlap_counts",
    "project_promotion_overlaps",
    "project_staffing",
    "top_project_per_employee",
]
