"""Managers, teams and reporting lines."""

from staffloom.plans.organization.chart import (
    manager_span_totals,
    org_chart,
    org_chart_active,
    org_unreachable_staff,
)
from staffloom.plans.organization.managers import (
    manager_report,
    paid_above_manager,
    team_rosters,
)

__all__ = [
    "manager_report",
    "manager_span_totals",
    "org_chart",
    "org_chart_active",
    "org_unreachable_staff",
    "paid_above_manager",
    "team_rosters",
]
