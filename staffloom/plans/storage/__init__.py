"""Storage layout and table maintenance jobs."""

from staffloom.plans.storage.copies import (
    active_staff_copy,
    employee_workload,
    high_earner_lookup,
    hires_in_year,
    region_sales,
)
from staffloom.plans.storage.lookups import email_lookup, orders_two_key_lookup
from staffloom.plans.storage.upkeep import (
    file_health_report,
    order_folder_health,
    orders_purge_and_compact,
)

__all__ = [
    "active_staff_copy",
    "email_lookup",
    "employee_workload",
    "file_health_report",
    "high_earner_lookup",
    "hires_in_year",
    "order_folder_health",
    "orders_purge_and_compact",
    "orders_two_key_lookup",
    "region_sales",
]
