"""Integrity checks and statistics."""

from staffloom.plans.quality.constraints import (
    constraint_summary,
    constraint_violations,
    required_value_check,
    rule_trust_report,
)
from staffloom.plans.quality.refresh import order_statistics_refresh
from staffloom.plans.quality.statistics import (
    employee_column_profile,
    identity_marks,
    order_amount_histogram,
    table_statistics_approx,
)
from staffloom.plans.quality.uniqueness import (
    candidate_key_check,
    duplicate_emails,
    minimal_key_discovery,
    order_item_key_check,
    phone_unique_check,
    relationship_cardinality,
)

__all__ = [
    "candidate_key_check",
    "constraint_summary",
    "constraint_violations",
    "duplicate_emails",
    "employee_column_profile",
    "identity_marks",
    "minimal_key_discovery",
    "order_amount_histogram",
    "order_item_key_check",
    "order_statistics_refresh",
    "phone_unique_check",
    "relationship_cardinality",
    "required_value_check",
    "rule_trust_report",
    "table_statistics_approx",
]
