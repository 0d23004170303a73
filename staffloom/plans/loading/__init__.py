"""Ingestion of extracts and hire requests, key assignment and flat-file normalization."""

from staffloom.plans.loading.extracts import hr_database_load, orphan_assignment_cleanup
from staffloom.plans.loading.hires import (
    hire_batch_load,
    hire_defaults_fill,
    hire_keyed_insert,
    hire_supplied_keys,
    salary_cap_new_rows_only,
)
from staffloom.plans.loading.normal_forms import (
    normalize_phones,
    normalize_products,
    normalize_zip_codes,
)
from staffloom.plans.loading.order_lines import order_lines_add_key
from staffloom.plans.loading.sequences import shared_sequence_keys

__all__ = [
    "hire_batch_load",
    "hire_defaults_fill",
    "hire_keyed_insert",
    "hire_supplied_keys",
    "hr_database_load",
    "normalize_phones",
    "normalize_products",
    "normalize_zip_codes",
    "order_lines_add_key",
    "orphan_assignment_cleanup",
    "salary_cap_new_rows_only",
    "shared_sequence_keys",
]
