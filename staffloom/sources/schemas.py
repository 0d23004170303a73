"""Schemas and primary keys for the staff database, the order tables and their feeds."""

_EMPLOYEE_VALUES = {
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "phone": "string",
    "job_title": "string",
    "salary": "decimal(10,2)",
    "age": "int",
    "status": "string",
    "dept_id": "bigint",
    "manager_id": "bigint",
    "hire_date": "date",
    "created_at": "timestamp_ntz",
}

COLUMNS: dict[str, dict[str, str]] = {
    "departments": {
        "dept_id": "bigint",
        "dept_name": "string",
        "location": "string",
        "budget": "decimal(15,2)",
    },
    "employees": {"emp_id": "bigint", **_EMPLOYEE_VALUES},
    "employee_details": {
        "detail_id": "bigint",
        "emp_id": "bigint",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "birth_date": "date",
        "phones": "string",
    },
    "projects": {
        "project_id": "bigint",
        "project_name": "string",
        "status": "string",
        "budget": "decimal(15,2)",
        "start_date": "date",
        "end_date": "date",
        "dept_id": "bigint",
    },
    "emp_projects": {
        "emp_id": "bigint",
        "project_id": "bigint",
        "role": "string",
        "hours": "int",
        "joined_at": "date",
    },
    "salary_grades": {
        "grade": "string",
        "min_salary": "decimal(10,2)",
        "max_salary": "decimal(10,2)",
        "label": "string",
    },
    "employee_changes": {
        "change_id": "bigint",
        "op": "string",
        "emp_id": "bigint",
        **{f"old_{name}": data_type for name, data_type in _EMPLOYEE_VALUES.items()},
        **{f"new_{name}": data_type for name, data_type in _EMPLOYEE_VALUES.items()},
        "changed_at": "timestamp_ntz",
        "changed_by": "string",
        "published_at": "timestamp_ntz",
    },
    "hire_requests": {
        "request_id": "bigint",
        "batch_id": "bigint",
        "emp_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "job_title": "string",
        "salary": "decimal(10,2)",
        "age": "int",
        "status": "string",
        "dept_id": "bigint",
        "manager_id": "bigint",
        "hire_date": "string",
        "submitted_at": "timestamp_ntz",
        "submitted_by": "string",
    },
    "dept_requests": {
        "request_id": "bigint",
        "kind": "string",
        "dept_id": "bigint",
        "to_dept_id": "bigint",
        "amount": "decimal(15,2)",
        "requested_at": "timestamp_ntz",
    },
    "customer_orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "status": "string",
        "amount": "decimal(10,2)",
        "order_date": "date",
        "region": "string",
        "version": "int",
    },
    "order_items": {
        "order_id": "bigint",
        "version": "int",
        "product_id": "bigint",
        "product_name": "string",
        "quantity": "int",
        "unit_price": "decimal(8,2)",
    },
    "promotions": {
        "promo_id": "bigint",
        "promo_name": "string",
        "start_date": "date",
        "end_date": "date",
    },
}

# Transfers can overflow the extract's budget column, so every job publishes it with a wider decimal type.
PUBLISHED_TYPES: dict[str, dict[str, str]] = {
    "departments": {"budget": "decimal(25,2)"}
}

# Primary keys enforced by the source system. Order items and the two change feeds have none.
KEYS: dict[str, tuple[str, ...]] = {
    "departments": ("dept_id",),
    "employees": ("emp_id",),
    "employee_details": ("detail_id",),
    "projects": ("project_id",),
    "emp_projects": ("emp_id", "project_id"),
    "salary_grades": ("grade",),
    "hire_requests": ("request_id",),
    "customer_orders": ("order_id",),
    "promotions": ("promo_id",),
}


def declared_schema(table: str) -> str:
    """Return the schema of ``table`` as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )
