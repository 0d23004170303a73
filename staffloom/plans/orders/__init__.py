"""Order reports and table rewrite jobs."""

from staffloom.plans.orders.rewrites import (
    generate_test_orders,
    order_reseed,
    orders_schema_migration,
)
from staffloom.plans.orders.sales import (
    current_order_lines,
    daily_order_calendar,
    order_cube,
    orders_in_promotions,
    orders_without_current_lines,
)

__all__ = [
    "current_order_lines",
    "daily_order_calendar",
    "generate_test_orders",
    "order_cube",
    "order_reseed",
    "orders_in_promotions",
    "orders_schema_migration",
    "orders_without_current_lines",
]
