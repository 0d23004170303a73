"""Deterministic synthetic data for load tests."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import choose, draw

# Value ranges for generated orders.
CUSTOMER_COUNT = 10
STATUSES = ("pending", "shipped", "delivered", "cancelled")
REGIONS = ("North", "South", "East", "West")
LOWEST_CENTS, HIGHEST_CENTS = 10_000, 100_000
FIRST_DAY, DAYS = date(2024, 1, 1), 365


def random_orders(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate orders with IDs 1 to ``count`` and uniformly distributed values.

    Each value is derived from a hash of the seed, column name and order ID, so the output is deterministic
    regardless of partition count or task retries.
    """

    def random_int(column: str, num_values: int) -> Column:
        return draw(num_values, F.lit(seed), F.lit(column), F.col("id"))

    cents = random_int("amount", HIGHEST_CENTS - LOWEST_CENTS + 1) + LOWEST_CENTS
    return spark.range(1, count + 1).select(
        F.col("id").alias("order_id"),
        (random_int("customer_id", CUSTOMER_COUNT) + 1)
        .cast("bigint")
        .alias("customer_id"),
        choose(random_int("status", len(STATUSES)) + 1, STATUSES).alias("status"),
        (cents * F.lit(Decimal("0.01"))).cast("decimal(10,2)").alias("amount"),
        F.date_add(F.lit(FIRST_DAY), random_int("order_date", DAYS)).alias(
            "order_date"
        ),
        choose(random_int("region", len(REGIONS)) + 1, REGIONS).alias("region"),
    )
