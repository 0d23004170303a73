"""Sales reports on orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero
from staffloom.functions.text import normalize_text
from staffloom.operators.joins import join_with_strategy
from staffloom.operators.ranges import range_join
from staffloom.operators.subqueries import not_in
from staffloom.sources.warehouse import read_table, read_tables


def order_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the order count and amount for every combination of year, region and status, with all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for year, 2 for region, 1 for status.
    """
    pre_aggregated = (
        read_table(spark, input_dir, "customer_orders")
        .groupBy(F.year("order_date").alias("order_year"), "region", "status")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))
        .withColumns(
            {"region": normalize_text("region"), "status": normalize_text("status")}
        )
    )
    return (
        pre_aggregated.cube("order_year", "region", "status")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("order_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        )
        .select(
            "rolled_up", "order_year", "region", "status", "order_count", "total_amount"
        )
    )


def daily_order_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the daily order count and amount from the first order date to the last, filling gaps with 0."""
    orders = read_table(spark, input_dir, "customer_orders")
    date_range = orders.agg(
        F.sequence(F.min("order_date"), F.max("order_date")).alias("days")
    )
    calendar = date_range.select(F.posexplode("days").alias("index", "calendar_date"))
    daily_sales = orders.groupBy(F.col("order_date").alias("calendar_date")).agg(
        F.count("*").alias("orders"), F.sum("amount").alias("amount")
    )
    return calendar.join(daily_sales, "calendar_date", "left").select(
        "calendar_date",
        (F.col("index") + 1).alias("day_no"),
        F.trunc("calendar_date", "month").alias("month_start"),
        coalesce_zero("orders").alias("order_count"),
        coalesce_zero("amount", "decimal(20,2)").alias("total_amount"),
    )


def orders_in_promotions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each order to every promotion active on its date. A promotion with a null end date never matches."""
    orders, promotions = read_tables(spark, input_dir, "customer_orders", "promotions")
    matches = range_join(orders, "order_date", promotions, "start_date", "end_date")
    return matches.select("order_id", "promo_id", "promo_name", "order_date", "amount")


def current_order_lines(
    spark: SparkSession, input_dir: str, *, strategy: str | None = None
) -> DataFrame:
    """Return the lines of each order's current version, with the order's customer and date.

    ``strategy`` optionally requests a 'hash', 'merge' or 'broadcast' join. It does not affect the result.
    """
    orders, lines = read_tables(spark, input_dir, "customer_orders", "order_items")
    return join_with_strategy(lines, orders, ["order_id", "version"], strategy).select(
        "order_id",
        "version",
        "customer_id",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
    )


def orders_without_current_lines(
    spark: SparkSession, input_dir: str, *, null_may_match: bool = True
) -> DataFrame:
    """Return orders with no lines for their current version. As in SQL ``NOT IN``, a null version may match any.

    If ``null_may_match`` is false, a null version never matches, so orders with only possible matches are included.
    """
    orders, lines = read_tables(spark, input_dir, "customer_orders", "order_items")
    order_headers = orders.select(
        "order_id", "version", "customer_id", "status", "amount"
    )
    return not_in(order_headers, lines, ["order_id", "version"], null_may_match)
