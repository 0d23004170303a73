"""Jobs that rewrite the order tables: key reseeding, schema migration and test data generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero
from staffloom.operators.joins import lookup_join
from staffloom.operators.keys import KeyCounter
from staffloom.operators.reshape import migrate_schema
from staffloom.plans.bookkeeping import record_key_allocation
from staffloom.session import run_concurrently
from staffloom.sources.generators import random_orders
from staffloom.sources.warehouse import Release, Warehouse


def order_reseed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 1000,
    step: int = 1
) -> DataFrame:
    """Assign new sequential keys to all orders in date order, and cascade them to the order lines.

    Publishes ``customer_orders``, ``order_items``, and the lines with no matching order as ``order_items_orphaned``.
    The key counter is saved as ``keys/customer_orders``. Returns ``order_key_map``, which maps old keys to new keys.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "order_reseed",
        _reseed,
        ["customer_orders", "order_items"],
        seed=seed,
        step=step,
    )
    return snapshot.read("order_key_map")


def _reseed(release: Release, seed: int, step: int) -> None:
    orders = release.read("customer_orders")
    lines = release.read("order_items")
    allocation = KeyCounter(seed, step).draw(
        orders, ["order_date", "order_id"], "new_order_id"
    )
    rekeyed = record_key_allocation(release, "customer_orders", allocation)
    new_keys = rekeyed.select("order_id", "new_order_id")
    key_map = new_keys.join(
        lines.groupBy("order_id").count(), "order_id", "left"
    ).select("order_id", "new_order_id", coalesce_zero("count").alias("lines_rekeyed"))
    new_orders = rekeyed.withColumn("order_id", F.col("new_order_id")).drop(
        "new_order_id"
    )
    is_orphan = F.col("new_order_id").isNull()
    new_lines = (
        lookup_join(lines, new_keys, "order_id")
        .withColumns(
            {
                "order_id": F.coalesce("new_order_id", "order_id"),
                "problem": F.when(is_orphan, "no_order"),
            }
        )
        .drop("new_order_id")
    )
    run_concurrently(
        release.spark,
        lambda: release.write(
            {"customer_orders": new_orders, "order_key_map": key_map}
        ),
        lambda: release.route(
            new_lines, "problem", "order_items", "order_items_orphaned"
        ),
    )


def orders_schema_migration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate the orders schema: drop ``version``, narrow ``amount``, add ``is_paid`` and a random ``guid_ref``.

    Publishes and returns ``customer_orders_v2``, so consumers of the old schema can migrate independently.
    Amounts that overflow the new type become null, and the originals are saved in ``order_amount_misfits``.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    snapshot = warehouse.publish_once(
        "orders_schema_migration", _migrate_orders, ["customer_orders"]
    )
    return snapshot.read("customer_orders_v2")


def _migrate_orders(release: Release) -> None:
    migration = migrate_schema(
        release.read("customer_orders"),
        key=["order_id"],
        add={"is_paid": F.lit(False), "guid_ref": F.expr("uuid()")},
        retype={"amount": "decimal(8,2)"},
        drop=["version"],
    )
    release.write(
        {
            "customer_orders_v2": migration.rows,
            "order_amount_misfits": migration.misfits,
        }
    )


def generate_test_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    count: int | None = None,
    seed: int = 42
) -> DataFrame:
    """Publish and return ``test_orders``: ``count`` random orders, by default as many as in ``customer_orders``.

    The output is deterministic for a given seed.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    row_count = warehouse.read("customer_orders").count() if count is None else count
    return warehouse.publish_tables(
        test_orders=random_orders(spark, row_count, seed)
    ).read("test_orders")
