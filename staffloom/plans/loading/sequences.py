"""Surrogate key allocation from a sequence shared by multiple tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.operators.joins import union_all
from staffloom.plans.bookkeeping import read_key_counter, record_key_allocation
from staffloom.sources.schemas import KEYS
from staffloom.sources.warehouse import Release, Warehouse


def shared_sequence_keys(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tables: Sequence[str] = ("employees", "customer_orders"),
) -> DataFrame:
    """Assign keys from a shared sequence to the input rows of ``tables``, table by table in primary key order.

    Appends to ``sequence_keys`` and returns it. The key counter is saved as ``keys/shared``, so the next
    delivery, or an additional file in this one, resumes from it.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    allocate_keys = partial(_allocate_sequence_keys, folder=warehouse.input_dir)
    snapshot = warehouse.publish_once(
        "shared_sequence_keys", allocate_keys, follows=tables, tables=tables
    )
    return snapshot.read("sequence_keys").drop("delivery")


def _allocate_sequence_keys(
    release: Release, tables: Sequence[str], folder: str
) -> None:
    key_cols = ["delivery", "table_name", "row_id"]
    df = union_all(
        release.delivered(table)
        .select(F.lit(index), F.lit(folder), F.lit(table), *KEYS[table])
        .toDF("turn", *key_cols)
        for index, table in enumerate(tables)
    )
    if release.has("sequence_keys"):
        df = df.join(
            release.read("sequence_keys").filter(F.col("delivery") == folder),
            key_cols,
            "left_anti",
        )
    allocation = read_key_counter(release, "shared").draw(
        df, ["turn", "row_id"], "sequence_key"
    )
    release.write(
        append={
            "sequence_keys": record_key_allocation(
                release, "shared", allocation
            ).select(*key_cols, "sequence_key")
        }
    )
