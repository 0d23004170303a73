"""Table maintenance: fragmentation reports, small file compaction and reclustering."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.numbers import coalesce_zero
from staffloom.functions.text import text_in
from staffloom.operators.changes import delete_where
from staffloom.operators.joins import union_all
from staffloom.operators.layout import (
    TARGET_FILE_BYTES,
    cluster_by_range,
    file_ranges,
    repartition_for_write,
    compact_file_groups,
    require_same_rows,
    plan_compaction_groups,
    with_fragmentation,
)
from staffloom.session import settings, run_concurrently
from staffloom.sources.files import qualify_path
from staffloom.sources.literals import literal_rows
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import WriteSpec, Release, Snapshot, Warehouse

# Preferred sort key for each table.
SORT_KEYS = {
    "departments": "dept_id",
    "employees": "emp_id",
    "projects": "project_id",
    "emp_projects": "emp_id",
    "customer_orders": "order_id",
    "order_items": "order_id",
}

_MAINTENANCE_REPORT_SCHEMA = (
    "moment string, files bigint, size_bytes bigint, disorder_pct double, advice string"
)


def _measure_fragmentation(table: DataFrame, key: str) -> DataFrame:
    return with_fragmentation(
        stored(file_ranges(table, key)), "min_key", "max_key", "overlapping_files"
    )


def file_health_report(
    spark: SparkSession, input_dir: str, *, keys: Mapping[str, str] = SORT_KEYS
) -> DataFrame:
    """Report per-file row count, size and key range, plus table-level fragmentation, for the tables in ``keys``.

    ``disorder_pct`` is the percentage of a table's files with overlapping key ranges and determines ``advice``.
    ``is_unordered`` is true if any of the table's files is not sorted by the key.
    """
    state = Snapshot.of(spark, input_dir)

    def build_table_report(table: str) -> DataFrame:
        file_stats = _measure_fragmentation(state.read(table), keys[table])
        is_unordered = file_stats.agg(~F.bool_and("in_key_order")).scalar()
        return file_stats.select(
            F.lit(table).alias("table_name"), "*", is_unordered.alias("is_unordered")
        )

    return union_all(
        run_concurrently(spark, *(partial(build_table_report, table) for table in keys))
    )


def order_folder_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``orders_by_month``, partitioned by month, and report order ID overlap between partitions.

    The last two columns are table-level: the percentage of overlapping partitions and the recommended action.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    orders = warehouse.read("customer_orders").withColumn(
        "month_start", F.trunc("order_date", "month")
    )
    monthly_spec = WriteSpec(
        repartition_for_write(orders, "month_start"), partition_by=["month_start"]
    )
    warehouse.publish_tables(orders_by_month=monthly_spec)
    partition_stats = (
        warehouse.read("orders_by_month")
        .groupBy("month_start")
        .agg(F.count("*").alias("row_count"), *_order_id_range())
    )
    return with_fragmentation(
        stored(partition_stats), "min_order_id", "max_order_id", "overlapping_folders"
    )


def orders_purge_and_compact(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    action: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Delete cancelled orders, optimize the remaining files, and return a monthly summary of the result.

    ``customer_orders`` is published after the purge and again after optimization. A newer orders extract
    replaces the published table. See ``optimize_table`` for the options and the maintenance report.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    warehouse.publish_once(
        "orders_purge", partial(_purge, target_bytes=target_bytes), ["customer_orders"]
    )
    optimize_table(warehouse, "customer_orders", "order_id", action, target_bytes)
    return (
        warehouse.read("customer_orders")
        .groupBy(F.trunc("order_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("total_amount"),
            *_order_id_range(),
        )
    )


def optimize_table(
    warehouse: Warehouse,
    table: str,
    key: str,
    action: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Optimize a table's file layout, for example after many small appends.

    ``action`` is 'REORGANIZE' to compact adjacent small files up to ``target_bytes`` without sorting the rest,
    'REBUILD' to sort the whole table by ``key``, or 'OK' to leave it unchanged. By default it is chosen from the
    measured fragmentation. New files are published only after validating that the rows are unchanged. Returns
    ``<table>_upkeep``, a report of file statistics and fragmentation before and after.
    """
    if action not in (None, "OK", "REORGANIZE", "REBUILD"):
        raise ValueError(f"Unknown way to tidy: {action!r}")
    warehouse.publish(
        _optimize_files, table=table, key=key, action=action, target_bytes=target_bytes
    )
    return warehouse.read(f"{table}_upkeep")


def _order_id_range() -> list[Column]:
    return [
        F.min("order_id").alias("min_order_id"),
        F.max("order_id").alias("max_order_id"),
    ]


def _disable_file_packing(spark: SparkSession) -> AbstractContextManager:
    """Raise the file open cost so that Spark does not pack small files into one task and mix distant key ranges."""
    return settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    )


def _purge(release: Release, target_bytes: int) -> None:
    """Delete cancelled orders.

    Small and large files are rewritten to separate directories so that compaction need not copy the large ones.
    """
    release.take_newer_extract("customer_orders")
    orders = release.read("customer_orders")
    is_small = F.col("_metadata.file_size") * 2 < target_bytes
    parts = (
        delete_where(orders.filter(size_filter), text_in("status", "cancelled")).after
        for size_filter in (is_small, ~is_small)
    )
    with _disable_file_packing(release.spark):
        release.rewrite("customer_orders", *parts)


def _compact_small_files(
    release: Release, table: str, key: str, file_stats: Sequence[Row], target_bytes: int
) -> None:
    """Compact adjacent small files.

    Directories with nothing to compact are left unchanged. In the others, the remaining files are copied.
    """
    spark, df = release.spark, release.read(table)
    if not (groups := plan_compaction_groups(file_stats, target_bytes)):
        return
    paths = {file: qualify_path(spark, unquote(file.file_path)) for file in file_stats}
    paths_to_compact = {paths[file] for group in groups for file in group}
    unchanged_folders, paths_to_copy = [], []
    for folder in release.paths(table):
        paths_in_folder = {
            path for path in paths.values() if f"{path}/".startswith(f"{folder}/")
        }
        if paths_in_folder & paths_to_compact:
            paths_to_copy += paths_in_folder - paths_to_compact
        else:
            unchanged_folders.append(folder)
    copies = (
        [spark.read.schema(df.schema).parquet(*paths_to_copy)] if paths_to_copy else []
    )
    with _disable_file_packing(spark):
        release.rewrite(
            table, compact_file_groups(df, groups, key), *copies, kept=unchanged_folders
        )


def _summarize_fragmentation(file_stats: DataFrame) -> Row:
    return file_stats.agg(
        F.count("*").alias("files"),
        coalesce_zero(F.sum("size_bytes")).alias("size_bytes"),
        coalesce_zero(F.max("disorder_pct"), "double").alias("disorder_pct"),
        F.coalesce(F.max("advice"), F.lit("OK")).alias("advice"),
    ).first()


def _optimize_files(
    release: Release, table: str, key: str, action: str | None, target_bytes: int
) -> None:
    df = release.read(table)
    original_paths = release.paths(table)
    file_stats = stored(file_ranges(df, key))
    before = after = _summarize_fragmentation(
        with_fragmentation(file_stats, "min_key", "max_key", "overlapping_files")
    )
    action = action or before.advice
    if action == "REBUILD":
        # The row hash spreads a hot key across multiple files.
        release.rewrite(table, cluster_by_range(df, [key, F.xxhash64(*df.columns)]))
    elif action == "REORGANIZE":
        # Safe to collect: one row per file is no more than the driver already holds to plan a scan.
        _compact_small_files(release, table, key, file_stats.collect(), target_bytes)
    if release.paths(table) != original_paths:
        after, _ = run_concurrently(
            release.spark,
            lambda: _summarize_fragmentation(
                _measure_fragmentation(release.read(table), key)
            ),
            lambda: require_same_rows(df, release.read(table), f"tidied {table}"),
        )
    report = literal_rows(
        release.spark,
        [("before", *before), ("after", *after)],
        _MAINTENANCE_REPORT_SCHEMA,
    )
    release.write({f"{table}_upkeep": report})
