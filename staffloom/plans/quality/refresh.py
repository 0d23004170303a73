"""Incremental refresh of stored column statistics without a full table scan."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.functions.dates import Period, in_period, split_into_periods
from staffloom.operators.profile import MergeableStatistics
from staffloom.plans.bookkeeping import resolve_delivery_number
from staffloom.sources import files
from staffloom.sources.checksums import row_hash
from staffloom.sources.literals import literal_rows
from staffloom.sources.schemas import COLUMNS, declared_schema
from staffloom.sources.scratch import stored
from staffloom.sources.warehouse import (
    ExtractChangedError,
    Release,
    Snapshot,
    Warehouse,
)

ORDER_STATISTICS = MergeableStatistics(tuple(COLUMNS["customer_orders"]))

# Default order date cutoffs. Each one starts a new batch.
ORDER_CUTOFFS = (date(2023, 1, 1), date(2024, 1, 1))

# The sketches can detect previously seen order ids once they exceed this fraction of all order ids.
_DUPLICATE_RATIO_THRESHOLD = 0.05

_CURRENT = "order_statistics"
_HISTORY = "order_statistics_history"
_FILES_READ = "order_statistics_files"
_PARTS_COUNTED = "order_statistics_parts"
_FINGERPRINT_COLUMNS = ["row_count", "checksum"]


def order_statistics_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = ORDER_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh ``order_statistics`` from new order files, one batch (``delivery``) at a time.

    Each date in ``cutoffs`` starts a new batch. Its statistics are merged into the stored ones, which take a few
    kilobytes per column regardless of row count. Subsequent runs skip processed files, ignore duplicates of those
    files, and only create batches that contain orders. New files that mix many previously processed orders with new
    ones raise ``ExtractChangedError``.

    Returns ``order_statistics_history``, with cumulative statistics per batch and column: exact row count, null count,
    min and max, and an approximate distinct count with a standard error of 0.8%.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    periods = split_into_periods(cutoffs)
    source_files = files.list_data_files(
        spark, Snapshot.of(spark, input_dir).paths("customer_orders")
    )
    new_files = literal_rows(
        spark, source_files, "path string, size_bytes bigint, modified_at bigint"
    )
    if warehouse.has(_FILES_READ):
        new_files = new_files.subtract(warehouse.read(_FILES_READ))
    partial_stats = _compute_incremental_stats(
        warehouse, [file.path for file in new_files.collect()], periods
    )
    for index, period in enumerate(periods):
        final_appends = {_FILES_READ: new_files} if period == periods[-1] else {}
        refresh = partial(
            _refresh_period_stats,
            turn=index,
            parts=partial_stats.filter(F.col("turn") == index),
            finished=final_appends,
        )
        warehouse.publish_once(
            "order_statistics_refresh", refresh, ["customer_orders"], period=period
        )
    return warehouse.read(_HISTORY)


def _compute_incremental_stats(
    snapshot: Snapshot, paths: Sequence[str], periods: Sequence[Period]
) -> DataFrame:
    """Compute partial statistics per file and period index (``turn``) in one scan, excluding any already merged."""
    orders = snapshot.spark.read.schema(declared_schema("customer_orders")).parquet(
        *paths
    )
    period_index = F.coalesce(
        *(
            F.when(in_period("order_date", period), index)
            for index, period in enumerate(periods)
        )
    )
    grouped = orders.groupBy(
        F.col("_metadata.file_path").alias("file"), period_index.alias("turn")
    )
    partial_stats = stored(
        grouped.agg(
            F.sum(row_hash(orders.columns)).alias("checksum"),
            *ORDER_STATISTICS.of_rows(),
        )
    )
    if not snapshot.has(_CURRENT):
        return partial_stats
    partial_stats = stored(
        partial_stats.join(
            snapshot.read(_PARTS_COUNTED), _FINGERPRINT_COLUMNS, "left_anti"
        )
    )
    if (
        ORDER_STATISTICS.shared_share(
            snapshot.read(_CURRENT), partial_stats, "order_id"
        )
        > _DUPLICATE_RATIO_THRESHOLD
    ):
        raise ExtractChangedError(
            "The new files repeat earlier orders. Deliver only new ones, or use a new output folder."
        )
    return partial_stats


def _refresh_period_stats(
    release: Release,
    period: Period,
    turn: int,
    parts: DataFrame,
    finished: dict[str, DataFrame],
) -> None:
    appends = dict(finished)
    if batch_number := resolve_delivery_number(release, "customer_orders", turn, parts):
        release.write(
            {
                _CURRENT: ORDER_STATISTICS.merge(
                    parts, *filter(None, [release.published(_CURRENT)])
                )
            }
        )
        report = ORDER_STATISTICS.report(release.read(_CURRENT))
        appends[_HISTORY] = report.select(F.lit(batch_number).alias("delivery"), "*")
        appends[_PARTS_COUNTED] = parts.select(
            "file", F.lit(period[0]).cast("date").alias("since"), *_FINGERPRINT_COLUMNS
        )
    release.write(append=appends)
