"""File layout optimization for a table's read patterns, and fragmentation metrics.

Parquet stores min/max statistics for every column per row group and page. If a table is sorted by a column
when written, a filter on that column skips nearly all of them. This data skipping acts like a database index.
"""

from collections.abc import Iterable, Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staffloom.operators.ordering import Order
from staffloom.operators.ranges import with_overlap_counts
from staffloom.sources.checksums import same_rows
from staffloom.sources.literals import literal_rows

# Fragmentation percentages above which each maintenance action is recommended.
REORGANIZE_THRESHOLD_PCT = 10
REBUILD_THRESHOLD_PCT = 30

TARGET_FILE_BYTES = 128 * 2**20
ROWS_PER_BUCKET = 5_000_000
_MAX_BLOOM_BYTES = 8 * 2**20

# Sort order is checked in runs of 2^20 rows, so that a very large file is spread across tasks.
_BITS_PER_RUN = 20


class RowMismatchError(RuntimeError):
    """Raised when two tables that should contain the same rows differ."""


def cluster_by_range(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort ``rows`` so they are written as sorted files with disjoint ranges.

    End ``order`` with a unique key, so that a heavily skewed value is spread across several files.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def repartition_for_write(
    rows: DataFrame, column: str, buckets: int | None = None
) -> DataFrame:
    """Rebalance ``rows`` to write few files per value or bucket of ``column``, splitting large partitions."""
    return (
        rows.hint("rebalance", buckets, column)
        if buckets
        else rows.hint("rebalance", column)
    )


def choose_bucket_count(*tables: DataFrame) -> int:
    """Return a bucket count that keeps bucket sizes manageable for all ``tables`` and uses all cores."""
    spark = tables[0].sparkSession
    max_row_count = max(table.count() for table in tables)
    target_buckets = max(
        ceil(max_row_count / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def bloom_filter_options(column: str, values_per_file: int) -> dict[str, str]:
    """Return writer options for a Bloom filter on ``column`` in every row group, with about 1% false positives."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": str(max(values_per_file, 1)),
        "parquet.bloom.filter.max.bytes": str(_MAX_BLOOM_BYTES),
    }


def plan_compaction_groups(files: Iterable[Row], target_bytes: int) -> list[list[Row]]:
    """Group ``file_ranges`` rows for compaction: files under half of ``target_bytes`` that are adjacent in key order.

    No group spans a larger file, so compaction creates no new overlaps. Overlapping files stay in one group, which
    removes their overlap, unless the group would exceed twice the target size.
    """
    groups, size, max_key = [[]], 0, None
    for file in sorted(
        files, key=lambda file: (file.min_key is not None, file.min_key, file.file_path)
    ):
        overlaps = max_key is not None and file.min_key <= max_key
        is_small = 2 * file.size_bytes < target_bytes
        if not is_small or size + file.size_bytes > target_bytes * (
            2 if overlaps else 1
        ):
            groups.append([])
            size, max_key = 0, None
        if is_small:
            groups[-1].append(file)
            size = size + file.size_bytes
            max_key = file.max_key if max_key is None else max(max_key, file.max_key)
    return [group for group in groups if len(group) > 1]


def compact_file_groups(
    rows: DataFrame, groups: Sequence[Sequence[Row]], key: str
) -> DataFrame:
    """Read only the grouped files and repartition their rows to be written as one sorted file per group."""
    file_groups = [
        (file.file_path, group_id)
        for group_id, group in enumerate(groups)
        for file in group
    ]
    source_df = rows.sparkSession.read.schema(rows.schema).parquet(
        *(unquote(path) for path, _ in file_groups)
    )
    group_lookup = literal_rows(
        rows.sparkSession, file_groups, "_file string, _group int"
    )
    grouped_df = (
        source_df.withColumn("_file", F.col("_metadata.file_path"))
        .join(group_lookup, "_file")
        .drop("_file")
    )
    return (
        grouped_df.repartitionById(len(groups), "_group")
        .sortWithinPartitions(key)
        .drop("_group")
    )


def file_ranges(table: DataFrame, key: str) -> DataFrame:
    """Return the row count, size, key range and ``in_key_order`` flag per file of a table read directly from Parquet.

    Sort order is checked by comparing each key with the previous one, with nulls ordered first.
    """
    key_struct = F.col("boxed")
    run = F.shiftright("_metadata.row_index", _BITS_PER_RUN).alias("run")
    run_window = Window.partitionBy("file_path", "run").orderBy("row_index")
    run_stats = (
        table.select(
            "_metadata.file_path",
            "_metadata.file_size",
            "_metadata.row_index",
            run,
            F.col(key).alias("key"),
        )
        .withColumn("boxed", F.struct("key"))
        .withColumn("falls", F.lag(key_struct).over(run_window) > key_struct)
        .groupBy("file_path", "run")
        .agg(
            F.count("*").alias("rows"),
            F.max("file_size").alias("size"),
            F.min("key").alias("lowest"),
            F.min(key_struct).alias("first"),
            F.max(key_struct).alias("last"),
            F.bool_or("falls").alias("falls"),
        )
    )
    runs_out_of_order = F.lag("last").over(
        Window.partitionBy("file_path").orderBy("run")
    ) > F.col("first")
    return (
        run_stats.withColumn("falls", F.col("falls") | runs_out_of_order)
        .groupBy("file_path")
        .agg(
            F.sum("rows").alias("row_count"),
            F.max("size").alias("size_bytes"),
            F.min("lowest").alias("min_key"),
            F.max("last.key").alias("max_key"),
            (F.count_if("falls") == 0).alias("in_key_order"),
        )
    )


def advice(fragmentation_pct: Column) -> Column:
    """Return the recommended maintenance action: ``REBUILD``, ``REORGANIZE`` or ``OK``."""
    return (
        F.when(fragmentation_pct > REBUILD_THRESHOLD_PCT, "REBUILD")
        .when(fragmentation_pct > REORGANIZE_THRESHOLD_PCT, "REORGANIZE")
        .otherwise("OK")
    )


def with_fragmentation(
    parts: DataFrame, low: str, high: str, output_col: str
) -> DataFrame:
    """Measure a table's fragmentation from the key ranges of its files or directories.

    Adds ``output_col``, the number of other parts each part overlaps, and two table-level columns:
    ``disorder_pct``, the percentage of parts with any overlap, and ``advice``, the recommended maintenance action.
    """
    overlaps_df = with_overlap_counts(parts, low, high, **{output_col: []})
    overlap_pct = overlaps_df.agg(
        F.try_divide(F.count_if(F.col(output_col) > 0) * 100, F.count("*"))
    ).scalar()
    return overlaps_df.withColumn("disorder_pct", overlap_pct).withColumn(
        "advice", advice(F.col("disorder_pct"))
    )


def require_same_rows(expected: DataFrame, actual: DataFrame, message: str) -> None:
    """Raise ``RowMismatchError`` unless both tables contain the same rows, counting duplicates and ignoring order."""
    if not same_rows(expected, actual):
        raise RowMismatchError(message)
