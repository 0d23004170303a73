"""Data skew detection: find hot keys that have too many rows for a single task."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.session import shuffle_partitions

HOT_GROUP_SETTING = "spark.staffloom.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000


class HotKeys:
    """Detects the hot values of one or more keys of ``rows`` in a single scan, run on first use.

    A value is hot if its row count exceeds both ``spark.staffloom.hotGroupRows`` and half an average shuffle
    partition, so at most two per key and partition are collected. Each task finds its frequent values with a
    sketch, and no input rows are shuffled. The estimate only affects how work is distributed, never the result.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._keys = [list(key) for key in keys]

    def pieces(self, key: Sequence[str]) -> Column | None:
        """Return the number of salt buckets for each key value (1 unless it is hot), or None if no value is hot.

        The expression can be used on any table that has the columns of ``key``.
        """
        hashes_by_bucket_count = self._hot_hashes[self._keys.index(list(key))]
        cases = [
            F.when(self._hash(key).isin(hashes), count)
            for count, hashes in hashes_by_bucket_count.items()
        ]
        return F.coalesce(*cases, F.lit(1)) if cases else None

    def _hash(self, key: Sequence[str]) -> Column:
        return F.xxhash64(
            *(F.col(name).try_cast(self._rows.schema[name].dataType) for name in key)
        )

    @cached_property
    def _hot_hashes(self) -> list[dict[int, list[int]]]:
        spark = self._rows.sparkSession
        num_partitions = shuffle_partitions(self._rows.sparkSession)
        hashes = [
            self._hash(key).alias(f"hash{index}")
            for index, key in enumerate(self._keys)
        ]
        sketch_size = min(max(4 * num_partitions, 256), 1_000_000)
        # The null item holds the task's row count, so the same scan also gives the total.
        top_k_exprs = (
            f"array_append(approx_top_k(hash{index}, {sketch_size}, {sketch_size}), struct(NULL AS item, count(*) AS count))"
            for index in range(len(hashes))
        )
        counts = (
            self._rows.select(F.spark_partition_id().alias("task"), *hashes)
            .groupBy("task")
            .agg(F.array(*map(F.expr, top_k_exprs)).alias("by_key"))
            .select(F.posexplode("by_key").alias("key", "frequent"))
            .select("key", F.inline("frequent"))
            .groupBy("key", "item")
            .agg(F.sum("count").alias("rows"))
            .orderBy(F.desc("rows"), "item")
            .take((2 * num_partitions + 1) * len(hashes))
        )
        avg_partition_rows = counts[0].rows / num_partitions if counts else 0
        threshold = max(
            int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))),
            avg_partition_rows / 2,
        )
        hot_hashes = [defaultdict(list) for _ in hashes]
        for key_index, item, count in counts:
            if item is not None and count > threshold:
                # Limit buckets to a quarter of a partition. Bucket counts are powers of 4 to keep the expression short.
                hot_hashes[key_index][
                    4 ** ceil(log(4 * count / avg_partition_rows, 4))
                ].append(item)
        return hot_hashes


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed rows and hot-key rows. The latter is None if there are no hot keys."""
    bucket_count = HotKeys(rows, keys).pieces(keys)
    return (
        (rows, None)
        if bucket_count is None
        else (rows.filter(bucket_count == 1), rows.filter(bucket_count > 1))
    )
