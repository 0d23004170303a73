"""Run a file-source streaming query and publish after each micro-batch."""

from collections.abc import Callable
from math import ceil
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame

from staffloom.operators.layout import TARGET_FILE_BYTES
from staffloom.sources import files
from staffloom.sources.literals import literal_rows
from staffloom.sources.warehouse import Release, Warehouse

RETAINED_RELEASES_SETTING = "spark.staffloom.keptReleases"
DEFAULT_RETAINED_RELEASES = 5
MAX_FOLDERS = 12


def run_stream(
    warehouse: Warehouse,
    stream_df: DataFrame,
    process_batch: Callable[[Release, DataFrame], None],
    target_table: str,
    every: str | None,
    generation: int = 0,
) -> None:
    """Update ``target_table`` by publishing ``process_batch(release, batch)`` for each micro-batch of ``stream_df``.

    Returns once all available files have been processed. If ``every`` is set to a trigger interval such as
    '1 minute', it polls for new files until the query is stopped.

    The checkpoint is stored in the output folder, so a restart resumes from it. Spark replays interrupted batches
    and the source may resend rows at any time, so ``process_batch`` must be idempotent. It can deduplicate against
    the published tables, so no watermark is needed and late rows are never dropped. A new ``generation``
    reprocesses the feed from the beginning.

    When batches append to a table, its small folders are compacted once there are more than ``MAX_FOLDERS``. Of the
    releases published by the running stream, only the latest ``spark.staffloom.keptReleases`` are retained, so
    readers must finish within that many batches.
    """
    max_releases = max(
        int(
            warehouse.spark.conf.get(
                RETAINED_RELEASES_SETTING, str(DEFAULT_RETAINED_RELEASES)
            )
        ),
        1,
    )
    releases: list[Release] = []

    def build_release(release: Release, batch: DataFrame) -> None:
        process_batch(release, batch)
        for table in release.table_names:
            if len(release.paths(table)) > MAX_FOLDERS and release.paths(
                table
            ) != warehouse.paths(table):
                _compact_small_folders(release, table)
        if release.written:
            releases.append(release)

    def publish_batch(batch: DataFrame, _batch_id: int | None = None) -> None:
        warehouse.publish(build_release, batch=batch)
        if len(releases) > max_releases:
            _expire_release(releases.pop(0), successor=releases[0])

    checkpoint = f"{warehouse.root}/_streams/{target_table}-{generation}-{uuid5(NAMESPACE_URL, warehouse.input_dir).hex}"
    query = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not warehouse.has(target_table):
        # A feed with no files triggers no micro-batch, so publish an empty one to create the tables for readers.
        publish_batch(literal_rows(warehouse.spark, [], stream_df.schema))


def _compact_small_folders(release: Release, table: str) -> None:
    sizes = {
        path: files.total_bytes(release.spark, path) for path in release.paths(table)
    }
    if (
        len(small_paths := [path for path in sizes if sizes[path] < TARGET_FILE_BYTES])
        > MAX_FOLDERS
    ):
        df = release.spark.read.schema(release.read(table).schema).parquet(*small_paths)
        compacted_df = df.coalesce(
            ceil(sum(map(sizes.get, small_paths)) / TARGET_FILE_BYTES)
        )
        release.rewrite(
            table,
            compacted_df,
            kept=[path for path in sizes if path not in small_paths],
        )


def _expire_release(release: Release, successor: Release) -> None:
    """Delete the paths this stream wrote for ``release``, transferring any still in use to its ``successor``."""
    referenced_paths = successor.folders_in_use()
    for output in release.written:
        if output.path in referenced_paths:
            successor.written.append(output)
        else:
            output.remove()
