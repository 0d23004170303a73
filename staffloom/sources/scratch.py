"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives lost executors, cuts the lineage of a loop, and tells Spark its true size, so
that a later join broadcasts it only if it really is small.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from staffloom.sources.files import OwnedFolder

_SCOPE: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a new path in the scratch directory. With ``lasting``, it is exempt from ``scratch_scope`` cleanup."""
    folder = OwnedFolder(
        spark,
        f"{_scratch_root(spark)}/staffloom-{spark.sparkContext.applicationId}",
        label,
    )
    if not lasting and (tracked_folders := _SCOPE.get()) is not None:
        tracked_folders.append(folder)
    return folder.path


def _scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory, deleted on exit."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _temporary_folder()


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="staffloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to Parquet and return a DataFrame that reads the written files."""
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def briefly_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large result with ``stored`` and delete it when the block exits.

    Other results materialized inside the block are not deleted.
    """
    tracked_folders: list[OwnedFolder] = []
    try:
        with _track_folders(tracked_folders):
            materialized_df = stored(rows)
        yield materialized_df
    finally:
        for folder in tracked_folders:
            folder.remove()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``rows`` is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize the small side of a join unless it is already within the broadcast threshold.

    Spark cannot predict the output size of a filter or aggregation, and by the time runtime statistics are available
    it has started shuffling the large side. Materializing provides the size up front so it can plan a broadcast join.
    """
    return rows if fits_broadcast(rows) else stored(rows)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete results materialized inside the block on exit, so long-running jobs don't accumulate scratch data."""
    tracked_folders: list[OwnedFolder] = []
    try:
        with _track_folders(tracked_folders):
            yield
    finally:
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def _track_folders(made: list[OwnedFolder]) -> Iterator[None]:
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)
