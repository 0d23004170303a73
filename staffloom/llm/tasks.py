"""Run Python in Spark tasks with bounded memory, and distribute read-only tables to those tasks."""

import io
import zipfile
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import cache, lru_cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staffloom.llm.documents import unused_column_name
from staffloom.sources import files
from staffloom.sources.scratch import scratch_folder

SLICE_BYTES = 4 << 20
MAX_DISTRIBUTED_BYTES = 16 << 30

BatchKernel = Callable[[pa.Array], Sequence[tuple] | pa.StructArray]


def with_computed_columns(
    df: DataFrame, input_col: Column, schema: str, kernel: BatchKernel
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to ``input_col``, one slice of rows at a time.

    Only ``input_col`` is sent to Python. A slice holds at most ``SLICE_BYTES``, or a single oversized value.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(batch):
                yield pa.array(kernel(batch_slice), arrow_type)

    # Wrap the UDF in a generator so that a downstream filter on an output column cannot evaluate it again.
    result_col = unused_column_name(df)
    computed = df.withColumn(result_col, F.explode_outer(F.array(compute(input_col))))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def elementwise_kernel(function: Callable[[Any], tuple]) -> BatchKernel:
    """Return a kernel that applies ``function`` to each value in a slice."""
    return lambda values: [function(value) for value in values.to_pylist()]


def split_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively halve ``batch`` until each slice fits in ``SLICE_BYTES`` or has a single row."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


class BoundedCache(dict):
    """A memoization cache for ``function`` that evicts all entries once its estimated size exceeds ``max_bytes``."""

    def __init__(self, function: Callable[[Any], Any], max_bytes: int = 48 << 20):
        super().__init__()
        self._function = function
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: Hashable) -> Any:
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        self._bytes += 160 + 4 * len(key)
        value = self[key] = self._function(key)
        return value


def write_blocks(
    df: DataFrame, block_id: Column, pack: Callable[[pa.Table], pa.Table], folder: str
) -> None:
    """Group by ``block_id``, apply ``pack``, and write each group as one Arrow stream file in a new ``folder``.

    The bytes go through Spark's text writer, so any file system is supported and task retries leave no duplicates.
    """
    ship_library(df.sparkSession)

    def serialize_block(table: pa.Table) -> pa.Table:
        packed = pack(table).combine_chunks()
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, packed.schema) as writer:
            writer.write_table(packed)
        return pa.table({"content": [sink.getvalue()]})

    blocks = df.groupBy(block_id.alias("block")).applyInArrow(
        serialize_block, "content binary"
    )
    blocks.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, "none")


def distribute_blocks(spark: SparkSession, folder: str) -> list[str]:
    """Distribute the blocks in ``folder`` to all executors, including any added later, and return their file names."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    part_files = (
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
    sizes = {name: files.total_bytes(spark, f"{folder}/{name}") for name in part_files}
    if sum(sizes.values()) > MAX_DISTRIBUTED_BYTES:
        raise ValueError(
            f"{folder} would take more than {MAX_DISTRIBUTED_BYTES:,} bytes of every executor's disk"
        )
    # Skip empty files: Spark's first task writes one even when it has no rows.
    block_names = [name for name, size in sizes.items() if size]
    for name in block_names:
        spark.sparkContext.addFile(files.qualify_path(spark, f"{folder}/{name}"))
    return block_names


@lru_cache(maxsize=4096)
def mapped_block(name: str) -> pa.RecordBatch:
    """Memory-map a distributed block, so that an executor's workers share its pages without copying."""
    return pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors, unless it was already shipped as an archive via ``--py-files``."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = files.qualify_path(
        spark, scratch_folder(spark, "library", lasting=True) + ".zip"
    )
    files.create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
