"""Readers for source extracts. Each table is stored as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from staffloom.sources.schemas import COLUMNS, declared_schema


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an extract or has a different type."""


def extract_path(folder: str, table: str) -> str:
    """Return the path of the extract for ``table`` in ``folder``."""
    return f"{folder}/{table}.parquet"


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(declared_schema(table)).parquet(
        extract_path(folder, table)
    )


def read_verified_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read an extract with its declared schema, raising ``SchemaMismatchError`` if the files do not match it.

    Spark would otherwise read a missing column as nulls, which pass every integrity rule.
    """
    actual_types = dict(
        spark.read.option("mergeSchema", True)
        .parquet(extract_path(folder, table))
        .dtypes
    )
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in COLUMNS[table].items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return read_extract(spark, folder, table)


def stream_extract(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a file stream with its declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob to also match single-file feeds, since a plain streaming path must be a directory.
    return reader.parquet(extract_path(folder, "{" + table + "}"))
