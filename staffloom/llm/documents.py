"""Shared helpers for document DataFrames: building document keys and joining findings back to the documents."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join
from staffloom.operators.skew import HotKeys
from staffloom.sources.scratch import fits_broadcast


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a key that identifies a document even if its ``doc_id`` is null or duplicated.

    The key sorts by ``doc_id`` with nulls last. Rows with the same id and text count as the same document.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in count() if (name := f"_working_{i}") not in existing_names
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, output_col: str, origin: DataFrame | HotKeys
) -> DataFrame:
    """Left join ``findings`` on ``document``, adding its ``finding`` as ``output_col`` (null if unmatched).

    ``findings`` is broadcast if small enough. Otherwise the texts are shuffled, but not sorted. ``origin`` is a narrow
    table with a ``document`` column, used to detect hot keys and spread them across tasks without scanning the texts.
    """
    keyed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    return lookup_join(
        keyed, with_hash_join_hint(findings), "document", origin=origin
    ).select("row.*", F.col("finding").alias(output_col))


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, unless ``df``, the much smaller join side, can be broadcast."""
    return df if fits_broadcast(df) else df.hint("shuffle_hash")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
