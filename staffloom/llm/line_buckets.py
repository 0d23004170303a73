"""Bucket similar lines with locality-sensitive hashing. Uses built-in Spark functions only.

Each line variant has a ``node``, a normalized ``form`` and that form's ``length``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffloom.operators.joins import union_all
from staffloom.operators.skew import HotKeys
from staffloom.sources.scratch import stored

_SHINGLE_BYTES = 8
_BUCKET_SHINGLES = 3
_RANGE_BITS = 6

# If one in five characters differs, one sample in six still matches, so 97% of such lines match on at least one.
_SAMPLES, _SAMPLE_CHARACTERS = 20, 8

_HOT_BUCKET_SAMPLE_FRACTION = 0.02


def find_shared_buckets(variants: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``length`` for each bucket that a variant shares with another.

    Nearly all buckets are singletons. They are filtered out in three separate passes to keep each shuffle small.
    """
    bucket_fns = (
        partial(_shingle_buckets, negative=True),
        partial(_shingle_buckets, negative=False),
        _sample_buckets,
    )
    return union_all(
        stored(_drop_singleton_buckets(variants, bucket_fn)) for bucket_fn in bucket_fns
    )


def _drop_singleton_buckets(
    variants: DataFrame, bucket_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop single-member buckets. Those hot in a sample are known to be shared, so they are spread across tasks."""
    sample = bucket_fn(variants.sample(_HOT_BUCKET_SAMPLE_FRACTION, seed=0))
    num_splits = HotKeys(sample, ["bucket"]).pieces(["bucket"])
    is_hot = F.lit(False) if num_splits is None else num_splits > 1
    partition_key = (
        F.col("bucket")
        if num_splits is None
        else F.when(is_hot, F.col("node")).otherwise(F.col("bucket"))
    )
    counted = bucket_fn(variants).withColumn(
        "size", F.count("*").over(Window.partitionBy(partition_key))
    )
    return counted.filter(is_hot | (F.col("size") > 1)).drop("size")


def _shingle_hashes(negative: bool) -> Column:
    """Return a form's distinct shingle hashes, ascending: the negative ones if ``negative``, else the non-negative.

    Spark interprets lambdas per element, so only one is used. It clamps all hashes of the opposite sign to a
    sentinel value, which compiled code then removes.
    """
    padding = F.lit(" " * (_SHINGLE_BYTES - 1))
    clamp, sentinel = (F.least, 0) if negative else (F.greatest, -1)

    def hash_shingle(padded: Column, start: Column) -> Column:
        return clamp(
            F.xxhash64(F.substring(padded, start, _SHINGLE_BYTES)), F.lit(sentinel)
        )

    # All elements reference the same bytes. Start positions 0 and 1 both yield the first shingle.
    repeated = F.array_repeat(
        F.concat(padding, "form", padding).cast("binary"),
        F.octet_length("form") + _SHINGLE_BYTES,
    )
    return F.sort_array(
        F.array_distinct(F.array_remove(F.transform(repeated, hash_shingle), sentinel))
    )


def _shingle_buckets(variants: DataFrame, negative: bool) -> DataFrame:
    """Emit one ``bucket`` per hash range in which a variant has a shingle, for the sign selected by ``negative``.

    A bucket is keyed by the first few hashes from the start of the range. Two variants match on those with a
    probability of about their Jaccard similarity to the power of ``_BUCKET_SHINGLES``.
    """
    hashes, pos = F.col("hashes"), F.col("turn")

    def get_hash_range(index: Column) -> Column:
        return F.shiftright(F.get(hashes, index), 64 - _RANGE_BITS)

    bucket_hashes = (
        hashes[(pos + offset) % F.size(hashes)] for offset in range(_BUCKET_SHINGLES)
    )
    return (
        variants.select("node", "length", _shingle_hashes(negative).alias("hashes"))
        .select("*", F.posexplode_outer(hashes).alias("turn", "hash"))
        .filter(~get_hash_range(pos).eqNullSafe(get_hash_range(pos - 1)))
        .select(F.xxhash64(*bucket_hashes).alias("bucket"), "node", "length")
    )


def _sample_buckets(variants: DataFrame) -> DataFrame:
    """Emit one ``bucket`` per character sample. Forms of equal length are sampled at the same positions."""
    positions = (
        f"int(pmod(xxhash64(sample, {i}), length(wide) DIV 4))"
        for i in range(_SAMPLE_CHARACTERS)
    )
    characters = (F.expr(f"substring(wide, {pos} * 4 + 1, 4)") for pos in positions)
    # UTF-32 uses four bytes per character, which allows random access without scanning the string.
    return (
        variants.select("node", "length", F.encode("form", "UTF-32").alias("wide"))
        .withColumn("sample", F.explode(F.sequence(F.lit(1), F.lit(_SAMPLES))))
        .select(
            F.xxhash64("sample", "length", *characters).alias("bucket"),
            "node",
            "length",
        )
    )
