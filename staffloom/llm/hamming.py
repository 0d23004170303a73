"""Group 64-bit fingerprints into size-bounded buckets so that any pair close in Hamming distance shares a bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.operators.joins import lookup_join, union_all
from staffloom.sources.scratch import stored

# The low bits of a bucket id hold its block index, so the join key is a single long that can be radix sorted.
_BLOCK_BITS = 6


def block_masks(num_blocks: int, unit: int = 1) -> list[int]:
    """Split 64 bits into ``num_blocks`` masks of whole ``unit``-bit groups. Masks are signed, like Spark's longs."""
    masks = [0] * num_blocks
    for bit in range(64):
        masks[bit // unit % num_blocks] += 1 << bit if bit < 63 else -(1 << bit)
    return masks


def pigeonhole_buckets(
    fingerprints: DataFrame, masks: Sequence[int], max_size: int
) -> DataFrame:
    """Assign each distinct ``fingerprint`` to at least one ``bucket`` for every block in ``masks``.

    Two fingerprints that differ in fewer than ``len(masks)`` bits match on a whole block, so buckets are keyed by
    block and block value. Buckets larger than ``max_size`` are split recursively on the same principle, using blocks
    built from the bits that vary among their members. Every close pair still shares a bucket after splitting.
    """
    if max_size < 2 ** (len(masks) - 1):
        raise ValueError(
            f"{len(masks)} blocks cannot split buckets down to {max_size} fingerprints"
        )
    fingerprint = F.col("fingerprint")
    unbucketed = fingerprints.withColumn("bucket", F.lit(None).cast("bigint"))
    members = _bucket_by_blocks(unbucketed, F.lit(list(masks)).cast("array<bigint>"))
    finalized = []
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying"),
        )
        split_masks = _round_robin_masks(F.col("varying"), len(masks))
        oversized = stored(
            bucket_stats.filter(F.col("size") > max_size).select(
                "bucket", split_masks.alias("blocks")
            )
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        joined = lookup_join(members, oversized, "bucket")
        finalized.append(joined.filter(F.col("blocks").isNull()).drop("blocks"))
        members = stored(
            _bucket_by_blocks(
                joined.filter(F.col("blocks").isNotNull()), F.col("blocks")
            )
        )


def bucket_block_index(bucket: Column) -> Column:
    """Return a bucket's original block index, which is preserved across splits."""
    return bucket.bitwiseAND((1 << _BLOCK_BITS) - 1)


def _bucket_by_blocks(members: DataFrame, masks: Column) -> DataFrame:
    block_value = F.col("fingerprint").bitwiseAND(F.col("mask"))
    block_index = F.coalesce(bucket_block_index(F.col("bucket")), "number")
    return members.select(
        "bucket", "fingerprint", F.posexplode(masks).alias("number", "mask")
    ).select(
        F.shiftleft(F.xxhash64("bucket", "mask", block_value), _BLOCK_BITS)
        .bitwiseOR(block_index)
        .alias("bucket"),
        "fingerprint",
    )


def _round_robin_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    all_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda pos: F.call_function("shiftleft", one, pos),
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: int) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return F.aggregate(assigned_bits, zero, lambda mask, bit: mask.bitwiseOR(bit))

    return F.array(*map(build_mask, range(num_masks)))
