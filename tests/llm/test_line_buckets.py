import struct
from collections import Counter

import pytest
import xxhash

from staffloom.llm import line_buckets
from tests.llm.support import make_random_text
from tests.support import collect_multiset, create_df


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_buckets(line: str, negative: bool) -> list[int]:
    padded = f"{' ' * 7}{line}{' ' * 7}".encode()
    shingle_hashes = {
        to_signed_int64(xxhash.xxh64_intdigest(padded[start : start + 8], 42))
        for start in range(len(padded) - 7)
    }
    hashes = sorted(h for h in shingle_hashes if (h < 0) == negative)
    buckets = {}
    for index, first_hash in enumerate(hashes):
        bucket = 42
        for offset in range(3):
            bucket = xxhash.xxh64_intdigest(
                struct.pack("<q", hashes[(index + offset) % len(hashes)]), bucket
            )
        buckets.setdefault(first_hash >> 58, to_signed_int64(bucket))
    return list(buckets.values())


@pytest.mark.parametrize("negative", [True, False])
def test_shingle_buckets_match_reference_in_one_interpreted_pass(spark, negative):
    lines = [
        "a",
        "é",
        "日本語 привет",
        "la " * 50 + "la",
        *(make_random_text(num_words, num_words) for num_words in (1, 2, 9, 80, 3000)),
    ]
    variants_df = create_df(
        spark,
        "node bigint, form string, length int",
        *((node, line, len(line)) for node, line in enumerate(lines)),
    )
    buckets_df = line_buckets._shingle_buckets(variants_df, negative)
    expected = Counter(
        (node, bucket)
        for node, line in enumerate(lines)
        for bucket in reference_buckets(line, negative)
    )
    assert collect_multiset(buckets_df, "node", "bucket") == expected
    assert (
        buckets_df._jdf.queryExecution().analyzed().toString().count("lambdafunction(")
        == 1
    )
