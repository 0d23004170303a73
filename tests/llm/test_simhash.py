import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from staffloom.llm import queries, simhash
from staffloom.llm.components import connected_components
from staffloom.llm.hamming import block_masks, pigeonhole_buckets
from staffloom.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_in_id_order,
    make_random_text,
    find_connected_components,
    write_corpus,
)
from tests.support import LARGE_INPUT_CONF, collect_multiset, create_df, read_records


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def close(left: int, right: int, max_distance: int) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def make_clustered_fingerprints() -> list[int]:
    """Generate a dense cluster of fingerprints varying in few bits, a sparser cluster around it, and random outliers."""
    rng = Random(1)
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 12)
    bit_flips = [
        rng.sample(bits, rng.randint(1, 5)) for bits in [variable_bits, range(64)] * 120
    ]
    fingerprints = {center ^ sum(1 << bit for bit in bits) for bits in bit_flips} | {
        rng.getrandbits(64) for _ in range(50)
    }
    return [fingerprint - 2**63 for fingerprint in fingerprints]


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_groups_match_all_pairs_comparison(spark, small_dir, tmp_path, corpus):
    texts = EDGE_CASE_TEXTS * 2 + [
        replace_random_words(make_random_text(seed % 3, 900), seed)
        for seed in range(40)
    ]
    corpus_dir = (
        small_dir
        if corpus == "sample"
        else write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_records(corpus_dir, "documents")
    }
    roots = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if close(*map(fingerprints.get, pair), 2)
        ),
    )
    assert collect_multiset(queries.simhash_groups(spark, corpus_dir)) == Counter(
        (n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints
    )
    assert len(set(roots.values())) < len(roots)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(0, 4), (2, 1024), (2, 16), (4, 64)]
)
def test_splitting_oversized_shards_preserves_components(spark, distance, shard_size):
    fingerprints = make_clustered_fingerprints()
    edges_df = simhash.fingerprint_links(
        create_df(spark, "fingerprint bigint", *zip(fingerprints)), distance, shard_size
    )
    expected_edges = (
        pair for pair in combinations(fingerprints, 2) if close(*pair, distance)
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, expected_edges)


def test_buckets_respect_max_size(spark):
    buckets_df = pigeonhole_buckets(
        create_df(spark, "fingerprint bigint", *zip(make_clustered_fingerprints())),
        block_masks(3),
        20,
    )
    assert max(collect_multiset(buckets_df, "bucket").values()) <= 20


@pytest.mark.parametrize("least", [1, 6, 7])
def test_count_filter_returns_exactly_the_pairs_with_enough_matching_bytes(least):
    fingerprints = np.array(make_clustered_fingerprints()[:80] + [1, 2, 3])
    fingerprint_bytes = fingerprints.view(np.uint8).reshape(-1, 8)
    pairs = [*combinations(range(80), 2), *combinations(range(80, 83), 2)]
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprint_bytes[i] == fingerprint_bytes[j]).sum() >= least
    ]
    assert (
        list(zip(*simhash._count_filter(fingerprints, np.array([80, 3]), least)))
        == expected
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (999, 500),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with settings(spark, LARGE_INPUT_CONF):
        actual = collect_multiset(
            connected_components(create_df(spark, "a bigint, b bigint", *edges))
        )
    assert actual == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (make_random_text(seed, 60) for seed in range(3))
    rows = [
        (5, text_a, "a"),
        (5, text_a, "b"),
        (None, text_a, "c"),
        (9, text_a, "d"),
        (5, text_b, "e"),
    ]
    rows += [(None, text_c, "f"), (None, text_c, "f"), (7, None, "g"), (8, " ", "h")]
    docs_df = create_df(spark, "doc_id bigint, text string, fingerprint string", *rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(5, text_a), (5, text_b), (None, text_c), (7, None)]
    )
    assert (
        collect_multiset(deduped_df)
        == collect_multiset(simhash.drop_near_duplicates(docs_df.repartition(5)))
        <= Counter(rows)
    )
    component_ids = collect_in_id_order(
        simhash.near_duplicate_groups(docs_df), "component_id"
    )
    assert Counter(component_ids) == {5: 5, None: 2, 7: 2}
