"""SimHash near-duplicate detection using a byte-position inverted index with a count filter.

Fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of their eight positions.
The index maps each (position, byte) to a posting list of fingerprints. Candidate pairs that share too few
posting lists are pruned, and the rest are verified by exact Hamming distance.

A single index has only 2,048 posting lists, so candidate pairs would grow quadratically with corpus size. The
index is therefore split into bounded shards such that every near-duplicate pair still shares a shard. Only
distinct fingerprints are indexed, so a group of exact duplicates takes one entry.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staffloom.llm.arrays import concat_ranges, lengths_to_offsets
from staffloom.llm.components import connected_components, with_root
from staffloom.llm.documents import (
    document_key,
    text_bytes,
    unused_column_name,
    join_findings,
)
from staffloom.llm.hamming import block_masks, pigeonhole_buckets
from staffloom.llm.tasks import elementwise_kernel, ship_library, with_computed_columns
from staffloom.operators.joins import lookup_join
from staffloom.sources.scratch import stored

SEED = 42
SHARD_SIZE = 1024

_MAX_PAIRS_PER_BATCH = 1 << 20


def with_fingerprints(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint``, setting each bit that is set in more than half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and repeated shingles count each time. Text with fewer
    than ``shingle_words`` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """
    return with_computed_columns(
        docs_df,
        text_bytes(),
        "fingerprint bigint",
        elementwise_kernel(partial(_compute_fingerprint, shingle_words)),
    )


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs_df``, including duplicates.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ID in the connected component, and is null only if all of its IDs are null. Null and empty texts form
    one group. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    return _with_leaders(fingerprints_df, max_distance).select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by a hash of the text and then by
    the other columns. Identical rows are kept only once.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, shingle_words)
    is_canonical = F.col("document") == F.col("leader")
    row_counts_df = (
        _with_leaders(fingerprints_df, max_distance)
        .groupBy("document", is_canonical.alias("finding"))
        .count()
    )
    # ``finding`` is false for documents to drop, and true for canonical documents that have multiple rows.
    findings_df = stored(
        row_counts_df.filter(~F.col("finding") | (F.col("count") > 1)).drop("count")
    )
    marker_col = unused_column_name(docs_df)
    marked_df = join_findings(docs_df, findings_df, marker_col, fingerprints_df)
    unique_df = marked_df.filter(F.col(marker_col).isNull()).drop(marker_col)
    if findings_df.filter("finding").isEmpty():
        return unique_df
    dedup_window = Window.partitionBy(document_key()).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    ranked_df = marked_df.filter(F.col(marker_col)).withColumn(
        marker_col, F.row_number().over(dedup_window)
    )
    return unique_df.union(ranked_df.filter(F.col(marker_col) == 1).drop(marker_col))


def fingerprint_links(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``.

    Each shard emits at most one edge per member instead of every verified pair.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "A count filter on eight bytes needs a distance from 0 to 7 bits"
        )
    ship_library(fingerprints_df.sparkSession)
    bucketed_df = pigeonhole_buckets(
        fingerprints_df, block_masks(max_distance + 1, unit=8), shard_size
    )
    shards_df = (
        bucketed_df.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )
    return shards_df.filter(F.size("members") > 1).mapInArrow(
        partial(_find_shard_links, max_distance), "one bigint, other bigint"
    )


def _materialize_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    keyed_df = docs_df.select(document_key().alias("document"), "text")
    return stored(with_fingerprints(keyed_df, shingle_words).drop("text"))


def _with_leaders(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the canonical (smallest) ``document`` key in each row's connected component."""
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components_df = connected_components(fingerprint_links(distinct_df, max_distance))
    roots_df = stored(with_root(distinct_df, components_df, "fingerprint", "root"))
    canonical_df = lookup_join(
        roots_df, roots_df.groupBy("root").agg(F.min("first").alias("leader")), "root"
    )
    return lookup_join(
        fingerprints_df, canonical_df.select("fingerprint", "leader"), "fingerprint"
    )


def _compute_fingerprint(shingle_words: int, text: bytes) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, shingles)],
        dtype="<u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return (int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]),)


def _find_shard_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from fingerprints to their shard-local roots, batching shards to bound the candidate pair count."""
    for batch in batches:
        shards = batch.column(0)
        shard_sizes = shards.value_lengths().to_numpy().astype(np.int64)
        _, chunk_starts = np.unique(
            np.cumsum(shard_sizes * shard_sizes) // _MAX_PAIRS_PER_BATCH,
            return_index=True,
        )
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(shard_sizes)]):
            fingerprints = shards[start:end].flatten().to_numpy()
            left, right = _count_filter(
                fingerprints, shard_sizes[start:end], 8 - max_distance
            )
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = fingerprints[
                _local_component_roots(
                    len(fingerprints), left[is_match], right[is_match]
                )
            ]
            yield pa.record_batch(
                {
                    "one": fingerprints[roots != fingerprints],
                    "other": roots[roots != fingerprints],
                }
            )


def _count_filter(
    fingerprints: np.ndarray, shard_sizes: np.ndarray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of ``fingerprints`` in the same shard that match in at least ``min_matches`` byte positions."""
    byte_matrix = fingerprints.view(np.uint8).reshape(-1, 8)
    shard_ids = np.repeat(np.arange(len(shard_sizes)), shard_sizes)
    shard_starts = lengths_to_offsets(shard_sizes)[:-1]
    # Bytes that are constant within a shard match for every pair, so count them without indexing them.
    # Cap these implicit matches so that at least one match must still come from the index.
    implicit_matches = np.minimum.reduceat(
        byte_matrix, shard_starts
    ) == np.maximum.reduceat(byte_matrix, shard_starts)
    implicit_matches &= implicit_matches.cumsum(axis=1) < min_matches

    row_indices, byte_positions = np.nonzero(~implicit_matches[shard_ids])
    terms = (shard_ids[row_indices] * 8 + byte_positions) * 256 + byte_matrix[
        row_indices, byte_positions
    ]
    order = np.argsort(terms, kind="stable")
    terms, postings = terms[order], row_indices[order]

    next_indices = np.arange(1, len(terms) + 1)
    n_remaining = np.searchsorted(terms, terms, side="right") - next_indices
    pair_keys = (
        np.repeat(postings, n_remaining) * len(fingerprints)
        + postings[concat_ranges(next_indices, n_remaining)]
    )
    pair_keys, match_counts = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(pair_keys, len(fingerprints))
    is_candidate = (
        match_counts + implicit_matches.sum(axis=1)[shard_ids[left]] >= min_matches
    )
    return left[is_candidate], right[is_candidate]


def _local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
