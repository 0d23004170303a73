"""Count all short phrases (n-grams) in a corpus using a suffix tree built in independent partitions, as in ERA
(Mansour et al., 2011).

The tree's symbols are words. A suffix consists of a language followed by the words from a given position to the end
of the text segment, truncated to ``depth`` words. A phrase's count is the sum of the leaf counts under its node.

The tree is partitioned vertically. Prefixes whose suffix count exceeds the per-task budget are extended by one word
and recounted, and the rest are packed into groups up to the budget. Each group then builds its subtrees independently.
During partitioning, a prefix is identified by its hash bucket (*cell*), which bounds the size of the group lookup
table. Hash collisions only co-locate prefixes and do not affect the counts, because subtrees compare the actual words.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staffloom.llm.arrays import lengths_to_offsets
from staffloom.llm.tasks import ship_library, split_batch

SUFFIXES_PER_GROUP = 1_000_000
MAX_CELLS = 1 << 24

# Characters that end a text segment. Phrases never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_CELLS_PER_BUDGET, _CELLS_PER_BLOCK = 32, 4096
_SPACE, _BREAK = ord(" "), ord("\n")
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(
        bytes.maketrans(
            PHRASE_DELIMITERS + b"\t", b"\n" * len(PHRASE_DELIMITERS) + b" "
        )
    )
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TOO_LARGE = -1
_BLOCK_SCHEMA = "first bigint, sizes binary"
_BUNDLE_SCHEMA = "group int, lang binary, words binary, counts binary"
_NODE_SCHEMA = "lang binary, phrase binary, n_words int, count bigint"


class Partitioning(NamedTuple):
    """Partition plan that assigns suffixes to groups.

    For prefixes of ``n + 1`` words, ``groups[n]`` maps each cell to a group ID or ``_TOO_LARGE``, and ``ends[n]`` is
    the exclusive upper bound of those IDs. Skewed suffixes that exceed the budget at every prefix length, such as
    those from a boilerplate line, are salted across ``spare`` overflow groups.
    """

    cells: int
    groups: tuple[np.ndarray, ...] = ()
    ends: tuple[int, ...] = ()
    spare: int = 0


def phrase_counts(
    texts_df: DataFrame, depth: int, min_count: int, budget: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Count the phrases of up to ``depth`` words that occur at least ``min_count`` times.

    ``texts_df`` must have binary ``lang`` and ``text`` columns. The result has ``lang``, ``phrase``, ``n_words`` and
    ``count``. The empty phrase holds the total word count for its language.
    """
    ship_library(texts_df.sparkSession)
    broadcast_plan = texts_df.sparkSession.sparkContext.broadcast(
        partition_vertically(texts_df, depth, budget)
    )

    def bundle_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            suffixes.bundled(broadcast_plan.value)
            for suffixes in _iter_suffixes(batches, depth)
        )

    def build_subtrees(bundles: pa.Table) -> pa.Table:
        prefix_length = 1 + np.searchsorted(
            broadcast_plan.value.ends, bundles["group"][0].as_py(), side="right"
        )
        return _build_subtree_nodes(bundles, depth, prefix_length, min_count)

    nodes_df = (
        texts_df.mapInArrow(bundle_suffixes, _BUNDLE_SCHEMA)
        .groupBy("group")
        .applyInArrow(build_subtrees, _NODE_SCHEMA)
    )
    key_cols = [
        F.col("lang").cast("string").alias("lang"),
        F.rtrim(F.col("phrase").cast("string")).alias("phrase"),
    ]
    return (
        nodes_df.groupBy(*key_cols, "n_words")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def partition_vertically(texts_df: DataFrame, depth: int, budget: int) -> Partitioning:
    """Pack prefixes into groups of at most ``budget`` suffixes, scanning the input once per prefix length needed.

    Each scan collects at most ``MAX_CELLS`` counts to the driver.
    """
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    plan = Partitioning(min(_CELLS_PER_BUDGET * (total_bytes // budget + 1), MAX_CELLS))
    for _ in range(depth):
        cell_sizes = _count_unassigned_suffixes(texts_df, plan)
        first_group_id = max(plan.ends, default=0)
        is_oversized = cell_sizes > budget
        cumulative_sizes = lengths_to_offsets(np.where(is_oversized, 0, cell_sizes))
        group_bounds = [0]
        while group_bounds[-1] < plan.cells:
            group_bounds.append(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[group_bounds[-1]] + budget,
                    side="right",
                )
                - 1
            )
        cell_to_group = np.repeat(
            np.arange(
                first_group_id, first_group_id + len(group_bounds) - 1, dtype=np.int32
            ),
            np.diff(group_bounds),
        )
        cell_to_group[is_oversized] = _TOO_LARGE
        n_overflow_groups = ceil(2 * cell_sizes[is_oversized].sum() / budget)
        plan = Partitioning(
            plan.cells,
            (*plan.groups, cell_to_group),
            (*plan.ends, first_group_id + len(group_bounds) - 1),
            n_overflow_groups,
        )
        if not n_overflow_groups:
            break
    return plan


def _count_unassigned_suffixes(texts_df: DataFrame, plan: Partitioning) -> np.ndarray:
    """Count the suffixes not yet assigned to a group, per cell at the next prefix length."""
    broadcast_plan = texts_df.sparkSession.sparkContext.broadcast(plan)
    prefix_length = len(plan.groups) + 1
    n_cells = plan.cells

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_sizes = np.zeros(n_cells, np.int64)
        for suffixes in _iter_suffixes(batches, prefix_length):
            unassigned = np.flatnonzero(
                suffixes.groups(broadcast_plan.value) == _TOO_LARGE
            )
            np.add.at(cell_sizes, suffixes.cells(unassigned, prefix_length, n_cells), 1)
        yield _pack_cell_sizes(cell_sizes)

    partial_counts_df = texts_df.mapInArrow(count_partition, _BLOCK_SCHEMA).repartition(
        "first"
    )
    totals_df = partial_counts_df.mapInArrow(
        lambda batches: iter([_pack_cell_sizes(_sum_cell_sizes(batches, n_cells))]),
        _BLOCK_SCHEMA,
    )
    return _sum_cell_sizes(totals_df.toArrow().to_batches(), n_cells)


def _pack_cell_sizes(cell_sizes: np.ndarray) -> pa.RecordBatch:
    """Serialize cell sizes into compressed blocks, skipping all-zero blocks.

    Every task has counts for nearly every cell, so one row per cell would grow quadratically with corpus size.
    """
    block_starts = [
        start
        for start in range(0, len(cell_sizes), _CELLS_PER_BLOCK)
        if cell_sizes[start:][:_CELLS_PER_BLOCK].any()
    ]
    blocks = [
        zstandard.compress(cell_sizes[start:][:_CELLS_PER_BLOCK].tobytes(), level=1)
        for start in block_starts
    ]
    return pa.record_batch(
        {
            "first": pa.array(block_starts, pa.int64()),
            "sizes": pa.array(blocks, pa.binary()),
        }
    )


def _sum_cell_sizes(batches: Iterable[pa.RecordBatch], n_cells: int) -> np.ndarray:
    cell_sizes = np.zeros(n_cells, np.int64)
    for block in (block for batch in batches for block in batch.to_pylist()):
        cell_sizes[block["first"] :][:_CELLS_PER_BLOCK] += np.frombuffer(
            zstandard.decompress(block["sizes"]), np.int64
        )
    return cell_sizes


class _Suffixes:
    """Dictionary-encoded suffixes of a batch of texts. ``paths`` has a language row, then one row per word position."""

    def __init__(self, batch: pa.RecordBatch, depth: int):
        texts = batch["text"].to_pylist()
        languages = batch["lang"].dictionary_encode()
        normalized_text = b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE)
        byte_values = np.frombuffer(normalized_text, np.uint8)
        in_word = (byte_values != _SPACE) & (byte_values != _BREAK)
        word_ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
        in_word[word_ends] = True
        # Word ID 0 is the empty word, used as padding past the end of a segment.
        word_ids, self._words = _dictionary_encode_words(
            b" " + byte_values[in_word].tobytes().replace(b"\n", b" ")
        )
        has_next_word = np.ones(len(word_ids), bool)
        has_next_word[
            np.searchsorted(
                word_ends, np.flatnonzero(byte_values == _BREAK), side="right"
            )
        ] = False

        self.paths = np.zeros((depth + 1, len(word_ends)), np.int32)
        words_per_text = np.diff(
            np.searchsorted(
                word_ends, lengths_to_offsets([len(text) + 1 for text in texts])
            )
        )
        self.paths[0], self.paths[1] = (
            np.repeat(languages.indices.to_numpy(), words_per_text),
            word_ids[1:],
        )
        for level in range(1, depth):
            self.paths[level + 1, :-1] = self.paths[level, 1:] * has_next_word[1:-1]
        self._languages = languages.dictionary
        self._seed = xxh3_64_intdigest(normalized_text) >> 2
        self._language_hashes, self._word_hashes = _hash_values(
            self._languages
        ), _hash_values(self._words)

    def cells(
        self, suffix_indices: np.ndarray, prefix_length: int, n_cells: int
    ) -> np.ndarray:
        """Hash the language and first ``prefix_length`` words of each selected suffix to a cell."""
        hashes = self._language_hashes[self.paths[0, suffix_indices]]
        for word_ids in self.paths[1 : prefix_length + 1]:
            hashes = (
                hashes ^ self._word_hashes[word_ids[suffix_indices]]
            ) * _HASH_MULTIPLIER
        return ((hashes >> 32) * n_cells >> 32).view(np.int64)

    def groups(self, plan: Partitioning) -> np.ndarray:
        """Return the group ID of each suffix's shortest assigned prefix, or ``_TOO_LARGE`` if there is none."""
        group_ids = np.full(self.paths.shape[1], _TOO_LARGE, np.int32)
        for prefix_length, cell_to_group in enumerate(plan.groups, 1):
            unassigned = np.flatnonzero(group_ids == _TOO_LARGE)
            group_ids[unassigned] = cell_to_group[
                self.cells(unassigned, prefix_length, plan.cells)
            ]
        return group_ids

    def bundled(self, plan: Partitioning) -> pa.RecordBatch:
        """Return one row per group and language, with its distinct suffixes and their counts in compressed form."""
        group_ids = self.groups(plan)
        if (unassigned := np.flatnonzero(group_ids == _TOO_LARGE)).size:
            # Salt per batch to spread skewed suffixes while keeping this batch's duplicates together for pre-aggregation.
            group_ids[unassigned] = (
                plan.ends[-1]
                + (self.cells(unassigned, len(plan.ends), 1 << 31) + self._seed)
                % plan.spare
            )
        leaves, counts = _aggregate_leaves(
            np.vstack([group_ids, self.paths]), np.ones(len(group_ids), np.int64)
        )
        bundle_starts = np.flatnonzero(np.diff(leaves[:2], prepend=-1).any(axis=0))
        bundle_bounds = np.append(bundle_starts, len(counts))
        _, offsets, word_buffer = self._words.take(leaves[2:].T.ravel()).buffers()
        byte_bounds = np.frombuffer(offsets, np.int64)[
            bundle_bounds * (len(leaves) - 2)
        ]
        return pa.record_batch(
            {
                "group": leaves[0, bundle_starts],
                "lang": self._languages.take(leaves[1, bundle_starts]),
                "words": _compress_slices(
                    np.frombuffer(word_buffer, np.uint8), byte_bounds
                ),
                "counts": _compress_slices(counts, bundle_bounds),
            }
        )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[_Suffixes]:
    suffix_batches = (
        _Suffixes(chunk, depth) for batch in batches for chunk in split_batch(batch)
    )
    return (suffixes for suffixes in suffix_batches if suffixes.paths.size)


def _build_subtree_nodes(
    bundles: pa.Table, depth: int, prefix_length: int, min_count: int
) -> pa.Table:
    """Build a group's subtrees, represented as sorted leaves and their branching levels, and return the nodes.

    Nodes shorter than ``prefix_length`` words also have leaves in other groups, so their partial counts are emitted
    even when below ``min_count``.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    bundle_counts = [
        np.frombuffer(decompress(payload), np.int64)
        for payload in bundles["counts"].to_pylist()
    ]
    word_ids, vocabulary = _dictionary_encode_words(
        b"".join(map(decompress, bundles["words"].to_pylist()))
    )
    languages = bundles["lang"].combine_chunks().dictionary_encode()
    language_ids = np.repeat(
        languages.indices.to_numpy(), [len(counts) for counts in bundle_counts]
    )
    leaves, leaf_counts = _aggregate_leaves(
        np.vstack([language_ids, word_ids.reshape(-1, depth).T]),
        np.concatenate(bundle_counts),
    )

    is_word = np.diff(np.frombuffer(vocabulary.buffers()[1], np.int64)) > 1
    is_node_start = np.zeros(len(leaf_counts), bool)
    node_tables = []
    for level, symbols in enumerate(leaves):
        is_node_start |= np.diff(symbols, prepend=-1) != 0
        node_starts = np.flatnonzero(is_node_start)
        node_counts = np.add.reduceat(leaf_counts, node_starts)
        should_emit = ((node_counts >= min_count) | (level < prefix_length)) & (
            is_word[symbols[node_starts]] if level else True
        )
        paths = leaves[: level + 1, node_starts[should_emit]]
        _, offsets, word_buffer = vocabulary.take(paths[1:].T.ravel()).buffers()
        phrases = _to_binary_array(
            np.frombuffer(offsets, np.int64)[np.arange(paths.shape[1] + 1) * level],
            word_buffer or b"",
        )
        columns = (
            languages.dictionary.take(paths[0]),
            phrases.cast(pa.binary()),
            np.full_like(paths[0], level),
        )
        node_tables.append(
            pa.table(
                [*columns, node_counts[should_emit]],
                names=["lang", "phrase", "n_words", "count"],
            )
        )
    return pa.concat_tables(node_tables)


def _aggregate_leaves(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``paths`` in lexicographic order and the sum of ``counts`` for each."""
    sort_keys = np.zeros(len(counts), np.int64)
    key_range = 1
    for symbols in paths:
        radix = int(symbols.max()) + 1
        if key_range * radix >= 1 << 63:
            unique_keys, sort_keys = np.unique(sort_keys, return_inverse=True)
            key_range = len(unique_keys)
        sort_keys = sort_keys * radix + symbols
        key_range = key_range * radix
    order = np.argsort(sort_keys)
    run_starts = np.flatnonzero(np.diff(sort_keys[order], prepend=-1))
    return paths.take(order[run_starts], axis=1), np.add.reduceat(
        counts[order], run_starts
    )


def _dictionary_encode_words(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``text`` and return the word IDs and vocabulary.

    Every word must end with a single space, which is retained in its vocabulary entry.
    """
    word_ends = np.flatnonzero(np.frombuffer(text, np.uint8) == _SPACE) + 1
    encoded = _to_binary_array(np.append(0, word_ends), text).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _to_binary_array(offsets: np.ndarray, data: bytes | pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def _compress_slices(values: np.ndarray, bounds: Sequence[int]) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(values[start:end].tobytes()) for start, end in zip(bounds, bounds[1:])
    ]
