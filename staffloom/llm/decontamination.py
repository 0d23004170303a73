"""Detect benchmark contamination in training documents using per-shard suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. This yields each suffix's longest exact match and all
of its occurrences. Words are compared by value, not by hash. The documents are not shuffled: the benchmark is
distributed to the executors as memory-mapped blocks, which each task searches one at a time.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A null text has no words.
"""

import string
from collections.abc import Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.llm.arrays import concat_ranges, lengths_to_offsets
from staffloom.llm.documents import text_bytes
from staffloom.llm.suffix_array import Matches, SuffixArray
from staffloom.llm.tasks import (
    distribute_blocks,
    mapped_block,
    split_batch,
    with_computed_columns,
    write_blocks,
)
from staffloom.sources.scratch import scratch_folder

BLOCK_BYTES = 4 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + bytes(len(_SEPARATORS)),
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Measure how much of each row's full text overlaps with ``benchmark`` (columns ``item_id`` and ``text``).

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter but not empty. Adds:

    - ``matches``: exact matches spanning one or more windows, each with ``item_id``, ``start`` in the document,
      ``item_start`` and ``length``, measured in words. A window repeated within an item uses its first position;
    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``contaminated``: whether matches cover at least one word and at least ``min_percent`` of all words.

    Items with null or duplicate ids are searched like any other. An empty benchmark flags no documents.
    """
    item_id_type = dict(benchmark.dtypes)["item_id"]
    match_type = (
        f"struct<item_id: {item_id_type}, start: int, item_start: int, length: int>"
    )
    kernel = partial(
        _compute_contamination, _distribute_benchmark(benchmark, block_bytes), window
    )
    annotated = with_computed_columns(
        docs,
        text_bytes(),
        f"n_words bigint, n_hit bigint, matches array<{match_type}>",
        kernel,
    )
    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))
    return annotated.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": contaminated}
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest exact match across all shards for each ``item_id`` that shares a word with ``docs``.

    Each row has the match ``length`` in words and one occurrence: ``doc_id``, ``start`` and ``item_start``.
    """
    item_id_type = dict(benchmark.dtypes)["item_id"]
    doc_id_type = dict(docs.dtypes)["doc_id"]
    schema = f"item_id {item_id_type}, length bigint, doc_id {doc_id_type}, start bigint, item_start bigint"
    shard_matches = docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        partial(
            _longest_matches_by_shard, _distribute_benchmark(benchmark, block_bytes)
        ),
        schema,
    )
    longest = F.max(F.struct("length", "doc_id", "start", "item_start"))
    return (
        shard_matches.groupBy("item_id")
        .agg(longest.alias("match"))
        .select("item_id", "match.*")
    )


def _distribute_benchmark(benchmark: DataFrame, block_bytes: int) -> list[str]:
    """Tokenize the benchmark items, write them in blocks and distribute the blocks to the executors."""
    items = benchmark.select("item_id", text_bytes().alias("text")).distinct()
    total_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1

    def tokenize_block(table: pa.Table) -> pa.Table:
        return pa.table(
            {"item_id": table["item_id"], "words": _tokenize(table["text"].to_pylist())}
        )

    folder = scratch_folder(benchmark.sparkSession, "benchmark", lasting=True)
    write_blocks(
        items,
        F.pmod(F.xxhash64("item_id", "text"), ceil(total_bytes / block_bytes)),
        tokenize_block,
        folder,
    )
    return distribute_blocks(benchmark.sparkSession, folder)


def _tokenize(texts: Sequence[bytes]) -> pa.ListArray:
    """Split each text into words, dictionary-encoded with a shared vocabulary."""
    data = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = data != 0
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    list_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), words.dictionary_encode()
    )


class _ConcatenatedTexts:
    """Tokenized texts concatenated into one sequence, with a separator slot after each text."""

    def __init__(self, words: pa.ListArray):
        self.vocabulary = words.values.dictionary
        self.lengths = words.value_lengths().to_numpy()
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1]
        self._words = words.values.indices.to_numpy()

    def tokens(
        self, word_to_token: np.ndarray, separators: np.ndarray | int
    ) -> np.ndarray:
        """Map each word through ``word_to_token`` and insert ``separators`` after the texts."""
        return np.insert(
            word_to_token[self._words], np.cumsum(self.lengths), separators
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each global position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]


class _Shard(_ConcatenatedTexts):
    """A shard of documents indexed by a suffix array."""

    def __init__(self, texts: pa.Array):
        super().__init__(_tokenize(texts.to_pylist()))
        word_tokens, separators = np.split(
            np.arange(len(self.vocabulary) + len(texts)), [len(self.vocabulary)]
        )
        self.suffixes = SuffixArray(self.tokens(word_tokens, separators))

    def search(self, items: _ConcatenatedTexts, window: int) -> Matches:
        """Search the shard for every suffix of ``items``."""
        shard_tokens = (
            pc.index_in(items.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        window_sizes = np.repeat(np.minimum(items.lengths, window), items.lengths + 1)
        return self.suffixes.search(items.tokens(shard_tokens, -1), window_sizes)


def _compute_contamination(
    block_names: Sequence[str], window: int, texts: pa.Array
) -> list[tuple]:
    shard = _Shard(texts)
    matches = [[] for _ in range(len(texts))]
    coverage_deltas = np.zeros(len(shard.suffixes.starts), np.int64)
    for block in map(mapped_block, block_names):
        items = _ConcatenatedTexts(block.column("words"))
        positions, item_positions, window_counts = _merge_consecutive_windows(
            shard, items, shard.search(items, window)
        )
        (doc_indices, starts), (item_indices, item_starts) = shard.locate(
            positions
        ), items.locate(item_positions)
        lengths = np.minimum(items.lengths[item_indices], window) + window_counts - 1
        np.add.at(coverage_deltas, positions, 1)
        np.add.at(coverage_deltas, positions + lengths, -1)
        item_ids = block.column("item_id").take(item_indices).to_pylist()
        block_matches = zip(
            item_ids,
            starts.tolist(),
            item_starts.tolist(),
            lengths.tolist(),
            strict=True,
        )
        for doc_index, match in zip(doc_indices, block_matches, strict=True):
            matches[doc_index].append(match)
    hit_counts = np.add.reduceat(
        np.cumsum(coverage_deltas) > 0, shard.starts, dtype=np.int64
    )
    return list(zip(shard.lengths.tolist(), hit_counts.tolist(), matches, strict=True))


def _merge_consecutive_windows(
    shard: _Shard, items: _ConcatenatedTexts, matches: Matches
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge window matches that are consecutive in both the shard and the items. Return each run's start position
    in the shard, start position in the items, and window count."""
    matched = np.flatnonzero(matches.first < matches.last)
    dedup_keys = (
        items.locate(matched)[0] * len(shard.suffixes.starts) + matches.first[matched]
    )
    matched = matched[np.unique(dedup_keys, return_index=True)[1]]
    counts = (matches.last - matches.first)[matched]
    positions = shard.suffixes.starts[concat_ranges(matches.first[matched], counts)]
    item_positions = np.repeat(matched, counts)
    order = np.lexsort((positions, positions - item_positions))
    positions = positions[order]
    item_positions = item_positions[order]
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) != 1)
        | (np.diff(item_positions, prepend=-2) != 1)
    )
    return (
        positions[run_starts],
        item_positions[run_starts],
        np.diff(run_starts, append=len(positions)),
    )


def _longest_matches_by_shard(
    block_names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (chunk for batch in batches for chunk in split_batch(batch)):
        shard = _Shard(docs.column("text"))
        for block in map(mapped_block, block_names):
            items = _ConcatenatedTexts(block.column("words"))
            matches = shard.search(items, window=1)
            by_length = np.argsort(-matches.length, kind="stable")[
                : np.count_nonzero(matches.length)
            ]
            best = by_length[
                np.unique(items.locate(by_length)[0], return_index=True)[1]
            ]
            (item_indices, item_starts), (doc_indices, starts) = items.locate(
                best
            ), shard.locate(matches.place[best])
            item_ids = block.column("item_id").take(item_indices)
            doc_ids = docs.column("doc_id").take(doc_indices)
            columns = [item_ids, matches.length[best], doc_ids, starts, item_starts]
            yield pa.record_batch(
                columns, ["item_id", "length", "doc_id", "start", "item_start"]
            )
