import struct
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from math import ceil, inf
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffloom.llm import queries
from staffloom.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_lengths,
)
from staffloom.llm.packing import (
    build_packed_sequences,
    tokenize_into_pieces,
    with_placements,
)
from staffloom.session import settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_random_text, write_corpus
from tests.support import LARGE_INPUT_CONF, collect_multiset, create_df, read_records

WORD_TOKENIZER = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)


def brute_force_min_bins(lengths: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum bin count and, for that count, the minimum load of the last bin."""
        candidates = []
        for i, length in enumerate(remaining):
            num_bins, load = solve(remaining[:i] + remaining[i + 1 :])
            candidates.append(
                (num_bins, load + length)
                if load + length <= capacity
                else (num_bins + 1, length)
            )
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def assert_valid_packing(bins: list, lengths: list[int], capacity: int) -> None:
    assert Counter(length for bin_lengths in bins for length in bin_lengths) == Counter(
        lengths
    )
    assert all(0 < sum(bin_lengths) <= capacity for bin_lengths in bins)


def reference_pieces(tokenizer_path: str, texts, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in texts:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def collect_sequence_lengths(placements_df, capacity: int) -> list[list[int]]:
    """Return the piece lengths of each sequence, asserting that the pieces are contiguous and within capacity."""
    spans_by_sequence = defaultdict(list)
    for sequence_id, offset, length in placements_df.select(
        "sequence_id", "offset", "length"
    ).collect():
        spans_by_sequence[sequence_id].append((offset, length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return [[length for _, length in spans] for spans in spans_by_sequence.values()]


def test_packing_is_optimal_even_when_best_fit_and_lower_bound_are_inexact():
    beats_best_fit_count = above_bound_count = 0
    for seed in range(600):
        rng = Random(seed)
        low, high = rng.choice([(1, 60), (10, 35), (14, 26), (8, 30)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = pack_lengths(lengths, 60, inf)
        min_bins = brute_force_min_bins(lengths, 60)
        assert_valid_packing(bins, lengths, 60)
        assert bin_count_lower_bound(lengths, 60) <= len(bins) == min_bins
        beats_best_fit_count += min_bins < len(best_fit_decreasing(lengths, 60))
        above_bound_count += min_bins > bin_count_lower_bound(lengths, 60)
    assert min(beats_best_fit_count, above_bound_count) > 10


@pytest.mark.parametrize("max_steps", [0, 50, 3000, 50_000])
def test_step_limited_search_returns_valid_packing(max_steps):
    lengths = Random(1).choices(range(250, 500), k=900)
    bins = pack_lengths(lengths, 1000, max_steps)
    assert_valid_packing(bins, lengths, 1000)
    assert len(bins) <= len(best_fit_decreasing(lengths, 1000))


def test_search_eliminates_most_best_fit_waste_on_medium_lengths():
    lengths = Random(1).choices(range(300, 1200), k=5000)
    lower_bound = bin_count_lower_bound(lengths, 4096)
    assert (
        2 * (len(pack_lengths(lengths, 4096, 200_000)) - lower_bound)
        < len(best_fit_decreasing(lengths, 4096)) - lower_bound
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_tokenizers_library(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 7,
        "a " * 8,
        "ΟΔΟΣ ́e 's it 'll<|endoftext|> \x1cx\x85y",
        make_random_text(1, 30_000),
    ]
    tokenizer_path = queries.resolve_tokenizer_path(name)
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), tokenizer_path, end_id=1, capacity=8, by_word=by_word
    )
    actual = collect_multiset(
        pieces_df, "doc_id", "piece", "start", "length", "token_ids"
    )
    assert actual == Counter(reference_pieces(tokenizer_path, enumerate(texts), 8))


def test_pieces_round_trip_with_nulls_duplicates_and_conflicting_columns(spark):
    texts = [
        (None, make_random_text(1, 300)),
        (None, None),
        *[(5, "one more copy")] * 150,
    ]
    texts += [(n, make_random_text(n, n % 40)) for n in range(300)]
    conflicting_cols = {
        name: F.lit("mine")
        for name in ("length", "offset", "sequence_id", "share", "_working_0", "a.b")
    }
    docs_df = create_df(spark, "doc_id bigint, text string", *texts).withColumns(
        conflicting_cols
    )
    with settings(spark, LARGE_INPUT_CONF):
        placements_df = with_placements(
            tokenize_into_pieces(docs_df, WORD_TOKENIZER, 1, 128),
            capacity=128,
            pieces_per_share=100,
        )
        sequences = {
            row.sequence_id: row
            for row in build_packed_sequences(placements_df).collect()
        }
        rows = placements_df.collect()
    chunks = [
        sequences[row.sequence_id].token_ids[4 * row.offset :][: 4 * row.length]
        for row in rows
    ]
    recovered = Counter(
        (row.doc_id, row.piece, row.start, row.length, chunk)
        for row, chunk in zip(rows, chunks)
    )
    assert recovered == Counter(reference_pieces(WORD_TOKENIZER, texts, 128))
    assert all(row.offset in sequences[row.sequence_id].offsets for row in rows)
    assert {(row.share, row["_working_0"], row["a.b"]) for row in rows} == {
        ("mine",) * 3
    }
    assert (
        len(collect_sequence_lengths(placements_df, 128))
        <= 1.08 * sum(row.length for row in rows) / 128
    )


def test_invalid_lengths_get_null_offset(spark):
    placements_df = with_placements(
        create_df(spark, "length int", (None,), (0,), (11,), (10,)), capacity=10
    )
    assert collect_multiset(placements_df, "length", "offset") == Counter(
        [(None, None), (0, None), (11, None), (10, 0)]
    )


def test_empty_corpus_yields_no_pieces_or_sequences(spark, tmp_path):
    for query in (queries.packed_pieces, queries.training_sequences):
        assert query(spark, write_corpus(tmp_path)).collect() == []


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    texts = [
        (record["doc_id"], record["text"])
        for record in read_records(sample_dir, "documents")
    ]
    expected = [
        (*piece, crc32(token_ids))
        for *piece, token_ids in reference_pieces(WORD_TOKENIZER, texts, 4096)
    ]
    placements_df = queries.packed_pieces(spark, sample_dir)
    assert collect_multiset(
        placements_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == Counter(expected)
    assert [dtype for _, dtype in placements_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    assert len(collect_sequence_lengths(placements_df, 4096)) == ceil(
        sum(piece[3] for piece in expected) / 4096
    )
