import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staffloom.llm import queries
from staffloom.llm.decontamination import find_longest_matches, with_contamination
from staffloom.llm.suffix_array import SuffixArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    make_random_text,
    write_corpus,
)
from tests.support import get_final_plan, create_df, read_records

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_results(folder: str) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item in read_records(folder, "benchmark"):
        words = tokenize_words(item["text"])
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(str(item["item_id"]))
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc in read_records(folder, "documents"):
        words = tokenize_words(doc["text"])
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        results.append(
            (
                doc["doc_id"],
                len(words),
                len(matched_positions),
                len(item_ids),
                digest,
                20 * len(matched_positions) >= max(len(words), 1),
            )
        )
    return sorted(results)


def make_two_token_text(seed: int, max_words: int) -> str:
    rng = Random(seed)
    return " ".join(rng.choices(["x", "y"], k=rng.randint(9, max_words)))


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_contamination_matches_brute_force_ngram_lookup(
    spark, sample_dir, tmp_path, corpus
):
    item = make_random_text(1, 13)
    items = [
        *EDGE_CASE_TEXTS,
        item,
        item,
        make_random_text(2, 40),
        *(make_two_token_text(seed, 25) for seed in range(20)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{item.upper()}, {make_random_text(3, 247)}",
        f"{make_random_text(3, 248)} {item}",
        *item.split(" ", 1),
    ]
    texts += [
        make_random_text(2, 40).replace(" ", "_"),
        "a " * 5000,
        *(make_two_token_text(seed, 300) for seed in range(50, 90)),
    ]
    edge_case_dir = write_corpus(
        tmp_path,
        documents=list(enumerate(texts)),
        benchmark=[*enumerate(items), (3, "words")],
    )
    input_dir = sample_dir if corpus == "sample" else edge_case_dir
    result_df = queries.benchmark_contamination(spark, input_dir)
    assert collect_in_id_order(result_df, *result_df.columns[:6]) == reference_results(
        input_dir
    )


def test_matches_report_offsets_and_lengths_without_shuffle(spark):
    benchmark_df = create_df(
        spark, "item_id string, text string", ("q", "a b c d e f"), (None, "z")
    )
    result_df = with_contamination(
        documents(spark, ["0 b c d e 0 a b c z", "a b"]), benchmark_df, window=3
    )
    assert "Exchange" not in get_final_plan(result_df)
    assert collect_in_id_order(result_df, "matches", "n_hit") == [
        ([(None, 9, 0, 1), ("q", 1, 1, 4), ("q", 6, 0, 3)], 8),
        ([], 0),
    ]


def test_contamination_is_independent_of_block_size_and_partitioning(spark):
    docs_df = documents(spark, (make_two_token_text(seed, 200) for seed in range(30)))
    benchmark_df = create_df(
        spark,
        ITEM_SCHEMA,
        *((seed, make_two_token_text(seed, 30)) for seed in range(100, 130)),
    )
    single_block_df = with_contamination(docs_df.coalesce(1), benchmark_df)
    multi_block_df = with_contamination(docs_df, benchmark_df, block_bytes=99)
    assert collect_in_id_order(
        single_block_df, "n_hit", "matches"
    ) == collect_in_id_order(multi_block_df, "n_hit", "matches")


def test_finds_longest_match_per_item_across_shards(spark):
    texts = [None, *(make_two_token_text(seed, 60) for seed in range(20))]
    items = [*(make_two_token_text(seed, 30) for seed in range(100, 110)), "unheard of"]
    matches = find_longest_matches(
        documents(spark, texts), create_df(spark, ITEM_SCHEMA, *enumerate(items)), 99
    ).collect()
    assert sorted(row.item_id for row in matches) == list(range(10))
    for item_id, length, doc_id, start, item_start in matches:
        words = tokenize_words(items[item_id])
        assert (
            tokenize_words(texts[doc_id])[start : start + length]
            == words[item_start : item_start + length]
        )
        longer_ngrams = (
            " ".join(words[offset : offset + length + 1])
            for offset in range(len(words) - length)
        )
        assert not any(ngram in text for ngram in longer_ngrams for text in texts[1:])


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=30), min_size=1, max_size=4))
def test_suffix_array_is_sorted_lexicographically(texts):
    tokens = [
        token
        for sentinel, text in enumerate(texts * 2, 2)
        for token in (*text, sentinel)
    ]
    assert SuffixArray(np.array(tokens)).starts.tolist() == sorted(
        range(len(tokens)), key=lambda n: tokens[n:]
    )
