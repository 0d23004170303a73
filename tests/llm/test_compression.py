import base64
import re
from collections import Counter
from random import Random

import pytest
import zstandard

from staffloom.llm import queries
from staffloom.llm.compression import (
    COMPRESSION_BANDS,
    CompressionBand,
    with_quality_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    make_random_text,
    write_corpus,
)
from tests.support import collect_multiset, read_records

WORD = r"[^\x20\x09-\x0D]+"


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD, text)
    lines = text.split("\n")
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    repeated_words = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(0, index - 2), index + 1)
        )
        for index in range(len(words))
    )
    repeated_lines = sum(
        bool(re.search(WORD, line)) and line in lines[:index]
        for index, line in enumerate(lines)
    )
    base_failed = len(words) < 50 or 100 * repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        repeated_lines,
        repeated_words,
        base_failed,
    )


def passes_reference_filter(text: str) -> bool:
    def is_in_band(data: bytes) -> bool:
        band = max(band for band in COMPRESSION_BANDS if band.min_bytes <= len(data))
        return band.lowest <= len(zstandard.compress(data)) / len(data) <= band.highest

    encoded = text.encode()
    chunks = [encoded[: start + 2048][-2048:] for start in range(0, len(encoded), 2048)]
    return (
        not reference_counts(text)[-1]
        and is_in_band(encoded)
        and 10 * sum(map(is_in_band, chunks)) >= 7 * len(chunks)
    )


def make_base64_noise(num_words: int) -> str:
    """Return synthetic text of ``num_words`` random Base64 words."""
    return " ".join(
        base64.b64encode(Random(seed).randbytes(24)).decode()
        for seed in range(num_words)
    )


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_quality_metrics_match_reference(spark, small_dir, tmp_path, corpus):
    half_repeated = (
        f"{make_random_text(1, 25)} {make_random_text(2, 50)} {make_random_text(1, 25)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 49),
        make_random_text(0, 50),
        half_repeated,
    ]
    texts += [
        f"{make_random_text(3, 1000)} {make_base64_noise(num_words)}"
        for num_words in (0, 50, 100, 200, 3000)
    ]
    input_dir = (
        small_dir
        if corpus == "sample"
        else write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    metrics_df = queries.compression_quality(spark, input_dir)
    expected = [
        (row["doc_id"], *reference_counts(row["text"] or ""))
        for row in read_records(input_dir, "documents")
    ]
    assert collect_multiset(metrics_df, *metrics_df.columns[:7]) == Counter(expected)
    expected_flags = [
        (row["doc_id"], passes_reference_filter(row["text"] or ""))
        for row in read_records(input_dir, "documents")
    ]
    assert collect_multiset(metrics_df, "doc_id", "kept") == Counter(expected_flags)


def test_filter_keeps_prose_of_any_length_and_rejects_low_quality_text(spark):
    numbered_rows = " ".join(
        f"entry-of-the-same-long-table-{number}" for number in range(500)
    )
    cases = {
        **{
            make_random_text(num_words, num_words): None
            for num_words in (50, 200, 2000, 50_000)
        },
        numbered_rows: "repetitive",
        make_base64_noise(200): "incompressible",
        f"{numbered_rows} {make_base64_noise(400)}": "odd_chunks",
        f"{make_random_text(5, 5000)} {make_base64_noise(100)}": None,
    }
    results = collect_in_id_order(
        with_quality_metrics(documents(spark, cases)),
        "base_failed",
        "rejection",
        "kept",
    )
    assert results == [
        (False, rejection, rejection is None) for rejection in cases.values()
    ]


def test_chunks_cover_full_text_and_band_bounds_are_inclusive(spark):
    encoded = make_random_text(1, 500).encode()[:2500]
    ratio, *chunk_ratios = (
        len(zstandard.compress(data)) / len(data)
        for data in (encoded, encoded[:2048], encoded[-2048:])
    )
    docs_df = documents(spark, [encoded.decode()])
    metrics_df = with_quality_metrics(
        docs_df,
        [
            CompressionBand(0, 0, 1),
            CompressionBand(2500, ratio, ratio),
            CompressionBand(2501, 0, 0),
        ],
    )
    assert collect_in_id_order(metrics_df, "ratio", "chunk_ratios", "kept") == [
        (ratio, chunk_ratios, True)
    ]


def test_bands_accept_sample_documents_labelled_high_quality(spark, sample_dir):
    high_quality_df = queries.read_corpus_table(spark, sample_dir, "labels").filter(
        "quality = 1"
    )
    metrics_df = queries.compression_quality(spark, sample_dir).join(
        high_quality_df, "doc_id"
    )
    assert set(collect_multiset(metrics_df.filter("NOT base_failed"), "kept")) == {
        (True,)
    }
