"""Queries that run each operator with its default parameters on a full table in a corpus folder.

The folder contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url), each stored as ``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffloom.llm import bpe, merkle, wordpiece
from staffloom.llm.collocations import top_collocations, mine_collocations
from staffloom.llm.compression import with_quality_metrics
from staffloom.llm.decontamination import with_contamination
from staffloom.llm.lines import drop_repeated_lines
from staffloom.llm.packing import (
    build_packed_sequences,
    tokenize_into_pieces,
    with_placements,
)
from staffloom.llm.simhash import near_duplicate_groups
from staffloom.llm.surrogates import KINDS, with_surrogates
from staffloom.llm.toxicity import fit_toxicity_model, with_toxicity
from staffloom.llm.urls import with_url_verdicts, write_rule_index
from staffloom.sources.extracts import extract_path
from staffloom.sources.literals import literal_rows

__all__ = [
    "benchmark_contamination",
    "byte_bpe_digests",
    "compression_quality",
    "dataset_manifest",
    "fuzzy_line_dedup",
    "packed_pieces",
    "phrase_collocations",
    "pii_surrogates",
    "simhash_groups",
    "toxicity_scores",
    "training_sequences",
    "url_verdicts",
    "word_piece_counts",
]

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SURROGATE_KEY_SETTING = "spark.staffloom.surrogateSecret"

# Default URL policy as (host, path, verdict) rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from a corpus folder without enforcing a schema."""
    return spark.read.parquet(extract_path(folder, table))


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path to a vocabulary file, resolving a relative ``filename`` against ``TOKENIZER_DIR``."""
    return str(Path(os.environ.get("TOKENIZER_DIR", "")) / filename)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. About 20% are flagged ``held_out`` and their labels excluded from training."""
    docs_df, labels_df = (
        read_corpus_table(spark, folder, table) for table in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored_df = with_toxicity(
        docs_df.select("doc_id", "text"),
        fit_toxicity_model(docs_df, labels_df.filter(~is_held_out)),
    )
    prediction = (F.col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        prediction.alias("predicted"),
        "abusive_words",
    )


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute word and repetition counts per document and flag whether it passes the compression ratio thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    metrics_df = with_quality_metrics(read_corpus_table(spark, folder, "documents"))
    return metrics_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "ratio", "rejection"
    )


def word_piece_counts(
    spark: SparkSession, folder: str, *, vocabulary: str = WORD_PIECES_FILE
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    word_pieces = wordpiece.read_vocabulary(resolve_tokenizer_path(vocabulary))
    counts_df = wordpiece.with_token_counts(
        read_corpus_table(spark, folder, "documents"), word_pieces
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def byte_bpe_digests(
    spark: SparkSession, folder: str, *, ranks_file: str = BPE_RANKS_FILE
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token IDs and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(ranks_file))
    encoded_df = bpe.with_token_ids(
        read_corpus_table(spark, folder, "documents"), ranks, packed=True, decode=True
    )
    return encoded_df.select(
        "doc_id",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate lines across all documents in the corpus."""
    deduplicated_df = drop_repeated_lines(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    )


def url_verdicts(
    spark: SparkSession, folder: str, *, index: str | None = None
) -> DataFrame:
    """Classify each page URL as allowed or blocked, using a prebuilt rule ``index`` or the default policy."""
    index = index or write_rule_index(
        literal_rows(spark, URL_RULES, "host string, path string, verdict string")
    )
    verdicts_df = with_url_verdicts(read_corpus_table(spark, folder, "pages"), index)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark overlap, summarize the matched items and flag contamination."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    item_ids = F.sort_array(
        F.array_compact(
            F.array_distinct(F.col("matches.item_id").cast("array<string>"))
        )
    )
    return with_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def pii_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogate values and count the replacements by kind.

    The key is read from ``spark.staffloom.surrogateSecret``. The default key is public and only suitable for testing.
    """

    def count_replacements(kind: str) -> Column:
        return (
            F.size(F.filter("replacements.kind", lambda x: x == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs_df = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    pseudonymized_df = with_surrogates(
        docs_df, spark.conf.get(SURROGATE_KEY_SETTING, "trial")
    )
    n_replaced = F.size("replacements").cast("bigint").alias("n_replaced")
    return pseudonymized_df.select(
        "doc_id", "text", n_replaced, *map(count_replacements, KINDS), "n_reshaped"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's digest, the Merkle roots of its source and the corpus, and its inclusion proof."""
    return merkle.build_manifest(read_corpus_table(spark, folder, "documents"))


def audit_received_text(docs_df: DataFrame) -> DataFrame:
    """Verify each ``received_text`` against its Merkle root and return the manifest with a digest of each proof."""
    audit_df = merkle.audit_copy(docs_df, {"text": "received_text"})
    proof_hash = merkle.proof_digest(F.col("proof"))
    return audit_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_hash.alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's placement in the training sequences and a checksum of its tokens."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return with_placements(
        _load_document_pieces(spark, folder).select(
            "doc_id", "piece", "start", "length", checksum
        )
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences, aiming to minimize the sequence count."""
    return build_packed_sequences(with_placements(_load_document_pieces(spark, folder)))


def _load_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    docs_df = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return tokenize_into_pieces(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )


def phrase_collocations(
    spark: SparkSession, folder: str, *, per_language: int = 2000
) -> DataFrame:
    """Rank the top collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` count its left and right parts, and ``n`` is the language's word count.
    """
    top_df = top_collocations(
        mine_collocations(read_corpus_table(spark, folder, "documents")), per_language
    )
    count_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "lang_words": "n",
    }
    return top_df.select(
        "lang", "rank", "phrase", *count_aliases, "score"
    ).withColumnsRenamed(count_aliases)
