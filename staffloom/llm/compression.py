"""Text quality filter based on compression ratio, word counts and repetition metrics.

Repetitive text compresses far better than prose, and encoded or random data far worse. Longer prose also compresses
better, so the accepted ratio band depends on length. Fixed-size chunks catch documents in which junk and
prose average out to a normal ratio.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.llm.documents import text_bytes
from staffloom.llm.tasks import with_computed_columns


class CompressionBand(NamedTuple):
    """Expected compression ratio range, ``lowest`` to ``highest``, for prose of at least ``min_bytes``."""

    min_bytes: int
    lowest: float
    highest: float


# Calibrated for Zstandard level 3, with wide margins around the ratios of prose in alphabetic scripts.
COMPRESSION_BANDS = (
    CompressionBand(0, 0.40, float("inf")),
    CompressionBand(256, 0.35, 0.92),
    CompressionBand(512, 0.31, 0.83),
    CompressionBand(1024, 0.27, 0.76),
    CompressionBand(2048, 0.24, 0.72),
    CompressionBand(8192, 0.20, 0.66),
    CompressionBand(32768, 0.16, 0.62),
    CompressionBand(131072, 0.12, 0.60),
)

_COMPRESSION_LEVEL = 3
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, chunk_ratios array<double>"
)


def with_quality_metrics(
    docs: DataFrame,
    bands: Sequence[CompressionBand] = COMPRESSION_BANDS,
    chunk_bytes: int = 2048,
    max_odd_chunks: float = 0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute per-row quality metrics and filter flags on the full text. Null text is treated as empty. Adds:

    - ``n_words`` (split on ASCII whitespace), ``word_chars`` (their code points) and ``n_symbols`` (``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line, and ``n_repeat_words``: words covered by a
      repeated word trigram;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of them repeated;
    - ``ratio``: compressed over uncompressed size (null if empty), and ``chunk_ratios`` for texts longer than a chunk.
      The last chunk overlaps the previous one so that all chunks have the same size;
    - ``rejection``: ``repetitive`` or ``incompressible`` if the ratio is outside its band, ``odd_chunks`` if the
      fraction of chunks outside their band exceeds ``max_odd_chunks``, otherwise null. Bounds are inclusive;
    - ``kept``: true if ``base_failed`` is false and ``rejection`` is null.
    """
    metrics_df = with_computed_columns(
        docs, text_bytes(), _METRICS_SCHEMA, partial(_compute_metrics, chunk_bytes)
    )
    min_ratio, max_ratio = _ratio_bounds(F.octet_length("text"), bands)
    chunk_bounds = _ratio_bounds(F.lit(chunk_bytes), bands)
    n_outlier_chunks = F.size(
        F.filter("chunk_ratios", lambda ratio: ~ratio.between(*chunk_bounds))
    )
    rejection = (
        F.when(F.col("ratio") < min_ratio, "repetitive")
        .when(F.col("ratio") > max_ratio, "incompressible")
        .when(n_outlier_chunks > max_odd_chunks * F.size("chunk_ratios"), "odd_chunks")
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "rejection": rejection,
            "kept": ~failed & rejection.isNull(),
        }
    )


def _ratio_bounds(
    size: Column, bands: Sequence[CompressionBand]
) -> tuple[Column, Column]:
    """Return the minimum and maximum accepted ratio for ``size`` bytes. Sizes below every band are unbounded."""
    min_ratio = F.lit(0.0)
    max_ratio = F.lit(float("inf"))
    for band in sorted(bands):
        min_ratio = F.when(size >= band.min_bytes, band.lowest).otherwise(min_ratio)
        max_ratio = F.when(size >= band.min_bytes, band.highest).otherwise(max_ratio)
    return min_ratio, max_ratio


def _compute_metrics(chunk_bytes: int, texts: pa.Array) -> list[tuple]:
    compress = zstandard.ZstdCompressor(level=_COMPRESSION_LEVEL).compress

    def compute_ratios(text: bytes) -> tuple[float | None, list[float]]:
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
        )
        chunk_ratios = [
            len(compress(text[start : start + chunk_bytes])) / chunk_bytes
            for start in starts
        ]
        return len(compress(text)) / len(text) if text else None, chunk_ratios

    return [(*_counts(text), *compute_ratios(text)) for text in texts.to_pylist()]


def _counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )
