"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

``tokenize_into_pieces`` tokenizes and splits documents, ``with_placements`` assigns each piece to a sequence, and
``build_packed_sequences`` concatenates the tokens. Token ids are stored as binary, four little-endian bytes per id.
"""

import os
import struct
from collections import defaultdict
from functools import cached_property
from itertools import accumulate
from math import ceil
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffloom.llm.bin_completion import pack_lengths
from staffloom.llm.documents import let, text_bytes, unused_column_name
from staffloom.llm.tasks import ship_library, with_computed_columns
from staffloom.session import shuffle_partitions
from staffloom.sources.scratch import stored

CAPACITY = 4096
PIECES_PER_SHARD = 20_000
STEPS_PER_PIECE = 20
MAX_TOKENIZER_BYTES = 64 << 20

_ID_BYTES = 4
_MIN_STEPS = 100_000
_WORD_MEMO_BYTES = 224 << 20
_BYTES_PER_ENTRY = 128
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split the ids into pieces of ``capacity`` plus a remainder.

    Returns one row per piece, with ``piece`` (zero-based), ``start``, ``length``, ``token_ids`` and the document's other
    columns. A null or empty text yields one piece containing only ``end_id``. Duplicate rows are each encoded.

    ``tokenizer_path`` points to a ``tokenizers`` library file. With ``by_word``, a worker encodes each distinct word
    only once. This is far faster, and gives the same ids if the tokenizer splits on whitespace and discards it.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{tokenizer_path} has more than the {MAX_TOKENIZER_BYTES:,} bytes that go to every worker"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(
        _Encoder(tokenizer_json, end_id, by_word)
    )
    encoded = with_computed_columns(
        docs, text_bytes(), "token_ids binary", lambda texts: encoder.value(texts)
    )

    def split_into_pieces(ids: Column) -> Column:
        def build_piece(start: Column, index: Column) -> Column:
            piece_ids = F.substring(
                ids, start * _ID_BYTES + 1, capacity * _ID_BYTES
            ).alias("token_ids")
            length = F.least(token_count - start, F.lit(capacity)).alias("length")
            return F.struct(
                index.alias("piece"), start.alias("start"), length, piece_ids
            )

        token_count = (F.length(ids) / _ID_BYTES).cast("bigint")
        return F.transform(
            F.sequence(F.lit(0), token_count - 1, F.lit(capacity)), build_piece
        )

    piece_col = unused_column_name(encoded)
    pieces = encoded.drop("text").withColumn(
        piece_col, F.explode_outer(let(F.col("token_ids"), split_into_pieces))
    )
    return pieces.withColumns(
        {
            field: F.col(piece_col)[field]
            for field in ("piece", "start", "length", "token_ids")
        }
    ).drop(piece_col)


def with_placements(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_share: int = PIECES_PER_SHARD,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset``. Pieces are contiguous from offset 0.

    Rows are hashed into shards of about ``pieces_per_share``, so each shard has the table's length distribution even
    with repeated values. Only row ids and lengths are sent to the solver. It never does worse than best-fit
    decreasing, and stops trying to prove optimality after ``steps_per_piece``. Every row is placed regardless.

    Rows of equal length are placed in input order. Rows whose length is null, below 1 or above ``capacity``
    get a null placement. Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    id_col = unused_column_name(pieces)
    # Materialise the row ids so they stay stable and a retried task packs the same shard in the same way.
    numbered = stored(pieces.withColumn(id_col, F.monotonically_increasing_id()))
    lengths = numbered.filter(F.col("length").between(1, capacity)).select(
        id_col, F.col("length").cast("bigint")
    )
    shard_count = max(ceil(lengths.count() / pieces_per_share), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        ids_by_length = defaultdict(list)
        assignments = []
        max_steps = _MIN_STEPS + steps_per_piece * len(shard)
        for row_id, length in sorted(
            zip(shard[id_col].to_pylist(), shard["length"].to_pylist()), reverse=True
        ):
            ids_by_length[length].append(row_id)
        for sequence in pack_lengths(shard["length"].to_pylist(), capacity, max_steps):
            row_ids = [ids_by_length[length].pop() for length in sequence]
            assignments += (
                (row_id, row_ids[0], offset)
                for row_id, offset in zip(row_ids, accumulate(sequence, initial=0))
            )
        return pa.table(
            list(map(list, zip(*assignments))), names=[id_col, "sequence_id", "offset"]
        )

    ship_library(spark)
    # An explicit partition count stops Spark from coalescing partitions by size, a poor proxy for their cost.
    shards = lengths.withColumn("share", F.pmod(F.xxhash64(id_col), shard_count))
    shards = shards.repartition(
        min(shard_count, shuffle_partitions(spark)), "share"
    ).groupBy("share")
    placements = shards.applyInArrow(
        pack_shard, f"{id_col} bigint, sequence_id bigint, offset bigint"
    )
    output_cols = ("sequence_id", "offset")
    struct_col = unused_column_name(numbered)
    joined = numbered.join(
        placements.select(id_col, F.struct(*output_cols).alias(struct_col)),
        id_col,
        "left",
    )
    return joined.withColumns(
        {column: F.col(struct_col)[column] for column in output_cols}
    ).drop(id_col, struct_col)


def build_packed_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``token_ids`` and the start ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        placed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .select(
            "sequence_id",
            "length",
            token_ids.alias("token_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _Encoder:
    """Encodes texts as token ids. The instance and its word cache last for the lifetime of the worker."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool):
        self._definition = tokenizer_json
        self._end = end_id.to_bytes(_ID_BYTES, "little")
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> list[tuple[bytes]]:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        if not self._by_word:
            return [
                (ids + self._end,) for text in decoded for ids in self._encoded([text])
            ]
        word_lists = pc.ascii_split_whitespace(pa.array(decoded, pa.large_string()))
        words = word_lists.values.cast(pa.large_binary()).dictionary_encode()
        ids = pa.array(self._ids_of_words(words.dictionary), pa.large_binary()).take(
            words.indices
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), pa.scalar(b"", ids.type)
        )
        return [(ids + self._end,) for ids in joined.to_pylist()]

    def _ids_of_words(self, distinct_words: pa.Array) -> list[bytes]:
        if self._known_bytes > _WORD_MEMO_BYTES:
            self._known, self._known_bytes = {}, 0
        words = distinct_words.to_numpy(zero_copy_only=False)
        token_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(token_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, ids in zip(
                indices,
                self._encoded([word.decode() for word in words[indices]]),
                strict=True,
            ):
                token_ids[i] = self._known[words[i]] = ids
                self._known_bytes += _BYTES_PER_ENTRY + len(words[i]) + len(ids)
        return token_ids

    def _encoded(self, texts: list[str]) -> list[bytes]:
        id_lists = (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in id_lists]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer
