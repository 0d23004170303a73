"""Linear-time byte-level BPE, using greedy longest match with backtracking.

Two tokens are *compatible* if applying BPE merges to their concatenated bytes yields the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible. The encoder therefore takes
the longest token compatible with the previous one, and backtracks when there is none. Each prefix has a unique
encoding, so a failed position is never revisited and the running time is linear in the text length.

Bytes are decoded as Latin-1, one character per byte, so that a string-based Aho-Corasick automaton can match them.
"""

import base64
import re
import struct
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffloom.llm.arrays import lengths_to_offsets
from staffloom.llm.documents import text_bytes
from staffloom.llm.tasks import BoundedCache, with_computed_columns

# Pre-tokenization: contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_TOKENS = 1_000_000

# Code points that became letters or digits after Unicode 16. As in tiktoken, pre-tokenization treats them as symbols.
_NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
)
# A single range check rejects most characters before the full character class is tested.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also the token IDs."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def with_token_ids(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    decode: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` by tokenizing each row's full text independently, pre-tokenized with ``pattern``.

    The IDs are an array or, if ``packed``, binary little-endian 32-bit integers, as training data loaders expect.
    No special tokens are added. Null and empty texts produce no IDs. The IDs can also be decoded on the same worker:
    ``decode`` adds the bytes as ``decoded``, and ``verify`` adds a ``lossless`` flag for whether the text round-trips.
    The round trip is lossless unless the text is invalid UTF-8.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (Encoder(ranks, pattern), _build_token_lookup(ranks))
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        encoder, vocab = broadcast_tokenizer.value
        ids = pa.array(
            [encoder.encode(text) for text in texts.to_pylist()], pa.binary()
        )
        columns = {"token_ids": ids if packed else _unpack_token_ids(ids)}
        if decode:
            columns["decoded"] = _decode_token_ids(vocab, columns["token_ids"])
        if verify:
            columns["lossless"] = pc.equal(
                _decode_token_ids(vocab, columns["token_ids"]), texts
            )
        return pa.record_batch(columns).to_struct_array()

    schema = "token_ids binary" if packed else "token_ids array<int>"
    schema += (", decoded binary" if decode else "") + (
        ", lossless boolean" if verify else ""
    )
    return with_computed_columns(docs, text_bytes(), schema, encode_batch)


def with_decoded(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids``, in array or packed form, into a binary ``decoded`` column.

    The result is null if ``token_ids`` is null or contains a null or unknown ID.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(_build_token_lookup(ranks))

    def decode_batch(token_ids: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_decode_token_ids(broadcast_vocab.value, token_ids)], ["decoded"]
        )

    return with_computed_columns(df, F.col("token_ids"), "decoded binary", decode_batch)


def _build_token_lookup(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an array of tokens indexed by ID, with nulls for unused IDs and a trailing null for out-of-range IDs."""
    if max(ranks.values()) >= MAX_TOKENS:
        raise ValueError(
            f"A vocabulary goes to every executor and may have at most {MAX_TOKENS} ids"
        )
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_token_ids(vocab: pa.Array, token_ids: pa.Array) -> pa.Array:
    id_lists = (
        token_ids if pa.types.is_list(token_ids.type) else _unpack_token_ids(token_ids)
    )
    offsets = lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    indices = np.minimum(
        id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64), len(vocab) - 1
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, vocab.take(indices), mask=token_ids.is_null()
        ),
        b"",
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    values = packed.fill_null(b"").to_pylist()
    if any(len(value) % 4 for value in values):
        raise ValueError("Packed token ids take four bytes each")
    offsets = lengths_to_offsets([len(value) // 4 for value in values]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(values), "<i4"))


class Encoder:
    """BPE encoder for one vocabulary. The automaton and caches are built lazily, once per worker."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token IDs."""
        return b"".join(
            map(
                self._packed_ids.__getitem__,
                self._pieces(text.decode(errors="replace")),
            )
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a single pre-tokenized piece as token IDs."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        size = len(text)
        longest_match = [""] * (size + 1)
        for last_index, token in self._automaton.iter(text):
            longest_match[last_index + 1 - len(token)] = token
        compatible = self._compatible
        longest_prefix = self._shorter
        dead_end = bytearray(size + 1)
        tokens, position, token = [], 0, longest_match[0]
        while position < size:
            end = position + len(token)
            if not token:
                dead_end[position] = True
                position -= len(tokens[-1])
                token = longest_prefix[tokens.pop()]
            elif dead_end[end] or (tokens and not compatible[tokens[-1], token]):
                token = longest_prefix[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return [self._ranks[token] for token in tokens]

    def _pieces(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        masked = _NEWER_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton over the tokens reachable by BPE merges. Other tokens can only match a whole piece."""
        automaton = ahocorasick.Automaton()
        for token in self._ranks:
            if self._merged(token) == [token]:
                automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> BoundedCache:
        """Cache of each token's longest proper prefix that is also a token, or an empty string if there is none."""
        tokens = self._automaton
        return BoundedCache(
            lambda token: next(
                (
                    token[:n]
                    for n in range(len(token) - 1, 0, -1)
                    if token[:n] in tokens
                ),
                "",
            )
        )

    @cached_property
    def _compatible(self) -> BoundedCache:
        return BoundedCache(lambda pair: tuple(self._merged("".join(pair))) == pair)

    @cached_property
    def _packed_ids(self) -> BoundedCache:
        def encode_and_pack(piece: str) -> bytes:
            ids = self.encode_piece(piece.encode())
            return struct.pack(f"<{len(ids)}i", *ids)

        return BoundedCache(encode_and_pack, 128 << 20)

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges by rank, leftmost first. Only called on one or two tokens, so the cost is bounded."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, MAX_TOKENS)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == MAX_TOKENS:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts
