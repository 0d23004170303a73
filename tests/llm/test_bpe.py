import struct
import unicodedata
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staffloom.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    write_corpus,
)
from tests.support import collect_multiset, create_df, read_records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_digests_match_tiktoken_ids_and_source_text(spark, small_dir, tmp_path):
    texts = (
        EDGE_CASE_TEXTS
        + ["<|endoftext|>"]
        + [row["text"] for row in read_records(small_dir, "documents")]
    )
    encoding = make_reference_encoding(
        bpe.read_ranks(queries.resolve_tokenizer_path(queries.BPE_RANKS_FILE))
    )
    expected = Counter()
    for doc_id, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected[doc_id, len(ids), *digests] = 1
    assert (
        collect_multiset(
            queries.byte_bpe_digests(
                spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_for_long_pieces_and_assigned_characters(name):
    rng = Random(1)
    ranks = bpe.read_ranks(queries.resolve_tokenizer_path(name))
    assigned_chars = (
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    )
    alphabets = ("a", " ", "-=", "01", "etaoin", " \n\ta's.\u2003", "汉字か", "éüß")
    texts = ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    texts.append(
        "".join(f"a{character}'s  {character}1" for character in assigned_chars)
    )
    encoder = bpe.Encoder(ranks)
    encoded = [
        np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() for text in texts
    ]
    assert encoded == make_reference_encoding(ranks).encode_ordinary_batch(texts)


def test_pretokenization_matches_tiktoken_for_first_four_unicode_planes():
    # These merges reveal whether a character is in the same piece as the preceding letter or digit.
    ranks = BYTE_RANKS | {
        bytes([prefix, byte]): 256 * n + byte
        for n, prefix in enumerate(b"a1", 1)
        for byte in range(256)
    }
    text = "".join(
        f"a{chr(code)}\n1{chr(code)}\n"
        for code in (*range(0xD800), *range(0xE000, 0x40000))
    )
    encoded = np.frombuffer(bpe.Encoder(ranks).encode(text.encode()), "<u4")
    assert np.array_equal(encoded, make_reference_encoding(ranks).encode_ordinary(text))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=25),
    st.text("abc", min_size=1),
)
def test_encode_piece_matches_tiktoken_for_arbitrary_ranks(tokens, text):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert bpe.Encoder(ranks).encode_piece(text.encode()) == make_reference_encoding(
        ranks
    ).encode_ordinary(text)


def test_split_pattern_controls_merge_boundaries(spark):
    docs_df = documents(spark, ["a a"])
    ranks = BYTE_RANKS | {b"a ": 256, b" a": 257}
    assert collect_in_id_order(bpe.with_token_ids(docs_df, ranks), "token_ids") == [
        [97, 257]
    ]
    assert collect_in_id_order(
        bpe.with_token_ids(docs_df, ranks, pattern=r"\S+\s*|\s+"), "token_ids"
    ) == [[256, 97]]


def test_null_or_unknown_token_ids_decode_to_null(spark):
    df = create_df(
        spark,
        "id int, token_ids array<int>",
        *enumerate([[104, 255], [], None, [104, None], [999], [-1]]),
    )
    assert collect_in_id_order(bpe.with_decoded(df, BYTE_RANKS), "decoded") == [
        b"h\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Encoder({b"a": 0})
