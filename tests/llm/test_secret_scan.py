import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from staffloom.llm.trigrams import TrigramIndex, required_trigrams
from tests.llm.support import make_random_text

# All credentials in this file are synthetic test data.
BASE_TEXTS = [
    f'😀é token = "{"0a" * 20}" and PassWord:\'{"x" * 8}',
    "secret=short7c api_key: abcdefgh APIKEY  =  a.b-c/d+e",
    "token=token: abcdefgh ſecret=abcdefgh toKen=abcdefgh",
    f"AKIA{'A' * 11} AKIA{'A' * 12} passwd=AKIA{'1' * 32}",
    f"{'f' * 31} {'f' * 32}G{'0' * 100_000}",
    f"{make_random_text(1, 100_000)} token=at-the-very-end",
]
SECRET_SAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "0" * 12,
    "stripe_key": "sk_live_" + "x" * 16,
    "google_key": "AIza" + "x" * 35,
    "web_token": f"eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}",
    "bearer": "Bearer " + "x" * 24,
    "url_password": "postgres://user:madeup@db.example.com",
}


def reference_result(text: str) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    joined_spans = ",".join(span for *_, span in spans)
    return (
        *(joined_spans.count(kind) for kind, *_ in rules),
        sha256(joined_spans.encode()).hexdigest(),
        joined_spans,
    )


@pytest.mark.parametrize(
    ("pattern", "candidates"),
    [
        ("api_?key", [0, 1]),
        ("api.*key", [0, 1, 2]),
        ("api_|the", [1, 2, 3]),
        ("(the)?api", [0, 1, 2]),
        ("api|x", [0, 1, 2, 3]),
    ],
)
def test_posting_list_intersection_and_union(pattern, candidates):
    query = required_trigrams(pattern)
    index = TrigramIndex(
        [b"APIKEY", b"api_key", b"the key to the api", b"the end"], query.trigrams()
    )
    assert index.candidates(query).tolist() == candidates


REGEX_TEMPLATES = [
    "{}{}",
    "{}{}c",
    "(?:{}|{})",
    "({})?{}",
    "({})+{}",
    "{}({}){{2}}",
    "({}){{2,4}}{}",
    "(?i:{}){}",
]
REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        [
            "a",
            "B",
            "abc",
            "bca",
            "é",
            ".",
            "[ab]",
            "[^a]",
            "[A-C]",
            r"\w",
            r"\b",
            "(?!b)",
        ]
    ),
    lambda subpatterns: st.builds(
        str.format, st.sampled_from(REGEX_TEMPLATES), subpatterns, subpatterns
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    REGEX_STRATEGY,
    st.lists(
        st.lists(st.sampled_from(["a", "B", "c", "abc", "bca", "é", " "]), max_size=6),
        max_size=20,
    ),
)
def test_trigram_index_has_no_false_negatives(pattern, fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    query = required_trigrams(pattern)
    candidates = TrigramIndex(
        [text.encode() for text in texts], query.trigrams()
    ).candidates(query)
    assert {
        n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= set(candidates)
