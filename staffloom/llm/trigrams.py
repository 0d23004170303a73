"""Derive the trigrams a text must contain to match a regular expression, and query an inverted index for them.

Based on Cox, "Regular Expression Matching with a Trigram Index". A trigram is three UTF-8 bytes with ASCII letters
lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

import numpy as np

from staffloom.llm.arrays import lengths_to_offsets

# An expression that can match more strings than this is not expanded into an exact set.
_MAX_STRINGS = 32


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over ``terms``: AND if ``needs_all``, otherwise OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def required_trigrams(pattern: str) -> TrigramQuery:
    """Build a query satisfied by every text matching ``pattern`` under ``re.ASCII``. Falls back to ``MATCH_ALL``."""
    return _as_query(_analyze_concatenation(syntax.parse(pattern, re.ASCII)))


class TrigramIndex:
    """An inverted index from each of ``trigrams`` to the sorted indices of the ``texts`` that contain it."""

    def __init__(self, texts: Sequence[bytes], trigrams: Iterable[bytes]):
        self._everything = np.arange(len(texts))
        trigrams_by_code = {int.from_bytes(trigram): trigram for trigram in trigrams}
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[list(trigrams_by_code)] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_ids = (
            np.searchsorted(
                lengths_to_offsets([len(text) for text in texts]),
                positions,
                side="right",
            )
            - 1
        )
        codes, text_ids = np.divmod(
            np.unique(codes[positions].astype(np.int64) << 32 | text_ids), 1 << 32
        )
        self._postings = {
            trigram: text_ids[slice(*np.searchsorted(codes, [code, code + 1]))]
            for code, trigram in trigrams_by_code.items()
        }

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the indices of the texts that satisfy ``query``."""
        if isinstance(query, bytes):
            return self._postings[query]
        postings = sorted(map(self.candidates, query.terms), key=len) or [
            self._everything
        ]
        return reduce(np.intersect1d if query.needs_all else np.union1d, postings)


def _combine_queries(needs_all: bool, queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    terms -= {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else TrigramQuery(needs_all, terms)


def _as_query(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    """Convert the exact set of strings a subexpression matches to a query. An existing query is returned unchanged."""
    if isinstance(known, TrigramQuery):
        return known
    return _combine_queries(
        False,
        (
            TrigramQuery(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
            for s in known
        ),
    )


def _analyze_concatenation(nodes: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    conjuncts, exact_strings = [], {b""}
    for node in nodes:
        node_info = _node(*node)
        if isinstance(node_info, TrigramQuery):
            conjuncts, exact_strings = [*conjuncts, exact_strings, node_info], {b""}
        elif len(exact_strings) * len(node_info) > _MAX_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], node_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_info
            }
    return (
        _combine_queries(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_STRINGS
    ):
        return set().union(*branches)
    return _combine_queries(False, map(_as_query, branches))


def _node(opcode: int, argument: object) -> set[bytes] | TrigramQuery:
    match opcode, argument:
        case syntax.LITERAL, code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_STRINGS:
            return _analyze_alternation(
                [_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyze_alternation([_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_concatenation(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (_, added_flags, _, body) if (
            not added_flags & re.UNICODE
        ):
            return _analyze_concatenation(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_repeats,
            max_repeats,
            body,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{b""}, _analyze_concatenation(body)])
            prefix_info = _analyze_concatenation(list(body) * min(min_repeats, 3))
            return (
                prefix_info
                if min_repeats == max_repeats <= 3
                else _as_query(prefix_info)
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {b""}
    return MATCH_ALL
