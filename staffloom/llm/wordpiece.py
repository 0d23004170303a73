"""Count greedy longest-match WordPiece tokens in linear time (based on Song et al., "Fast WordPiece Tokenization").

The vocabulary is a trie with one root for word-initial pieces and one for continuation pieces. When the next
character has no edge, a failure link points to the node for the suffix that remains after popping the pieces
matched so far. Only the number of popped pieces is stored, so matching never backtracks and never builds token
strings.
"""

from collections import deque
from collections.abc import Iterable
from functools import cached_property
from pathlib import Path

import regex
import sentencepiece
from pyspark.sql import DataFrame

from staffloom.llm.documents import text_bytes
from staffloom.llm.tasks import BoundedCache, elementwise_kernel, with_computed_columns

CONTINUATION_PREFIX = "##"
MAX_PIECES = 1_000_000

# A word is a single punctuation mark or ASCII symbol, or a sequence of any other non-whitespace characters.
_WORD_PATTERN = regex.compile(r"[\p{P}!-/:-@\[-`{-~]|[^\s\p{P}!-/:-@\[-`{-~]+")
_WORD_START, _WORD_REST = 0, 1


def with_token_counts(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, computed independently over each row's full text.

    Continuation pieces in ``vocabulary`` start with ``##``. Matching is case-sensitive, with no word length limit.
    A word that greedy matching cannot fully tokenize counts as one unknown token. Null and empty texts count as 0.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton(vocabulary))
    kernel = elementwise_kernel(lambda text: automaton.value.text_counts(text))
    return with_computed_columns(
        docs, text_bytes(), "n_words bigint, n_tokens bigint, n_unknown bigint", kernel
    )


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece pieces are word-initial if they have the whitespace marker and continuations otherwise.
    Single characters are used as both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not any(check(i) for check in reserved_checks)
    ]
    initial_pieces = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece.startswith("▁") or len(piece) == 1
    }
    return sorted(
        piece
        for piece in initial_pieces | {CONTINUATION_PREFIX + piece for piece in pieces}
        if piece and "▁" not in piece
    )


class PieceAutomaton:
    """Vocabulary trie that stores each node's failure link and the number of pieces popped by following it."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = sorted(set(vocabulary) - {"", CONTINUATION_PREFIX})
        if len(pieces) > MAX_PIECES:
            raise ValueError(
                f"A vocabulary goes to every executor and may have at most {MAX_PIECES} pieces"
            )
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _WORD_REST, 1
                else:
                    self._failure[node], popped = self._advance(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + popped
                queue.append(node)

    def piece_count(self, word: str) -> int | None:
        """Return the number of pieces in ``word``, or None if greedy matching cannot tokenize it."""
        node, total = _WORD_START, 0
        for character in word:
            node, popped = self._advance(node, character)
            total += popped
        while node is not None and node != _WORD_REST:
            node, total = self._failure[node], total + self._popped[node]
        return None if node is None else total

    def text_counts(self, text: bytes) -> tuple[int, ...]:
        """Return the word, token and unknown-word counts for ``text``."""
        return tuple(
            map(sum, zip((0, 0, 0), *map(self._known_runs.__getitem__, text.split())))
        )

    @cached_property
    def _known_runs(self) -> BoundedCache:
        return BoundedCache(self._run_counts)

    def _run_counts(self, chunk: bytes) -> tuple[int, int, int]:
        counts = [
            self.piece_count(word)
            for word in _WORD_PATTERN.findall(chunk.decode(errors="replace"))
        ]
        return len(counts), sum(count or 1 for count in counts), counts.count(None)

    def _insert(self, piece: str) -> int:
        node = _WORD_REST if piece.startswith(CONTINUATION_PREFIX) else _WORD_START
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            if character not in self._edges[node]:
                self._edges[node][character] = len(self._edges)
                self._edges.append({})
            node = self._edges[node][character]
        return node

    def _advance(self, node: int | None, character: str) -> tuple[int | None, int]:
        """Consume ``character``, following failure links as needed, and return the next node and the pop count."""
        popped = 0
        while node is not None and character not in self._edges[node]:
            node, popped = self._failure[node], popped + self._popped[node]
        return None if node is None else self._edges[node][character], popped
