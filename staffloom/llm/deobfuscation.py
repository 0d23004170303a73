"""Restore obfuscated words, such as ``1d10t``, ``i d i o t`` or ``idiooot``, with a noisy-channel decoder.

The channel model assigns candidate decodings and costs to each observed character, forming a lattice.
A character language model trained on the whole corpus scores each spelling. Viterbi decoding finds the path
that minimizes the sum of both costs. All costs are negative natural log probabilities.

The model conditions on only the last few letters, so all lattice paths converge after that many unambiguous
letters or at the end of a word. The spans between these points are decoded independently with the same result.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staffloom.llm.documents import text_bytes
from staffloom.llm.tasks import (
    BoundedCache,
    distribute_blocks,
    elementwise_kernel,
    mapped_block,
    with_computed_columns,
    write_blocks,
)
from staffloom.sources.scratch import scratch_folder, stored

NGRAM_ORDER = 5
KEYS_PER_BLOCK = 1 << 20

# Maps each leetspeak symbol to the letters it can represent.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Separator characters that may be inserted between the letters of a word.
SPACERS = " .-_*~/"

_SUBSTITUTED = 1.5
_SPACED = 1.0
_DOUBLED = 5.0
_STRETCHED = 0.5
_SIGN = 4.0
_SMOOTHING = 8.0
# Costs within this tolerance are ties, resolved in favor of the decoding closer to the input.
_ROUNDING_TOLERANCE = 1e-9
_ALPHABET_SIZE = 64
_SPARK_SEED = 42
_WORD_START = " " * (NGRAM_ORDER - 1)

_LETTER = r"[^\W\d_]"
_HAS_LETTER = re.compile(_LETTER)
_LEET_SIGNS = re.escape("".join(LEET_SUBSTITUTIONS))
_INNER_SPACERS = re.escape(SPACERS.strip())
_SINGLE = f"(?:{_LETTER}|[{_LEET_SIGNS}])"
_GAP = f"[ {_INNER_SPACERS}]{{0,2}} "
# A space is treated as a possible in-word separator only in a sequence of three or more single characters.
_NEXT_SINGLE_CHAR = rf"(?:{_GAP}{_SINGLE}(?![^\W_]))"
_THREE_SINGLE_CHARS = re.compile(
    rf"(?<![^\W_])(?<!\w['’]){_SINGLE}{_NEXT_SINGLE_CHAR}{{2}}"
)
_SPACE_BEFORE_TWO_SINGLE_CHARS = re.compile(rf" (?=\S{_GAP}\S(?![^\W_]))")
_ANY_SYMBOL = f"[{_LEET_SIGNS}{_INNER_SPACERS}]"
_AMBIGUOUS_SYMBOL = re.compile(
    f"{_ANY_SYMBOL}(?:(?<=[{_LEET_SIGNS}])|(?=[{_INNER_SPACERS}]|{_SINGLE}))"
)
_AMBIGUITY_PATTERN = rf"{_THREE_SINGLE_CHARS.pattern}{_NEXT_SINGLE_CHAR}*|{_AMBIGUOUS_SYMBOL.pattern}|({_LETTER})\1+"
_AMBIGUOUS_SPAN = re.compile(
    f"(?:{_LETTER}{{0,{NGRAM_ORDER - 2}}}?(?:{_AMBIGUITY_PATTERN}))+(?P<after>{_LETTER}{{0,{NGRAM_ORDER - 1}}})"
)
_CHARACTER_RUN = re.compile(r"((.)\2*)", re.DOTALL)
_PLAIN_PREFIX = re.compile(
    rf"(?:({_LETTER})(?!\1)(?={_LETTER})){{0,{NGRAM_ORDER - 2}}}"
)
_TRAILING_LETTERS = re.compile(rf"{_LETTER}*\Z")
# Java's regex engine checks explicitly listed characters first, and much faster than a Unicode category.
_PLAIN_WORD = r"[[abcdefghijklmnopqrstuvwxyz]\p{L}]+"


def fit_character_model(
    docs: DataFrame, keys_per_block: int = KEYS_PER_BLOCK
) -> "Deobfuscator":
    """Fit a character n-gram model on all words in the corpus, padding each word with spaces.

    Exact n-gram counts are stored in sorted blocks, which this session's executors memory-map.
    """
    words = docs.select(
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_PLAIN_WORD), 0)).alias(
            "word"
        )
    )
    padded = F.concat(F.lit(_WORD_START), "word", F.lit(" "))
    max_order_ngrams = (
        words.groupBy("word")
        .count()
        .select(
            F.explode(
                F.regexp_extract_all(padded, F.lit(f"(?=(.{{{NGRAM_ORDER}}}))"), 1)
            ).alias("gram"),
            "count",
        )
    )
    # Count both the n-gram and its history. History keys are marked with a trailing question mark.
    ngrams = [
        F.substring("gram", start, NGRAM_ORDER) for start in range(1, NGRAM_ORDER + 1)
    ]
    histories = [
        F.concat(F.substring("gram", start, NGRAM_ORDER - start), F.lit("?"))
        for start in range(1, NGRAM_ORDER + 1)
    ]
    counts = stored(
        max_order_ngrams.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .select(F.explode(F.array(*ngrams, *histories)).alias("key"), "count")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    range_bits = (counts.count() // keys_per_block).bit_length()
    folder = scratch_folder(docs.sparkSession, "character-counts", lasting=True)
    digests = counts.withColumn("digest", F.shiftrightunsigned(F.xxhash64("key"), 1))
    write_blocks(
        digests,
        F.shiftright("digest", 63 - range_bits),
        lambda table: table.sort_by("digest"),
        folder,
    )
    return Deobfuscator(distribute_blocks(docs.sparkSession, folder))


def with_restored_text(docs: DataFrame, deobfuscator: "Deobfuscator") -> DataFrame:
    """Add ``restored``, the full text lowercased and deobfuscated. A null text becomes an empty string."""
    model = docs.sparkSession.sparkContext.broadcast(deobfuscator)
    return with_computed_columns(
        docs,
        text_bytes(),
        "restored string",
        elementwise_kernel(lambda text: (model.value.restore(text),)),
    )


class Deobfuscator:
    """A noisy-channel decoder backed by a character n-gram language model."""

    def __init__(self, block_names: Sequence[str]):
        self._block_names = block_names

    def __reduce__(self) -> tuple:
        return _get_cached_decoder, (tuple(self._block_names),)

    def count(self, key: str) -> int:
        """Return the corpus count of an n-gram or history, looked up by digest and verified against the key."""
        digest = xxh64_intdigest(key.encode(), _SPARK_SEED) >> 1
        block_index = bisect_left(self._blocks, digest, key=lambda block: block[0][-1])
        if block_index == len(self._blocks):
            return 0
        digests, keys, counts = self._blocks[block_index]
        index = bisect_left(digests, digest)
        while index < len(digests) and digests[index] == digest:
            if keys[index].as_py() == key:
                return counts[index]
            index += 1
        return 0

    def restore(self, text: bytes) -> str:
        """Decode every ambiguous span. Spans with only digits and symbols are left unchanged."""
        lowered = text.decode(errors="replace").lower()
        parts = []
        copied_end = 0
        decoded_end = 0
        for pos in sorted(_find_ambiguous_positions(lowered)):
            if pos >= decoded_end:
                start = _TRAILING_LETTERS.search(
                    lowered, pos - NGRAM_ORDER + 1, pos
                ).start()
                decoded_end, end = _AMBIGUOUS_SPAN.match(lowered, pos).span("after")
                if (decoding := self._other_readings[lowered[start:end]]) is not None:
                    parts += (
                        lowered[copied_end:pos],
                        decoding[pos - start : len(decoding) - (end - decoded_end)],
                    )
                    copied_end = decoded_end
        return "".join(parts) + lowered[copied_end:]

    def best_reading(self, span: str, state: str = _WORD_START) -> tuple[float, str]:
        """Return the cost and text of the Viterbi path for ``span``. ``state`` holds the preceding few letters."""
        paths = {state: (0.0, None)}
        transitions = self._transitions
        for candidates in (*build_lattice(span), [(" ", 0.0)]):
            next_paths = {}
            for history, (cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    state, language_cost = transitions[history, candidate]
                    total_cost = cost + channel_cost + language_cost
                    if (
                        state not in next_paths
                        or total_cost < next_paths[state][0] - _ROUNDING_TOLERANCE
                    ):
                        next_paths[state] = total_cost, (backpointer, candidate)
            paths = next_paths
        cost, (backpointer, _) = paths[_WORD_START]
        best_path = []
        while backpointer:
            backpointer, candidate = backpointer
            best_path.append(candidate)
        return cost, "".join(reversed(best_path))

    def language_cost(self, text: str, history: str = _WORD_START) -> tuple[str, float]:
        """Return the state after ``text`` and its language model cost. Any non-letter ends the word."""
        cost = 0.0
        for character in text:
            if character.isalpha():
                cost = cost + self._surprise(history, character)
                history = history[1:] + character
            elif history != _WORD_START:
                cost = cost + self._surprise(history, " ")
                history = _WORD_START
        return history, cost

    @cached_property
    def _blocks(self) -> list[tuple]:
        """The digests, keys and counts of each block, sorted by digest."""
        blocks = sorted(
            map(mapped_block, self._block_names),
            key=lambda block: block["digest"][0].as_py(),
        )
        return [
            (
                block["digest"].to_numpy().data,
                block["key"],
                block["count"].to_numpy().data,
            )
            for block in blocks
        ]

    @cached_property
    def _probabilities(self) -> BoundedCache:
        """Cache of the conditional probability of an n-gram's last character given its history.

        Each estimate is smoothed toward the lower-order one, more strongly when its history is rare.
        """
        history_counts = BoundedCache(self.count, 24 << 20)

        def estimate_probability(ngram: str) -> float:
            lower_order_prob = (
                self._probabilities[ngram[1:]] if len(ngram) > 1 else 1 / _ALPHABET_SIZE
            )
            history_count = history_counts[f"{ngram[:-1]}?"]
            ngram_count = self.count(ngram) if history_count else 0
            return (ngram_count + _SMOOTHING * lower_order_prob) / (
                history_count + _SMOOTHING
            )

        return BoundedCache(estimate_probability)

    @cached_property
    def _transitions(self) -> BoundedCache:
        return BoundedCache(
            lambda transition: self.language_cost(transition[1], transition[0])
        )

    @cached_property
    def _other_readings(self) -> BoundedCache:
        """Cache of each span's best decoding, or None if the span is unchanged."""

        def decode_span(span: str) -> str | None:
            if not _HAS_LETTER.search(span):
                return None
            prefix = _PLAIN_PREFIX.match(span)[0]
            decoding = (
                prefix
                + self.best_reading(span[len(prefix) :], prefix.rjust(NGRAM_ORDER - 1))[
                    1
                ]
            )
            return None if decoding == span else decoding

        return BoundedCache(decode_span)

    def _surprise(self, history: str, character: str) -> float:
        return -log(self._probabilities[history + character])


@lru_cache(maxsize=1)
def _get_cached_decoder(block_names: tuple[str, ...]) -> Deobfuscator:
    """Reuse one decoder per worker so that its caches survive repeated deserialization."""
    return Deobfuscator(block_names)


def _find_ambiguous_positions(text: str) -> Iterator[int]:
    """Yield the positions of possible leetspeak or separator symbols, spaced-out characters and repeated letters."""
    yield from (match.start() for match in _AMBIGUOUS_SYMBOL.finditer(text))
    for space in _SPACE_BEFORE_TWO_SINGLE_CHARS.finditer(text):
        yield from (
            i
            for i in range(max(space.start() - 3, 0), space.start())
            if _THREE_SINGLE_CHARS.match(text, i)
        )
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    yield from (
        i
        for i in np.flatnonzero(code_points[:-1] == code_points[1:]).tolist()
        if text[i].isalpha()
    )


def build_lattice(span: str) -> list[Sequence[tuple[str, float]]]:
    """Return the candidate decodings and their channel costs for each run of identical characters."""
    runs = _CHARACTER_RUN.findall(span)
    return [
        _candidate_decodings(character, len(run), 0 < i < len(runs) - 1)
        for i, (run, character) in enumerate(runs)
    ]


@lru_cache(maxsize=4096)
def _candidate_decodings(
    character: str, length: int, is_inner: bool
) -> Sequence[tuple[str, float]]:
    if character.isalpha():
        letters, cost, candidates = character, 0.0, [(character * length, 0.0)]
    else:
        letters, cost = LEET_SUBSTITUTIONS.get(character, ""), _SUBSTITUTED
        literal_cost = (
            0.0 if character == " " else _SPACED if character in SPACERS else _SIGN
        )
        candidates = [(character * length, literal_cost)]
        candidates += [(letter * length, cost) for letter in letters if length <= 2]
    repeat_cost = cost + (_DOUBLED if length == 2 else _STRETCHED)
    candidates += [
        (letter * count, repeat_cost)
        for letter in letters
        for count in (1, 2)
        if count < length
    ]
    return (
        [*candidates, ("", _SPACED)]
        if character in SPACERS and is_inner
        else candidates
    )
