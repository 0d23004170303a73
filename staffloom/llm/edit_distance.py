"""An exact edit similarity check that is fast on near-duplicates of any length, even if words have moved.

Texts that are very different, close to the threshold, or share almost no words take quadratic time.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffloom.llm.documents import let
from staffloom.operators.joins import any_of

_FIVE_GRAM_PATTERN = r"(?<![^ ])(?=((?:[^ ]++ ){5}))"

# Short words often match by chance, so they get a smaller lookahead than long words.
_REACH_PER_BYTE = 4
_MOST_REACH_BYTES = 48
_MOST_GAP_BYTES = 64

# Above this many edits, even Levenshtein on just the prefixes and suffixes costs more than the near-duplicate fast paths.
_MAX_EDITS_AT_ENDS = 600

# Indexed by code point modulo 32, so the space and a to z map to themselves.
_CHARACTER_CLASSES = " abcdefghijklmnopqrstuvwxyz12345"

# Shorter segments match by chance so often that searching for them costs more than it saves.
_PIECE_SIZES = 4, 5, 6, 8, 12, 24, 64


def max_allowed_edits(length: Column, min_similarity: float) -> Column:
    """Return the maximum edit distance that satisfies ``min_similarity``, given the longer text's ``length``."""
    return F.floor(length * (1 - F.lit(min_similarity).cast("decimal(7,6)"))).cast(
        "int"
    )


def is_edit_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether ``1 - Levenshtein distance / longer length`` is at least ``min_similarity``.

    The common prefix and suffix don't affect the distance and are trimmed. The quadratic Levenshtein computation
    runs only if no cheap upper bound on the remaining distance is within the threshold.
    """
    trimmed = _trim_common_affix(
        _trim_common_affix(F.array(left, right), at_start=True), at_start=False
    )

    def is_within_threshold(max_edits: Column, pair: Column) -> Column:
        max_length = F.greatest(F.length(pair[0]), F.length(pair[1]))
        upper_bounds = (
            max_length,
            _positional_alignment_cost(pair),
            _greedy_alignment_cost(pair, max_edits),
            _anchor_alignment_cost(pair),
        )
        exact_check = F.call_function("levenshtein", pair[0], pair[1], max_edits) >= 0
        return any_of([*(bound <= max_edits for bound in upper_bounds), exact_check])

    threshold = max_allowed_edits(
        F.greatest(F.length(left), F.length(right)), min_similarity
    )
    return let(
        threshold,
        lambda max_edits: let(
            trimmed, lambda pair: is_within_threshold(max_edits, pair)
        ),
    )


def may_be_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Prefilter pairs, accepting all similar ones and rejecting most others at a fraction of the full Levenshtein cost.

    Trimming the same number of characters from the same end of two texts never increases their distance, so texts are
    dissimilar if their prefixes or suffixes need too many edits. Unrelated texts do within about a third of their length.
    """
    max_length = F.greatest(F.length(left), F.length(right))
    max_edits = max_allowed_edits(max_length, min_similarity)
    trim_length = F.greatest(max_length - (1.5 * max_edits + 6).cast("int"), F.lit(0))

    def is_within_threshold(get_affix: Callable[[Column, Column], Column]) -> Column:
        return (
            F.levenshtein(
                *(
                    get_affix(text, F.length(text) - trim_length)
                    for text in (left, right)
                )
            )
            <= max_edits
        )

    return (max_edits > _MAX_EDITS_AT_ENDS) | is_within_threshold(
        F.left
    ) & is_within_threshold(F.right)


def character_classes(text: Column) -> Column:
    """Replace each character of ``text`` with its single-byte class. Letters of any script spread across the classes."""

    def encode_run(run: Column) -> Column:
        code = F.ascii(run)
        maps_to_itself = (code == ord(" ")) | code.between(ord("a"), ord("z"))
        return F.when(maps_to_itself, run).otherwise(
            F.substring(
                F.lit(_CHARACTER_CLASSES), code % len(_CHARACTER_CLASSES) + 1, 1
            )
        )

    return F.concat_ws(
        "",
        F.transform(F.regexp_extract_all(text, F.lit("(?s)[a-z ]++|."), 0), encode_run),
    )


def character_counts(text: Column) -> Column:
    """Count the characters of ``text`` in each character class."""

    def count_by_class(classes: Column) -> Column:
        labels = F.split(F.lit(_CHARACTER_CLASSES), "")
        size = F.octet_length(classes)
        return F.transform(
            labels, lambda label: size - F.octet_length(F.replace(classes, label))
        )

    return let(character_classes(text), count_by_class)


def edit_distance_lower_bound(left_counts: Column, right_counts: Column) -> Column:
    """Return a lower bound on edit distance from two texts' ``character_counts``, at a cost independent of length.

    Each edit removes at most one surplus character and adds at most one missing character.
    """

    def sum_surplus(diffs: Column, sign: int) -> Column:
        return F.aggregate(
            diffs, F.lit(0), lambda acc, diff: acc + F.greatest(sign * diff, F.lit(0))
        )

    count_diffs = F.zip_with(
        left_counts, right_counts, lambda left, right: left - right
    )
    return let(
        count_diffs,
        lambda diffs: F.greatest(sum_surplus(diffs, 1), sum_surplus(diffs, -1)),
    )


def fails_pigeonhole_filter(
    left_classes: Column, right_classes: Column, max_edits: Column
) -> Column:
    """Return true only if two texts, given as their ``character_classes``, are more than ``max_edits`` edits apart.

    The longer text is split into consecutive segments, each long enough to have no match in the other text at any
    offset reachable within ``max_edits``. Each such segment requires at least one edit.
    """

    def exceeds_threshold(source: Column, target: Column, threshold: Column) -> Column:
        def is_missing(start: Column, size: int) -> Column:
            window = F.substring(target, start, threshold + size).cast("string")
            return ~window.contains(F.substring(source, start, size).cast("string"))

        def advance_past_segment(start: Column, _: Column) -> Column:
            sizes = (F.when(is_missing(start, size), size) for size in _PIECE_SIZES)
            return F.when(start.isNotNull(), start + F.coalesce(*sizes))

        end = F.aggregate(
            F.array_repeat(F.lit(0), threshold + 1), F.lit(1), advance_past_segment
        )
        return F.coalesce(end - 1 <= F.length(source), F.lit(False))

    length_diff = F.octet_length(left_classes) - F.octet_length(right_classes)
    longer = (
        F.when(length_diff >= 0, left_classes).otherwise(right_classes).cast("binary")
    )
    shorter = F.when(length_diff >= 0, right_classes).otherwise(left_classes)
    # A shift must be undone by the end of the texts, so it can use only half of the remaining edit budget.
    padded = F.concat(
        F.repeat(F.lit("#"), F.shiftright(max_edits + F.abs(length_diff), 1)), shorter
    ).cast("binary")
    return let(
        longer,
        lambda source: let(
            padded,
            lambda target: let(
                max_edits,
                lambda threshold: exceeds_threshold(source, target, threshold),
            ),
        ),
    )


def _trim_common_affix(texts: Column, at_start: bool) -> Column:
    """Trim most of the common prefix or suffix of two texts, found by binary search on their bytes."""

    def get_affix(text: Column, size: Column) -> Column:
        return F.substring(text.cast("binary"), F.lit(1) if at_start else -size, size)

    def trim_pair(pair: Column) -> Column:
        def extend_affix(size: Column, step: Column) -> Column:
            return F.when(
                get_affix(pair[0], size + step) == get_affix(pair[1], size + step),
                size + step,
            ).otherwise(size)

        def drop_affix(size: Column) -> Column:
            # Up to three of these bytes may belong to a multibyte character that differs between the texts.
            trim_length = F.greatest(
                F.length(get_affix(pair[0], size).cast("string")) - 3, F.lit(0)
            )
            return F.transform(
                pair,
                lambda text: (F.right if at_start else F.left)(
                    text, F.length(text) - trim_length
                ),
            )

        exponents = F.sequence(
            F.log2(F.octet_length(pair[0]) + 1).cast("int"), F.lit(0)
        )
        steps = F.transform(
            exponents, lambda exponent: F.call_function("shiftleft", F.lit(1), exponent)
        )
        return F.aggregate(steps, F.lit(0), extend_affix, drop_affix)

    return let(texts, trim_pair)


def _positional_alignment_cost(pair: Column) -> Column:
    """Return the cost of deleting and inserting everything except words at the same index in both texts."""

    def get_matched_length(words: Column) -> Column:
        return F.length(
            F.concat_ws(
                " ", F.filter(words[0], lambda word, i: word == F.get(words[1], i))
            )
        )

    return (
        F.length(pair[0])
        + F.length(pair[1])
        - 2
        * let(F.transform(pair, lambda text: F.split(text, " ")), get_matched_length)
    )


def _greedy_alignment_cost(pair: Column, max_edits: Column) -> Column:
    """Return the cost of greedily matching each word of the first text within a short lookahead in the second.

    Levenshtein runs only on the short gaps between matched words. Once the cost exceeds ``max_edits``, the remaining
    words are skipped and the result indicates only that the threshold was exceeded.
    """

    def make_state(offset: Column, gap: Column, cost: Column) -> Column:
        return F.struct(offset.alias("read"), gap.alias("gap"), cost.alias("cost"))

    def align_to(target: Column) -> Column:
        def align_word(acc: Column, word: Column) -> Column:
            offset = acc["read"]
            gap = acc["gap"]
            cost = acc["cost"]
            size = F.octet_length(word)
            padded_word = F.concat(F.lit(" "), word, F.lit(" "))
            extended_gap = F.concat(gap, F.lit(" "), word)
            lookahead_bytes = F.octet_length(gap) + F.least(
                size * _REACH_PER_BYTE, F.lit(_MOST_REACH_BYTES)
            )
            window = F.substring(target, offset + 1, lookahead_bytes + size + 2).cast(
                "string"
            )

            def advance_past_match(skipped: Column) -> Column:
                edits = F.levenshtein(gap, skipped)
                return make_state(
                    offset + F.octet_length(skipped) + size + 1, F.lit(""), cost + edits
                )

            before_word = F.call_function(
                "substring_index", window, padded_word, F.lit(1)
            )
            return (
                F.when(cost > max_edits, acc)
                .when(
                    window.contains(padded_word), let(before_word, advance_past_match)
                )
                .when(
                    F.octet_length(gap) + size < _MOST_GAP_BYTES,
                    make_state(offset, extended_gap, cost),
                )
                .otherwise(make_state(offset, F.lit(""), cost + F.length(extended_gap)))
            )

        def add_trailing_cost(acc: Column) -> Column:
            remaining_length = (
                F.length(
                    F.substring(target, acc["read"] + 1, F.length(target)).cast(
                        "string"
                    )
                )
                - 1
            )
            return acc["cost"] + F.greatest(F.length(acc["gap"]), remaining_length)

        return F.aggregate(
            F.split(pair[0], " "),
            make_state(F.lit(0), F.lit(""), F.lit(0)),
            align_word,
            add_trailing_cost,
        )

    return let(F.concat(F.lit(" "), pair[1], F.lit(" ")).cast("binary"), align_to)


def _anchor_alignment_cost(pair: Column) -> Column:
    """Return the cost of deleting and inserting everything except the first word of each shared word 5-gram.

    These anchor words form a common subsequence wherever their 5-grams appear in the same order.
    """

    def compute_savings(shared: Column) -> Column:
        return F.when(shared[0] == shared[1], _first_words_length(shared[0])).otherwise(
            _max_chain_savings(shared)
        )

    def intersect_in_both_orders(ngrams: Column) -> Column:
        return F.array(
            F.array_intersect(ngrams[0], ngrams[1]),
            F.array_intersect(ngrams[1], ngrams[0]),
        )

    ngrams = F.transform(
        pair, lambda text: F.regexp_extract_all(text, F.lit(_FIVE_GRAM_PATTERN), 1)
    )
    return (
        F.length(pair[0])
        + F.length(pair[1])
        - 2 * let(let(ngrams, intersect_in_both_orders), compute_savings)
    )


def _first_words_length(ngrams: Column) -> Column:
    return F.aggregate(ngrams, F.lit(0), lambda acc, ngram: acc + F.instr(ngram, " "))


def _max_chain_savings(orderings: Column) -> Column:
    """Return the maximum savings from a chain of n-gram segments that appear in the same order in both ``orderings``."""
    by_ngram = (
        F.sort_array(
            F.transform(
                orderings[side], lambda ngram, i: F.struct(ngram, i.alias("at"))
            )
        )
        for side in (0, 1)
    )
    position_pairs = F.zip_with(
        *by_ngram, lambda left, right: F.struct(left["at"], right["at"].alias("other"))
    )

    def find_segments(positions: Column) -> Column:
        def make_segment(start: Column, end: Column) -> Column:
            ngrams = F.slice(
                orderings[0], start + 1, F.coalesce(end, F.size(positions)) - start
            )
            return F.struct(
                positions[start].alias("place"),
                _first_words_length(ngrams).alias("spared"),
            )

        def is_segment_start(i: Column) -> Column:
            return ~positions[i].eqNullSafe(F.get(positions, i - 1) + 1)

        segment_starts = F.filter(
            F.sequence(F.lit(0), F.size(positions) - 1), is_segment_start
        )
        return let(
            segment_starts,
            lambda starts: F.transform(
                starts, lambda start, i: make_segment(start, F.get(starts, i + 1))
            ),
        )

    def extend_best_chain(chains: Column, segment: Column) -> Column:
        prior_savings = F.array_max(
            F.filter(chains, lambda chain: chain["place"] < segment["place"])["spared"]
        )
        return F.array_append(
            chains,
            segment.withField(
                "spared", segment["spared"] + F.coalesce(prior_savings, F.lit(0))
            ),
        )

    empty_chains = F.array().cast("array<struct<place: int, spared: int>>")
    return F.array_max(
        F.aggregate(
            let(F.sort_array(position_pairs)["other"], find_segments),
            empty_chains,
            extend_best_chain,
        )["spared"]
    )
