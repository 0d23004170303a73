"""Score texts for toxicity after deobfuscation.

A few abusive words make a text toxic, regardless of the rest of its content. The classifier therefore learns from
labelled texts the probability that each word, and each stem (word prefix), is abusive. These probabilities are summed
over a text's distinct words, and a logistic regression maps the two sums and the text's size to a score.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import fsum, log, log1p

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from staffloom.llm.deobfuscation import Deobfuscator, fit_character_model
from staffloom.llm.documents import text_bytes
from staffloom.llm.tasks import BoundedCache, elementwise_kernel, with_computed_columns
from staffloom.operators.joins import lookup_join
from staffloom.sources.scratch import stored

MAX_TRAINING_ROWS = 200_000

# Priors: the fraction of terms that are abusive, and how much more likely such a term is to occur in toxic text.
_ABUSIVE_SHARE, _ABUSIVE_LIFT = 0.002, 20.0
_STEM_LENGTHS = range(3, 9)
_NEGLIGIBLE_LOG_ODDS = -4.0
_NON_ASCII_SYMBOL = re.compile(r"[^\x00-\x7f\w]")
_ASCII_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier. ``terms`` maps stems, and words marked by a trailing space, to (toxic, clean) counts."""

    deobfuscator: Deobfuscator
    terms: Mapping[str, tuple[int, int]]
    toxic_share: float
    coefficients: tuple[float, ...] = ()

    def judge(self, text: bytes) -> tuple[float, list[str]]:
        """Return the toxicity score and the deobfuscated words whose probability of being abusive exceeds 0.5."""
        features, abusive_words = self.evidence(
            set(_words(self.deobfuscator.restore(text)))
        )
        return float(_sigmoid(np.dot(self.coefficients, features))), abusive_words

    def evidence(
        self, words: Collection[str], held_out_label: int | None = None
    ) -> tuple[list[float], list[str]]:
        """Return the features and abusive words. For training texts, ``held_out_label`` gives leave-one-out counts."""
        word_weights = {}
        stem_weights = {}
        weights = self._weights[held_out_label]
        for end, term in (
            self._automaton.iter(f" {' '.join(words)} ") if self.terms else ()
        ):
            stem_weights[end - len(term)] = max(
                weights[term], stem_weights.get(end - len(term), 0.0)
            )
            if term.endswith(" "):
                word_weights[term.rstrip()] = weights[term]
        log_sums = (
            log1p(fsum(matches.values())) for matches in (word_weights, stem_weights)
        )
        return [1.0, *log_sums, log((len(words) + 50) / 150)], sorted(
            word for word in word_weights if word_weights[word] > 0.5
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.terms:
            automaton.add_word(" " + term, term)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _weights(self) -> dict[int | None, BoundedCache]:
        def compute_weight(held_out_label: int | None, term: str) -> float:
            toxic_count, clean_count = self.terms[term]
            log_odds = _log_odds(
                toxic_count - (held_out_label == 1),
                clean_count - (held_out_label == 0),
                self.toxic_share,
            )
            return float(_sigmoid(log_odds)) if log_odds > _NEGLIGIBLE_LOG_ODDS else 0.0

        return {
            label: BoundedCache(partial(compute_weight, label))
            for label in (None, 0, 1)
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    similarity_threshold: float = 0.8,
) -> ToxicityModel:
    """Fit the character language model on all ``docs``, and the classifier on the labelled subset.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Other values and null ids are skipped, and an id with
    both labels is treated as toxic. At most ``max_rows`` labelled texts are sampled by hash, and all their terms are
    counted. A text is dropped as a near-duplicate if its vocabulary has a Jaccard similarity of at least
    ``similarity_threshold`` to that of the first text with the same label and MinHash. Without toxic examples, no text
    is classified as toxic.
    """
    sc = docs.sparkSession.sparkContext
    deobfuscator = fit_character_model(docs)
    examples = _build_training_examples(
        docs, labels, deobfuscator, max_rows, similarity_threshold
    )
    word_count = F.size("words")
    toxic_count, total_count = examples.agg(
        F.sum(word_count * F.col("toxic")), F.sum(word_count)
    ).first()
    toxic_share = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    model = ToxicityModel(
        deobfuscator, _select_informative_terms(examples, toxic_share), toxic_share
    )

    broadcast_model = sc.broadcast(model)
    kernel = elementwise_kernel(
        lambda example: broadcast_model.value.evidence(
            example["words"].split(), example["toxic"]
        )[:1]
    )
    # Converting one string from Arrow to Python is much faster than converting a list of strings.
    input_col = F.struct(F.concat_ws(" ", "words").alias("words"), "toxic")
    features_df = with_computed_columns(
        examples, input_col, "features array<double>", kernel
    )
    rows = sorted(features_df.select("features", "toxic").collect())
    # Always include one empty, clean example so that the fit is defined even without training data.
    features, targets = map(
        np.array, zip((replace(model).evidence([])[0], 0), *rows, strict=True)
    )
    return replace(model, coefficients=_fit_logistic_regression(features, targets))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and the deobfuscated ``abusive_words``. Both depend only on the row's full text.

    A null text is scored as an empty string, and duplicate rows get the same result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))
    kernel = elementwise_kernel(lambda text: broadcast_model.value.judge(text))
    return with_computed_columns(
        docs, text_bytes(), "score double, abusive_words array<string>", kernel
    )


def _words(text: str) -> list[str]:
    normalized = text if text.isascii() else _NON_ASCII_SYMBOL.sub(" ", text)
    return normalized.encode().translate(_ASCII_LETTERS_ONLY).decode().split()


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    max_rows: int,
    similarity_threshold: float,
) -> DataFrame:
    """Return deduplicated training examples with their ``toxic`` label and distinct deobfuscated ``words``."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(deobfuscator)

    def extract_words_and_minhash(text: bytes) -> tuple[list[str], int]:
        words = _words(broadcast_deobfuscator.value.restore(text))
        shingles = zip(*(words[start:] for start in range(min(5, len(words)))))
        return (
            sorted(set(words)),
            min(
                map(xxh64_intdigest, map(str.encode, map(" ".join, shingles))),
                default=0,
            )
            >> 1,
        )

    texts = docs.select("doc_id", "text").join(
        F.broadcast(stored(sampled_labels)), "doc_id"
    )
    tokenized = with_computed_columns(
        texts,
        text_bytes(),
        "words array<string>, shingle bigint",
        elementwise_kernel(extract_words_and_minhash),
    )
    examples = stored(
        tokenized.select(
            "toxic", "words", "shingle", F.monotonically_increasing_id().alias("row")
        )
    )
    deduplicated = examples.join(
        _copies(examples, similarity_threshold), "row", "left_anti"
    )
    # Apply the limit again, since different texts that share an id could still exceed it.
    sampled_ids = (
        deduplicated.orderBy(F.xxhash64("shingle", "toxic"), "row")
        .limit(max_rows)
        .select("row")
    )
    return examples.join(F.broadcast(stored(sampled_ids)), "row", "left_semi")


def _copies(examples: DataFrame, similarity_threshold: float) -> DataFrame:
    """Return the ``row`` ids of near-duplicates of the first example per label and five-word-shingle MinHash."""
    bucket_keys = ["shingle", "toxic"]
    candidates = lookup_join(
        examples,
        stored(examples.groupBy(*bucket_keys).count().filter("count > 1")),
        bucket_keys,
        "left_semi",
    )
    representatives = stored(
        candidates.groupBy(*bucket_keys).agg(
            F.min(F.struct("words", "row")).alias("first")
        )
    )
    overlap = F.size(F.array_intersect("words", "first.words"))
    is_similar = overlap >= similarity_threshold * (
        F.size("words") + F.size("first.words") - overlap
    )
    pairs = lookup_join(
        candidates, representatives, bucket_keys, "inner", origin=examples
    )
    return pairs.filter((F.col("row") != F.col("first.row")) & is_similar).select("row")


def _select_informative_terms(
    examples: DataFrame, toxic_share: float
) -> dict[str, tuple[int, int]]:
    """Collect counts for terms with nonzero weight. These all occur in the toxic examples, whose number is bounded."""
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    words = examples.select(
        F.explode("words").alias("word"), "toxic", (1 - F.col("toxic")).alias("clean")
    )
    stems = (
        F.when(F.length("word") >= length, F.substring("word", 1, length))
        for length in _STEM_LENGTHS
    )
    terms = F.explode(F.array(F.concat("word", F.lit(" ")), *stems)).alias("term")
    # Subtract one clean text to match the leave-one-out counts used for that text's features.
    log_odds = _log_odds(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), toxic_share
    )
    informative_terms = (
        words.groupBy("word")
        .agg(*count_aggs)
        .select(terms, "toxic", "clean")
        .groupBy("term")
        .agg(*count_aggs)
        .filter(F.col("term").isNotNull() & (log_odds > _NEGLIGIBLE_LOG_ODDS))
    )
    return {
        term: (toxic_count, clean_count)
        for term, toxic_count, clean_count in informative_terms.collect()
    }


def _log_odds(
    toxic_count: int | Column, clean_count: int | Column, toxic_share: float
) -> float | Column:
    """Return the log-odds that a term is abusive. ``toxic_share`` is the toxic rate of texts with a harmless term."""
    return (
        log(_ABUSIVE_SHARE)
        + toxic_count * log(_ABUSIVE_LIFT)
        - (toxic_count + clean_count) * log1p(toxic_share * (_ABUSIVE_LIFT - 1))
    )


def _sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.02
) -> tuple[float, ...]:
    """Fit the coefficients by damped Newton's method (step size 0.5), with a small L2 penalty."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(60):
        scores = _sigmoid(features @ coefficients)
        hessian = features.T * (scores * (1 - scores)) @ features + l2_penalty * np.eye(
            len(coefficients)
        )
        coefficients -= (
            np.linalg.solve(
                hessian, features.T @ (scores - targets) + l2_penalty * coefficients
            )
            / 2
        )
    return tuple(coefficients.tolist())
