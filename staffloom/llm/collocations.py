"""Collocation mining: find phrases whose words occur together far more often than separately.

Text is ASCII-lowercased, split into segments on ``.,;:!?`` and line breaks, then split into words on spaces and tabs.
Counts are per language and include all occurrences, even overlapping ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffloom.llm.documents import text_bytes
from staffloom.llm.suffix_trees import SUFFIXES_PER_GROUP, phrase_counts
from staffloom.operators.joins import lookup_join
from staffloom.operators.ordering import top_per_group
from staffloom.operators.skew import HotKeys
from staffloom.sources.scratch import stored

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    absorbed_pct: int = 80,
    budget: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Score every ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times in a ``lang``.

    The ``score`` is the minimum Dice coefficient over all two-way splits of the phrase, in integer millionths. It is
    computed from the phrase's ``count`` and the parts' ``left_count`` and ``right_count``; ties use the first split.
    ``lang_words`` is the language's total word count. A phrase is dropped if a longer phrase containing it also meets
    ``min_count`` and has at least ``absorbed_pct`` percent of its count. ``budget`` is the number of suffixes a task
    loads into suffix trees at a time.

    Null text is treated as empty and a null language as 'und'. Rows are not deduplicated, and other columns are
    ignored. The result is empty if the input is empty or no phrase qualifies.
    """
    if min(min_count, max_words - 1, budget) < 1:
        raise ValueError(
            "min_count and budget must be at least 1, and max_words at least 2"
        )
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).cast(
        "binary"
    )
    texts = docs.select(language.alias("lang"), text_bytes().alias("text"))
    counts = stored(phrase_counts(texts, max_words, min_count, budget))
    candidates = counts.filter(F.col("n_words") > 1).withColumn(
        "words", F.split("phrase", " ")
    )

    is_subsumed = (
        _to_decimal("longer_count") * 100 >= _to_decimal("count") * absorbed_pct
    )
    joined = candidates.join(
        _max_superphrase_counts(candidates), ["lang", "phrase"], "left"
    )
    scored = _find_weakest_splits(
        stored(joined.filter(~is_subsumed.eqNullSafe(True))), counts
    )
    language_totals = stored(
        counts.filter(F.col("n_words") == 0).select(
            "lang", F.col("count").alias("lang_words")
        )
    )
    return lookup_join(scored, language_totals, "lang", origin=candidates)


def top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return the top collocations per language with a 1-based ``rank``, by score, then count, then phrase bytes."""
    order = [F.desc("score"), F.desc("count"), "phrase"]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return top_per_group(collocations, ["lang"], order, per_language).withColumn(
        "rank", rank.cast("bigint")
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each ``phrase`` contained in longer candidates, return the maximum count among those candidates."""
    length = F.col("length")
    n_words = F.col("n_words")
    return (
        candidates.filter(n_words > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - length + 1)))
        .groupBy("lang", _subphrase(F.col("first"), length).alias("phrase"))
        .agg(F.max("count").alias("longer_count"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    split = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    splits = splits.withColumns(
        {
            "left": _subphrase(F.lit(1), split),
            "right": _subphrase(split + 1, F.col("n_words")),
        }
    )
    hot_keys = HotKeys(splits, ["lang", "left"], ["lang", "right"])
    for side in ("left", "right"):
        side_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", side, f"{side}_count"
        )
        splits = lookup_join(splits, side_counts, ["lang", side], origin=hot_keys)
    score = F.call_function(
        "div",
        _to_decimal("count") * (2 * MAX_SCORE),
        _to_decimal("left_count") + _to_decimal("right_count"),
    )
    weakest_split = F.min(
        F.struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    group_keys = ("lang", "phrase", "count")
    return (
        splits.groupBy(*group_keys)
        .agg(weakest_split)
        .select(*group_keys, "weakest.*")
        .drop("cut")
    )


def _subphrase(start: Column, length: Column) -> Column:
    return F.concat_ws(" ", F.slice("words", start, length))


def _to_decimal(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")
