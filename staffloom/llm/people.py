"""Personal name detection in text. Uses built-in Spark functions only.

A *candidate* is a short run of capitalised words, with optional initials and particles between them. It is a name if
it follows a title, starts with a given name, or has the form ``Family, Given``. Additional given names are learned from
the corpus: words that start a full name after a title, unless nearly all candidates they start have no title.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.llm.documents import let
from staffloom.llm.names import NAME_STOPWORDS, AMBIGUOUS_NAMES, NAME_PARTICLES, TITLES
from staffloom.operators.joins import lookup_join
from staffloom.sources.scratch import stored

# A word is learned as a given name if at least this fraction of the candidates starting with it have a title.
MIN_TITLED_FRACTION = 0.01

# Caseless scripts often have no spaces either, so their letters may be directly adjacent to a mention.
WORD_START = r"(?<![\p{LC}\p{N}])"
WORD_END = r"(?![\p{LC}\p{N}])"

_ANY_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
_TITLES = rf"(?:(?:{_ANY_TITLE})\.? ){{1,3}}+"
_NAME_CONNECTOR = rf"\p{{Lu}}\. ?|(?:{'|'.join(NAME_PARTICLES)}) "
_NAME_CONNECTORS = f"(?:{_NAME_CONNECTOR}){{0,3}}+"
_MAY_BE_NAME = f"(?!(?i:{_ANY_TITLE}|{'|'.join(NAME_STOPWORDS)}){WORD_END})"
_CAPITALISED = rf"{_MAY_BE_NAME}(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}{{1,30}}+(?:-?\p{{Lu}}\p{{Ll}}{{1,30}}+)?{WORD_END}"
_ALL_CAPS = (
    rf"{_MAY_BE_NAME}(?:\p{{Lu}}')?\p{{Lu}}{{2,30}}+(?:-\p{{Lu}}{{2,30}}+)?{WORD_END}"
)
_NAME_PART = f"(?:{_CAPITALISED}|{_ALL_CAPS})"
_TRAILING_NAME_PARTS = f"(?: {_NAME_CONNECTORS}{_CAPITALISED}){{0,6}}"
NAME_CANDIDATE_PATTERN = (
    rf"(?=\p{{Lu}})(?:{_TITLES}{_NAME_CONNECTORS}{_NAME_PART}(?: {_NAME_CONNECTORS}{_NAME_PART})?{_TRAILING_NAME_PARTS}"
    rf"|{_NAME_PART}(?: {_NAME_CONNECTORS}{_NAME_PART}{_TRAILING_NAME_PARTS}|, {_NAME_PART}(?!,? (?!\p{{Lu}}\.)\p{{L}}|['’!?])))"
)


class People(NamedTuple):
    """Detected name ``parts`` per ``row``, and the inferred ``gender`` of each learned given name, keyed by ``value``."""

    by_row: DataFrame
    genders: DataFrame


def find_people(texts: DataFrame, given_names: Iterable[str]) -> People:
    """Detect personal names in ``texts``, which must have a ``row`` number and a ``text`` column."""
    candidate = F.col("candidate")
    parts = F.col("parts")
    overlapping_matches = F.regexp_extract_all(
        "text", F.lit(f"{WORD_START}(?=({NAME_CANDIDATE_PATTERN}))"), 1
    )
    titles = F.regexp_extract(candidate, f"^{_TITLES}", 0)
    gender_cases = (
        F.when(titles.rlike(rf"(?:{'|'.join(TITLES[gender])})\.? "), gender)
        for gender in ("female", "male")
    )
    given_name = F.when(
        F.size(parts) > 1, F.lower(F.get(parts, candidate.contains(",").cast("int")))
    )
    candidates = stored(
        texts.select(
            "row", F.explode(F.array_distinct(overlapping_matches)).alias("candidate")
        )
        .withColumn(
            "parts", F.regexp_extract_all(candidate, F.lit(WORD_START + _NAME_PART), 0)
        )
        .select(
            "row",
            parts,
            given_name.alias("value"),
            (titles != "").alias("titled"),
            F.coalesce(*gender_cases).alias("gender"),
        )
    )

    gender_votes = F.count_if(F.col("gender") == "female") - F.count_if(
        F.col("gender") == "male"
    )
    learned_names = stored(
        candidates.filter(
            ~F.col("value").isin([word.lower() for word in AMBIGUOUS_NAMES])
        )
        .groupBy("value")
        .agg(
            F.avg(F.col("titled").cast("int")).alias("share"),
            gender_votes.alias("votes"),
        )
        .filter(F.col("share") >= MIN_TITLED_FRACTION)
    )
    is_name = (
        F.col("titled")
        | F.col("share").isNotNull()
        | F.col("value").isin([name.lower() for name in given_names])
    )
    name_parts = (
        lookup_join(candidates, learned_names, "value")
        .filter(is_name)
        .select("row", F.explode(parts).alias("part"))
    )
    majority_gender = F.when(F.col("votes") > 0, "female").when(
        F.col("votes") < 0, "male"
    )
    return People(
        stored(name_parts.groupBy("row").agg(F.collect_set("part").alias("parts"))),
        learned_names.select("value", majority_gender.alias("gender")),
    )


def name_pattern(text: Column, parts: Column) -> Column:
    """Build a regex that matches the name ``parts`` anywhere in ``text``, including on their own or in upper case.

    Ambiguous parts (listed in ``AMBIGUOUS_NAMES`` or also found in lower case in the text) match only within a name.
    """

    def build_alternation(words: Column) -> Column:
        case_variants = F.flatten(
            F.transform(
                words, lambda word: F.array(word, F.upper(word), F.initcap(word))
            )
        )
        return F.concat_ws(
            "|", F.sort_array(F.array_distinct(case_variants), asc=False), F.lit("(?!)")
        )

    def is_ambiguous(part: Column) -> Column:
        return F.initcap(part).isin(AMBIGUOUS_NAMES) | text.contains(
            F.format_string(" %s ", F.lower(part))
        )

    def build_pattern(ambiguous: Column) -> Column:
        continues_name = rf"(?<=(?:{_ANY_TITLE})\.? |(?:%3$s),? |{_NAME_CONNECTOR})"
        starts_name = rf"(?=(?:%2$s),? {_NAME_CONNECTORS}(?:%3$s))"
        template = rf"(?=\p{{Lu}})(?:%1$s|(?=%2$s)(?:{continues_name}|{starts_name})(?:%2$s)){WORD_END}"
        return F.format_string(
            template,
            *map(
                build_alternation, (F.array_except(parts, ambiguous), ambiguous, parts)
            ),
        )

    return let(F.filter(parts, is_ambiguous), build_pattern)
