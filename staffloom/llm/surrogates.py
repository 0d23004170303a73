"""Pseudonymize personal data with format-preserving surrogates, using only built-in Spark functions.

A *mention* is a text span, such as ``+1 (202) 555-0143``. Its *entity* is its kind plus a value normalized for
case and formatting, such as ``2025550143``. Each entity in the corpus gets one surrogate, derived from a keyed
hash, and each mention is replaced by that surrogate in the mention's original format. References therefore stay
consistent across documents, while collision checks keep distinct entities distinct.

| Kind | What the surrogate preserves |
|---|---|
| ``email`` | Punctuation, script, case and the top-level domain |
| ``phone`` | Country code or leading 0, and grouping; neither area nor exchange starts with 0 or 1 |
| ``iban`` | Country, grouping and letter positions; the check digits are valid |
| ``card`` | First digit, grouping, and whether the Luhn check passes |
| ``ssn`` | Grouping; area, group and serial are within the issued ranges |
| ``ipv4``, ``ipv6`` | The width of each part; the address is valid |
| ``name`` | Script, case, gender, initials and particles |

A listed given name maps to another listed name. A name whose gender is inferred from the corpus becomes a hyphenated
compound of listed names, and any other name keeps its gendered suffix.
"""

import hmac
from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffloom.llm.documents import let, unused_column_name
from staffloom.llm.names import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES
from staffloom.llm.people import (
    NAME_CANDIDATE_PATTERN,
    WORD_END,
    WORD_START,
    find_people,
    name_pattern,
)
from staffloom.operators.joins import prefilter_for_join, lookup_join, union_all
from staffloom.sources.scratch import stored

GivenNames = Mapping[tuple[str, str], Sequence[str]]

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_IBAN_COUNTRIES = "AT|BE|BG|CH|CY|CZ|DE|DK|EE|ES|FI|FR|GB|GR|HR|HU|IE|IS|IT|LI|LT|LU|LV|MT|NL|NO|PL|PT|RO|SE|SI|SK"
PATTERNS = {
    "email": (
        r"(?:[\p{LC}\p{N}][\p{LC}\p{N}._%+-]{0,63}+|\p{Lo}(?<!\p{L}.)[\p{Lo}\p{Lm}\p{N}._%+-]{0,63}+)"
        r"@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})"
    ),
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}",
    "ipv6": (
        rf"(?={_HEXTET}:)(?=[\p{{XDigit}}:]{{0,38}}\d)(?:(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?:\p{{XDigit}}{{4}}|{_HEXTET}:{_HEXTET})(?::{_HEXTET}){{0,5}}::(?:{_HEXTET}(?::{_HEXTET}){{0,5}})?)"
    ),
    "iban": rf"(?:{_IBAN_COUNTRIES})\d\d(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: ?\d{{1,3}})?(?<=\d))",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"(?<!\d\.)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
        r"|(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}[ /-])\d{3,4}[ -]?\d{3,4}|0[1-9](?:[ .]\d\d){4}"
    ),
}
KINDS = (*PATTERNS, "name")

# After this many consecutive collisions, a format is considered saturated and the surrogate may grow or change widths.
_ATTEMPTS_PER_FORMAT = 6
_MAX_ATTEMPTS = 60
_ENTITY_KEY_COLUMNS = ["kind", "value"]
_GROUPED_DIGIT_KINDS = ("ssn", "card", "phone")
# Allowed digits by position. These keep a number valid regardless of its other digits.
_SSN_DIGITS = {0: "1234578", 4: "123456789", 8: "123456789"}
_PHONE_DIGITS = {0: "23456789", 3: "23456789"}
# One- and two-digit country codes are listed explicitly. All others have three digits.
_COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"

# Given a character followed by all alphabets, group 1 captures its alphabet (fallback: Latin for letters, else itself).
_CHARACTER_CLASSES = [r"\p{N}", *(rf"\p{{Is{script}}}" for script in ALPHABETS)]
_ALPHABET_LOOKUP_PATTERN = (
    "^(?:"
    + "|".join(f"{char_class}.*? (?={char_class})" for char_class in _CHARACTER_CLASSES)
    + r"|\p{L}.*? (?=\p{IsLatin}))?(\S+)"
)


def with_surrogates(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace personal data throughout ``text``, and record each ``kind`` and ``surrogate`` in ``replacements``.

    Names are detected as described in ``people``, seeded with ``given_names``. Distinct entities of the same kind never
    share a surrogate, and no surrogate equals a real value in the corpus, except that listed given names are permuted.
    If a format has too few unused values, the surrogate is longer than the original; ``n_reshaped`` counts these cases.

    The result depends only on ``key`` and the corpus. All rows are preserved, including duplicates and rows without an
    id. Null texts and texts without personal data are returned unchanged, with no replacements.
    """
    row_id_col = unused_column_name(docs)
    row_id, text = F.col(row_id_col), F.col("text")
    # Materialize once so that row ids are stable and only rows with a mention need to be searched and shuffled.
    candidate_pattern = _mention_pattern(F.lit(NAME_CANDIDATE_PATTERN))
    indexed_docs = stored(
        docs.withColumn(
            row_id_col,
            F.when(F.rlike(text, candidate_pattern), F.monotonically_increasing_id()),
        )
    )
    candidate_docs = indexed_docs.filter(row_id.isNotNull())
    texts = candidate_docs.select(row_id.alias("row"), text)
    people = find_people(
        texts, (name for names in given_names.values() for name in names)
    )
    mentions = stored(_extract_mentions(texts.join(people.by_row, "row", "left")))

    genders = people.genders.withColumn("kind", F.lit("name"))
    entities = (
        mentions.select(*_ENTITY_KEY_COLUMNS)
        .distinct()
        .join(genders, _ENTITY_KEY_COLUMNS, "left")
    )
    replacements_agg = F.sort_array(
        F.collect_list(
            F.struct("place", "kind", _format_like_mention().alias("surrogate"))
        )
    )
    result_col = unused_column_name(indexed_docs)
    replacements_by_row = stored(
        lookup_join(
            mentions, assign_surrogates(entities, key, given_names), _ENTITY_KEY_COLUMNS
        )
        .groupBy("row")
        .agg(
            replacements_agg.alias("replacements"),
            F.count_if("reshaped").alias("n_reshaped"),
        )
        .join(people.by_row, "row", "left")
        .select(
            F.col("row").alias(row_id_col),
            F.struct("replacements", "n_reshaped", "parts").alias(result_col),
        )
    )

    result = F.col(result_col)
    replacements = F.coalesce(
        F.transform(result["replacements"], lambda item: item.dropFields("place")),
        F.array(),
    )
    gaps = F.split(text, _mention_pattern(name_pattern(text, result["parts"])))
    segments = F.zip_with(
        gaps, replacements, lambda gap, item: F.concat_ws("", gap, item["surrogate"])
    )
    output_columns = {
        "text": F.concat_ws("", segments),
        "replacements": replacements,
        "n_reshaped": F.zeroifnull(result["n_reshaped"]),
    }
    rewritten = (
        candidate_docs.join(replacements_by_row, row_id_col, "left")
        .withColumns(output_columns)
        .drop(result_col)
    )
    defaults = {
        "replacements": F.array().cast(rewritten.schema["replacements"].dataType),
        "n_reshaped": F.lit(0),
    }
    return (
        indexed_docs.filter(row_id.isNull())
        .withColumns(defaults)
        .unionByName(rewritten)
        .drop(row_id_col)
    )


def assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Assign a ``surrogate`` and ``reshaped`` flag to each distinct entity (``kind``, ``value``, optional ``gender``).

    An entity is retried if its candidate surrogate collides with a real value, an assigned surrogate, or the candidate
    of an entity with a smaller value. Each pass processes only the entities that are still unassigned.
    """
    permutation = _build_name_permutation(key, given_names)
    name_map = F.create_map(
        *(F.lit(name) for pair in permutation.items() for name in pair)
    )

    def is_given_name(column: str) -> Column:
        return (F.col("kind") == "name") & F.col(column).isin(*permutation)

    gender = (
        F.col("gender") if "gender" in entities.columns else F.lit(None).cast("string")
    )
    entities = stored(entities.select(*_ENTITY_KEY_COLUMNS, gender.alias("gender")))
    surrogate_keys = ["kind", "surrogate"]
    listed_names = entities.filter(is_given_name("value"))
    assigned = [
        listed_names.select(
            *_ENTITY_KEY_COLUMNS,
            name_map[F.col("value")].alias("surrogate"),
            F.lit(False).alias("reshaped"),
        )
    ]
    pending = entities.filter(~is_given_name("value"))
    reserved = entities.select(*_ENTITY_KEY_COLUMNS).toDF(*surrogate_keys)
    for attempt in range(_MAX_ATTEMPTS):
        candidates = stored(
            pending.withColumn(
                "surrogate", _generate_surrogate(key, attempt, given_names)
            )
        )
        available = candidates.filter(~is_given_name("surrogate")).join(
            prefilter_for_join(candidates, reserved, surrogate_keys),
            surrogate_keys,
            "left_anti",
        )
        reshaped = F.lit(attempt >= _ATTEMPTS_PER_FORMAT).alias("reshaped")
        assigned.append(
            stored(
                available.groupBy(*surrogate_keys).agg(
                    F.min("value").alias("value"), reshaped
                )
            )
        )
        pending = stored(pending.join(assigned[-1], _ENTITY_KEY_COLUMNS, "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)
        reserved = reserved.union(assigned[-1].select(*surrogate_keys))
    raise RuntimeError(
        f"The corpus leaves almost no unused value of the kind {pending.first()['kind']}"
    )


def _mention_pattern(person_pattern: Column) -> Column:
    return F.concat(
        F.lit(rf"{WORD_START}(?:(?:{'|'.join(PATTERNS.values())}){WORD_END}(?!\.\d)|"),
        person_pattern,
        F.lit(")"),
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return each ``mention`` with its ``row`` id, its index within that row (``place``), and its entity key."""
    mention, kind = F.col("mention"), F.col("kind")
    pattern = _mention_pattern(name_pattern(F.col("text"), F.col("parts")))
    matches = F.posexplode(F.regexp_extract_all("text", pattern, 0))
    kind_cases = (
        F.when(mention.rlike(f"^(?:{regex})$"), name)
        for name, regex in PATTERNS.items()
    )
    normalized_value = (
        F.when(
            kind == "phone",
            F.regexp_replace(
                mention, rf"^\+(?:{_COUNTRY_CODE}) ?(?:\(0\))?|^\(?0(?=[1-9])|\D", ""
            ),
        )
        .when(kind.isin(*_GROUPED_DIGIT_KINDS), F.regexp_replace(mention, r"\D", ""))
        .otherwise(F.replace(F.lower(mention), F.lit(" ")))
    )
    return (
        texts.select("row", matches.alias("place", "mention"))
        .withColumn("kind", F.coalesce(*kind_cases, F.lit("name")))
        .withColumn("value", normalized_value)
    )


def _build_name_permutation(key: str, given_names: GivenNames) -> dict[str, str]:
    """Build a keyed cyclic permutation of the names in each script and gender group. Duplicate names are used once."""
    permutation = {}
    for names in given_names.values():
        unmapped_names = {name.lower() for name in names} - permutation.keys()
        cycle = sorted(
            unmapped_names,
            key=lambda name: hmac.digest(key.encode(), name.encode(), sha256),
        )
        if len(cycle) > 1:
            permutation.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return permutation


def _hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _generate_surrogate(key: str, attempt: int, given_names: GivenNames) -> Column:
    """Generate an entity's candidate surrogate for the given attempt."""
    kind = F.col("kind")
    value = F.col("value")
    extra_length = attempt // _ATTEMPTS_PER_FORMAT

    def generate_from_seed(seed: Column) -> Column:
        def randomize(text: Column) -> Column:
            return _randomize_characters(
                F.concat(text, F.repeat(F.right(text, F.lit(1)), extra_length)), seed
            )

        def randomize_except_suffix(suffix_pattern: str) -> Column:
            stem, suffix = (
                F.regexp_extract(value, f"^(..+?)({suffix_pattern})$", group)
                for group in (1, 2)
            )
            return F.concat(randomize(stem), suffix)

        def randomize_octet(octet: Column, position: Column) -> Column:
            low, count = (
                F.element_at(F.lit(limits), F.length(octet))
                for limits in ([0, 10, 100], [10, 90, 156])
            )
            low, count = (0, 256) if extra_length else (low, count)
            return (F.pmod(F.xxhash64(seed, position), count) + low).cast("string")

        def randomize_hex_digit(char: Column, position: Column) -> Column:
            return F.when(char == ":", char).otherwise(
                _pick_character(F.lit("0123456789abcdef"), seed, position)
            )

        def with_check_digit(digits: Column) -> Column:
            check_digit = F.pmod(
                _luhn_sum(value) - _luhn_sum(F.concat(digits, F.lit("0"))), 10
            )
            return F.concat(digits, check_digit.cast("string"))

        def build_iban(account: Column) -> Column:
            country = F.left(value, F.lit(2))
            check_digits = 98 - _modulo_97(F.concat(account, country, F.lit("00")))
            return F.concat(
                country, F.lpad(check_digits.cast("string"), 2, "0"), account
            )

        def randomize_digits(allowed_digits: Mapping[int, str]) -> Column:
            digits = randomize(value)
            for position, alphabet in allowed_digits.items():
                digits = F.overlay(
                    digits,
                    _pick_character(F.lit(alphabet), seed, F.lit(position)),
                    position + 1,
                )
            return digits

        def build_compound_name(script: str, gender: str) -> Column:
            names = F.split(F.lit(" ".join(given_names[script, gender]).lower()), " ")
            parts = (
                names[F.pmod(F.hash(seed, F.lit(position)), F.size(names))]
                for position in range(2 + extra_length)
            )
            return F.when(
                (F.col("gender") == gender) & value.rlike(rf"^\p{{Is{script}}}"),
                F.concat_ws("-", *parts),
            )

        compound_names = (
            build_compound_name(*group)
            for group, names in given_names.items()
            if len(names) > 1
        )
        card_payload = F.concat(
            F.left(value, F.lit(1)),
            randomize(F.substring(value, 2, F.length(value) - 2)),
        )
        return (
            F.when(kind == "email", randomize_except_suffix(r"\.[^.]+"))
            .when(
                kind == "name",
                F.coalesce(
                    *compound_names,
                    randomize_except_suffix("|".join([*GENDERED_ENDINGS, ""])),
                ),
            )
            .when(
                kind == "ipv4",
                F.concat_ws(".", F.transform(F.split(value, r"\."), randomize_octet)),
            )
            .when(
                kind == "ipv6",
                F.concat_ws(
                    "", F.transform(_split_characters(value), randomize_hex_digit)
                ),
            )
            .when(kind == "card", let(card_payload, with_check_digit))
            .when(kind == "iban", let(randomize(F.substr(value, F.lit(5))), build_iban))
            .when(kind == "ssn", randomize_digits(_SSN_DIGITS))
            .otherwise(randomize_digits(_PHONE_DIGITS))
        )

    return let(
        _hmac_sha256(key, F.concat_ws(":", kind, F.lit(str(attempt)), value)),
        generate_from_seed,
    )


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Replace digits with pseudorandom digits, and letters with alternating consonants and vowels of their script."""
    alphabets = F.lit(
        [
            " ".join(["", "0123456789", *letters])
            for letters in zip(*ALPHABETS.values(), strict=True)
        ]
    )

    def randomize_character(char: Column, position: Column) -> Column:
        alphabet = F.regexp_extract(
            F.concat(char, alphabets[position % 2]), _ALPHABET_LOOKUP_PATTERN, 1
        )
        return let(alphabet, lambda letters: _pick_character(letters, seed, position))

    return F.concat_ws("", F.transform(_split_characters(text), randomize_character))


def _format_like_mention() -> Column:
    """Format ``surrogate`` with the grouping and country code, or the capitalization, of its ``mention``."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    mention_digits = F.regexp_replace(mention, r"\D", "")
    digits = F.concat(
        F.left(mention_digits, F.length(mention_digits) - F.length("value")), surrogate
    )
    capitalized_parts = F.transform(
        F.split(surrogate, "-"), lambda part: F.initcap(part)
    )
    char_arrays = _split_characters(mention), _split_characters(surrogate)
    cased_chars = F.zip_with(
        *char_arrays,
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(
            F.col("kind").isin(*_GROUPED_DIGIT_KINDS),
            _fill_template(mention, r"\d", digits),
        )
        .when(
            F.col("kind") == "iban", _fill_template(mention, r"\S", F.upper(surrogate))
        )
        .when(
            (mention == F.upper(mention)) & (mention != F.lower(mention)),
            F.upper(surrogate),
        )
        .when(
            (F.col("kind") == "name") & surrogate.contains("-"),
            F.concat_ws("-", capitalized_parts),
        )
        .otherwise(F.concat_ws("", cased_chars))
    )


def _fill_template(template: Column, pattern: str, content: Column) -> Column:
    """Replace each match of ``pattern`` in ``template`` with the next character of ``content``."""
    segments = F.zip_with(
        F.split(template, pattern),
        _split_characters(content),
        lambda gap, char: F.concat_ws("", gap, char),
    )
    return F.concat_ws("", segments)


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return F.substring(
        alphabet,
        F.pmod(F.xxhash64(seed, position), F.length(alphabet)).cast("int") + 1,
        1,
    )


def _modulo_97(text: Column) -> Column:
    """Compute ``text`` modulo 97, reading it as a number with letters expanded to the values 10 to 35."""
    numbers = F.transform(
        _split_characters(text), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.reverse(_split_characters(digits)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
