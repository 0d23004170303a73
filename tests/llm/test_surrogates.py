"""Tests for PII surrogates. All names, addresses and numbers are synthetic test data."""

import hmac
import ipaddress
import re
from hashlib import sha256

import pytest
import regex
from pyspark.sql import functions as F

from staffloom.llm import queries, surrogates
from staffloom.llm.names import ALPHABETS, GIVEN_NAMES
from staffloom.llm.surrogates import assign_surrogates, with_surrogates
from staffloom.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    make_random_text,
)
from tests.support import LARGE_INPUT_CONF, collect_multiset, create_df, read_records

MENTIONS = {
    "Jo.Doe-77@mail3.example.com": "email",
    "почта@пример.рф": "email",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+49 30 5550 1234": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "4111111111111112": "card",
    "000-12-3456": "ssn",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:7334": "ipv6",
}


def apply_surrogates(spark, texts, key: str = "test key") -> list[str]:
    return collect_in_id_order(with_surrogates(documents(spark, texts), key), "text")


def shape(text: str) -> str:
    for pattern, placeholder in (
        (r"\p{Lu}", "A"),
        (r"(?V1)[\p{Ll}&&\p{Latin}]", "a"),
        (r"\p{Cyrillic}", "я"),
        (r"\d", "9"),
    ):
        text = regex.sub(pattern, placeholder, text)
    return text


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number.replace(" ", ""))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_surrogates_preserve_type_format_and_coreference(spark):
    result_df = with_surrogates(
        documents(spark, (f"<{mention}>, and {mention}." for mention in MENTIONS)),
        "test key",
    )
    surrogate_map = {}
    for (original, kind), (text, replacements) in zip(
        MENTIONS.items(), collect_in_id_order(result_df, "text", "replacements")
    ):
        surrogate_map[original] = replacements[0].surrogate
        assert (text, replacements) == (
            f"<{surrogate_map[original]}>, and {surrogate_map[original]}.",
            [(kind, surrogate_map[original])] * 2,
        )
        assert surrogate_map[original] != original
        assert kind == "ipv6" or shape(surrogate_map[original]) == shape(original)
    assert surrogate_map["Jo.Doe-77@mail3.example.com"].endswith(".com")
    assert re.findall(r"\d", surrogate_map["+1 (202) 555-0143"]) == [
        "1",
        *re.findall(r"\d", surrogate_map["202.555.0143"]),
    ]
    assert surrogate_map["+49 30 5550 1234"].startswith("+49 ")
    assert (
        surrogate_map["4111 1111 1111 1111"].replace(" ", "")
        == surrogate_map["4111111111111111"]
    )
    assert [
        (surrogate_map[card][0], passes_luhn(surrogate_map[card]))
        for card in list(MENTIONS)[6:8]
    ] == [("4", True), ("4", False)]
    assert [
        ipaddress.ip_address(surrogate_map[address]).version
        for address in list(MENTIONS)[-2:]
    ] == [4, 6]


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = ["Mary Quillby met John Quillby ; Mary told QUILLBY", "Dr. Quillby"]
    texts += ["Ольга Зайцева и Иван Зайцев", "Ελένη Ψαρού"]
    english, titled, russian, greek = (
        text.split() for text in apply_surrogates(spark, texts)
    )
    (
        female_name,
        female_surname,
        _,
        male_name,
        male_surname,
        _,
        repeated_name,
        _,
        uppercase_surname,
    ) = english
    assert female_name == repeated_name != "Mary"
    assert (
        female_surname
        == male_surname
        == titled[1]
        == uppercase_surname.title()
        != "Quillby"
    )
    for given_name, group in {
        female_name: ("Latin", "female"),
        male_name: ("Latin", "male"),
        russian[0]: ("Cyrillic", "female"),
        russian[3]: ("Cyrillic", "male"),
        greek[0]: ("Greek", "female"),
    }.items():
        assert given_name in GIVEN_NAMES[group]
    surnames = f"{russian[1]} {russian[4]} {greek[1]}"
    assert regex.fullmatch(
        r"\p{Cyrillic}{4}ева \p{Cyrillic}{4}ев \p{Greek}{5}", surnames
    )


# Mentions are annotated as {label:text}. Mentions of the same entity share a label.
ANNOTATED_TEXTS = [
    "Yesterday {a:Kevin} {b:Brown} met {c:Michelle} {d:Okafor} and {e:John} F. {f:Kennedy}.",
    "{e:JOHN} {g:SMITH} WAS HERE, wrote {g:Smith}\n{g:Smith}, {e:John}",
    "{h:Mary} {i:Ann} {j:Jones}; Dr. {k:Ludwig} van {l:Beethoven}",
    "Mrs. {m:Gertrude} {n:Stein}",
    "Without a title here, {m:Gertrude} {o:Quillby} is known from another text.",
    "{p:fe80::1ff:fe23:4567:890a} and {q:2001::1}, but not std::add or list[1::2]",
    "{r:020 7946 0958} is {r:+44 20 7946 0958}. 请致电{s:202-555-0143}或写信给{t:jo@example.com}谢谢",
    "{u:+353861234567} is {u:+353 86 123 4567}",
    "Dr. {v:May} said so. May is warm.",
    "Mr. {w:Long} waited a long time. Long queues are common.",
    "Thanks, John. However, Mary left for New York",
]
ANNOTATION_PATTERN = r"\{(\w):(.*?)\}"


def test_replaces_exactly_the_annotated_mentions_consistently_per_entity(spark):
    result_df = with_surrogates(
        documents(
            spark, (re.sub(ANNOTATION_PATTERN, r"\2", text) for text in ANNOTATED_TEXTS)
        ),
        "test key",
    )
    surrogates_by_entity = {}
    for annotated, (text, replacements) in zip(
        ANNOTATED_TEXTS,
        collect_in_id_order(result_df, "text", "replacements"),
        strict=True,
    ):
        for (entity, original), (_, surrogate) in zip(
            re.findall(ANNOTATION_PATTERN, annotated), replacements, strict=True
        ):
            assert surrogate != original
            surrogates_by_entity.setdefault(entity, []).append(surrogate)
        assert text == re.sub(ANNOTATION_PATTERN, "{}", annotated).format(
            *(surrogate for _, surrogate in replacements)
        )
    normalized = [
        {re.sub(r"^(0|\+44)| ", "", surrogate).lower() for surrogate in variants}
        for variants in surrogates_by_entity.values()
    ]
    assert sum(map(len, normalized)) == len(normalized) == len(set().union(*normalized))
    assert set(surrogates_by_entity["m"][0].split("-")) <= set(
        GIVEN_NAMES["Latin", "female"]
    )
    assert surrogates_by_entity["u"][0].startswith("+353")


def test_common_word_is_not_learned_as_given_name_from_single_honorific(spark):
    texts = ["Dr. New Quillby", *["New York"] * 200]
    assert apply_surrogates(spark, texts)[1:] == texts[1:]


def test_email_surrogates_preserve_script(spark):
    texts = [
        f"{first[0]}{second[-1] * 4}@example.org"
        for first, second in ALPHABETS.values()
    ]
    for script, original, surrogate in zip(
        ALPHABETS, texts, apply_surrogates(spark, texts), strict=True
    ):
        assert regex.fullmatch(rf"\p{{{script}}}{{5}}@[a-z]{{7}}\.org", surrogate)
        assert surrogate[:5] != original[:5]


def test_iban_ssn_and_phone_surrogates_are_valid(spark):
    ibans = [
        "DE00 1111 2222 3333 4444 55",
        "DE00111122223333444455",
        "GB00 FAKE 1111 2222 3333 44",
    ]
    ssn_phone_texts = [
        f"000-00-{number:04d} (000) 000-{number:04d}" for number in range(200)
    ]
    result = apply_surrogates(
        spark, [f"{iban} ONLY" for iban in ibans] + ssn_phone_texts
    )
    spaced, compact, british = (text.removesuffix(" ONLY") for text in result[:3])
    assert spaced.replace(" ", "") == compact
    for original, surrogate in zip(ibans, (spaced, compact, british), strict=True):
        assert (surrogate[:2], shape(surrogate)) == (original[:2], shape(original))
        assert surrogate[4:] != original[4:]
        assert (
            int(
                "".join(
                    str(int(char, 36))
                    for char in surrogate[4:] + surrogate[:4]
                    if char != " "
                )
            )
            % 97
            == 1
        )
    valid_pattern = (
        r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4} \([2-9]\d\d\) [2-9]\d\d-\d{4}"
    )
    assert all(re.fullmatch(valid_pattern, text) for text in result[3:])


def test_text_without_pii_is_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "On 2024-01-31, version 1.2.3.4.5 cost 3.14159265358979 at 12:30:45 in New York @home",
    ]
    assert apply_surrogates(spark, texts) == texts


def test_replaces_pii_at_end_of_very_long_text(spark):
    prefix = f"{make_random_text(1, 100_000)} {'a.' * 50_000} {'1 ' * 50_000}"
    (text,) = apply_surrogates(spark, [f"{prefix}x@example.org"])
    assert text.startswith(prefix)
    assert re.fullmatch(r"\w@(?!example)\w{7}\.org", text.removeprefix(prefix))


def test_surrogates_depend_on_key_but_not_partitioning(spark):
    with settings(spark, LARGE_INPUT_CONF):
        salted = apply_surrogates(spark, list(MENTIONS) * 12)
    assert salted == apply_surrogates(spark, MENTIONS) * 12
    assert not set(salted) & set(apply_surrogates(spark, MENTIONS, key="another key"))


@pytest.mark.parametrize(
    "entities",
    [
        [("ipv4", ".".join(f"{number:04d}")) for number in range(6000)],
        [
            ("name", consonant + vowel)
            for consonant in "bcdfghklmnprstvzw"
            for vowel in "eiouy"
        ],
    ],
)
def test_surrogates_in_dense_value_space_are_unique_and_disjoint_from_originals(
    spark, entities
):
    mapping_df = assign_surrogates(
        create_df(spark, "kind string, value string", *entities), "test key"
    )
    assert sorted(collect_multiset(mapping_df, "kind", "value").elements()) == sorted(
        entities
    )
    assert len(
        collect_multiset(mapping_df, "kind", "surrogate").keys() - set(entities)
    ) == len(entities)
    assert collect_multiset(
        mapping_df.filter("length(surrogate) <> length(value)"), "reshaped"
    ).keys() == {(True,)}


def test_hmac_sha256_matches_stdlib(spark):
    (digest,) = (
        spark.range(1).select(surrogates._hmac_sha256("test key", F.lit("é"))).first()
    )
    assert (
        digest
        == hmac.new(sha256(b"test key").digest(), "é".encode(), sha256).hexdigest()
    )


def test_replaces_all_pii_in_sample(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) 555-\d+|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    before = [row["text"] for row in read_records(sample_dir, "documents")]
    after = collect_in_id_order(queries.pii_surrogates(spark, sample_dir), "text")
    originals = set(pii_pattern.findall("\n".join(before)))
    corpus = "\n".join(after)
    assert originals
    assert not any(original in corpus for original in originals)
    assert [old != new for old, new in zip(before, after)] == [
        bool(pii_pattern.search(text)) for text in before
    ]


def test_sample_matches_regex_substitution_with_one_surrogate_per_entity(
    spark, sample_dir
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\.com|\+1 \(\d+\) 555-\d+|\b\d+\.\d+\.\d+\.\d+\b|\b\d{16}\b"
    )
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents").withColumn(
        "original", F.col("text")
    )
    pairs = set()
    for row in with_surrogates(docs_df, "test key").collect():
        row_surrogates = [replacement.surrogate for replacement in row.replacements]
        pairs |= {
            (original.lower(), surrogate.lower())
            for original, surrogate in zip(
                pii_pattern.findall(row.original), row_surrogates, strict=True
            )
        }
        assert row.text == pii_pattern.sub(
            lambda _: row_surrogates.pop(0), row.original
        )
    assert (
        len(pairs)
        == len({original for original, _ in pairs})
        == len({surrogate for _, surrogate in pairs})
        > 0
    )
