"""Tests for deobfuscation and toxicity scoring. All insults, plain or obfuscated, are synthetic test data."""

from itertools import product
from random import Random
from zlib import crc32

import pytest

from staffloom.llm import queries
from staffloom.llm.deobfuscation import (
    LEET_SUBSTITUTIONS,
    fit_character_model,
    build_lattice,
    with_restored_text,
)
from staffloom.llm.toxicity import fit_toxicity_model, with_toxicity
from tests.llm.support import (
    documents,
    collect_in_id_order,
    make_random_text,
    write_corpus,
)
from tests.support import collect_multiset, create_df

INSULTS = ["idiot", "stupid", "loser", "worthless", "fool"]
TEXTS = [
    f"{make_random_text(n, 60)} you {' '.join(Random(n).sample(INSULTS, 2)) if n % 4 == 0 else 'good'}"
    for n in range(400)
]
LABELS = [(n, int(n % 4 == 0)) for n in range(400)]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "you f 0 0 1!": "you fool!",
    "i.d.i.o.t.": "idiot.",
    "st*pid": "stupid",
    "fooooool": "fool",
    "looooser": "loser",
    "w0rthl333$$": "worthless",
    "worthle$$$": "worthless",
    "worthle$$$$$ fool": "worthless fool",
    "stuupid": "stupid",
    "idio+": "idiot",
    "l  o  s  e  r": "loser",
    '"i d i o t"': '"idiot"',
    "i d i o t;": "idiot;",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        documents(spark, TEXTS), create_df(spark, "doc_id bigint, toxic int", *LABELS)
    )


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    cases = (
        OBFUSCATION_CASES
        | {
            text: text
            for text in ["good, you!\n\n 1000 3.5 (1 2 3)", make_random_text(1, 60), ""]
        }
        | {None: ""}
    )
    restored_df = with_restored_text(documents(spark, cases), model.deobfuscator)
    assert collect_in_id_order(restored_df, "restored") == list(cases.values())


@pytest.mark.parametrize("span", ["1d10t", "f 0 0 1", "g00-d.", "1*1aaa"])
def test_viterbi_finds_minimum_cost_path(model, span):
    decoder, candidates = model.deobfuscator, []
    for path in product(*build_lattice(span)):
        text = "".join(chars for chars, _ in path)
        candidates.append(
            (sum(cost for _, cost in path) + decoder.language_cost(text + " ")[1], text)
        )
    assert decoder.best_reading(span) == (
        pytest.approx(min(candidates)[0]),
        min(candidates)[1],
    )


def disguised(seed: int) -> str:
    rng = Random(seed)
    chars = [
        rng.choice(
            [letter] * 4
            + [
                symbol
                for symbol in LEET_SUBSTITUTIONS
                if letter in LEET_SUBSTITUTIONS[symbol]
            ]
        )
        for letter in "".join(rng.choices(INSULTS, k=rng.randint(1, 3)))
    ]
    if separator := rng.choice(["", "", "", " ", "  ", ".", "-", ". ", " - "]):
        return rng.choice(["", '"', "("]) + separator.join(chars) + rng.choice(';"!.)')
    return "".join(
        char * rng.choice([1] * 12 + [2, 2, 3, 6]) + rng.choice([""] * 30 + ["_"])
        for char in chars
    )


def test_segmented_decoding_matches_full_lattice_decoding(model):
    decoder = model.deobfuscator
    spans = [
        span for span in map(disguised, range(3000)) if any(map(str.isalpha, span))
    ]
    assert decoder.restore("\n".join(spans).encode()).split("\n") == [
        decoder.best_reading(span)[1] for span in spans
    ]


def test_decoder_handles_random_symbols_and_preserves_plain_letters(model):
    for seed in range(5000):
        noise = "".join(Random(seed).choices("aab  ..-_*1$!(|'’²é\n€İ/", k=seed % 15))
        assert model.deobfuscator.restore(f"{noise}汉{noise}".encode()).count("汉") == 1


def test_unseen_ngrams_do_not_collide_with_seen_ngrams(spark):
    letters = [chr(code_point) for code_point in range(0x4E00, 0x5E00)]
    seen, unseen = letters[:2000], letters[2000:]
    text = " ".join("".join(Random(seed).choices(seen, k=6)) for seed in range(3000))
    decoder = fit_character_model(documents(spark, [text]), keys_per_block=20_000)
    assert len({decoder.language_cost(letter)[1] for letter in unseen}) == 1
    assert [decoder.count(letter) for letter in letters] == [
        text.count(letter) for letter in letters
    ]


def test_obfuscated_and_plain_insults_get_same_score(spark, model):
    suffixes = ["", "idiot loser", "1d10t l o s e r", "IDIOOOT l0$er"]
    prefix = f"{make_random_text(999, 60)} "
    texts = [
        None,
        "",
        *(prefix + suffix for suffix in suffixes),
        prefix * 3000 + "1d10t f00l",
    ]
    scored = collect_in_id_order(
        with_toxicity(documents(spark, texts), model), "score", "abusive_words"
    )
    null, empty, clean, plain, *obfuscated, long = scored
    assert null == empty
    assert max(empty[0], clean[0]) < 0.5 < min(plain[0], long[0])
    assert obfuscated == [(plain[0], ["idiot", "loser"])] * 2


def test_training_respects_max_rows(spark):
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", *LABELS, (None, 1), (1, None), (0, 0)
    )
    small_model = fit_toxicity_model(documents(spark, TEXTS), labels_df, max_rows=120)
    assert all(0 < sum(small_model.terms[f"{insult} "]) < 25 for insult in INSULTS)
    assert max(map(sum, small_model.terms.values())) < 25


def test_training_deduplicates_copies_but_not_documents_sharing_boilerplate(spark):
    boilerplate = make_random_text(0, 100)
    texts = [f"{boilerplate} {make_random_text(n, 30)} loser" for n in range(1, 21)] + [
        f"{make_random_text(99, 60)} idiot"
    ] * 20
    labels_df = create_df(
        spark, "doc_id bigint, toxic int", *((n, int(n < 40)) for n in range(1040))
    )
    terms = fit_toxicity_model(
        documents(spark, texts + [make_random_text(n, 90) for n in range(100, 1100)]),
        labels_df,
    ).terms
    assert (terms["loser "], terms["idiot "]) == ((20, 0), (1, 0))


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (n, 1 - toxic if crc32(str(n).encode()) % 5 == 0 else toxic)
        for n, toxic in LABELS
    ]
    baseline_df, flipped_df = (
        queries.toxicity_scores(
            spark,
            write_corpus(
                tmp_path / name, documents=list(enumerate(TEXTS)), labels=labels
            ),
        )
        for name, labels in (("true", LABELS), ("flipped", flipped_labels))
    )
    assert collect_multiset(baseline_df, "doc_id", "score") == collect_multiset(
        flipped_df, "doc_id", "score"
    )
    assert collect_in_id_order(baseline_df, "held_out") == [
        original != flipped
        for original, flipped in zip(LABELS, flipped_labels, strict=True)
    ]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = collect_multiset(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
