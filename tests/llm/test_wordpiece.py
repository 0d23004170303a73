from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from staffloom.llm import queries
from staffloom.llm.wordpiece import PieceAutomaton, read_vocabulary, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    write_corpus,
)
from tests.support import read_records


def count_greedy_tokens(word: str, vocab: set[str]) -> int | None:
    count, prefix = 0, ""
    while word:
        match_length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocab), None
        )
        if match_length is None:
            return None
        word, count, prefix = word[match_length:], count + 1, "##"
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=20),
    st.text("ab", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_tokenization(vocab, word):
    assert PieceAutomaton(vocab).piece_count(word) == count_greedy_tokens(word, vocab)


def test_counts_match_reference_wordpiece_tokenizer(spark, small_dir, tmp_path):
    texts = EDGE_CASE_TEXTS + [
        row["text"] for row in read_records(small_dir, "documents")
    ]
    vocab = [
        "[UNK]",
        *read_vocabulary(queries.resolve_tokenizer_path(queries.WORD_PIECES_FILE)),
    ]
    tokenizer = Tokenizer(
        models.WordPiece({piece: n for n, piece in enumerate(vocab)}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = (tokenizer.encode(text or "") for text in texts)
    expected = [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]
    counts_df = queries.word_piece_counts(
        spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
    )
    assert (
        collect_in_id_order(counts_df, "n_words", "n_tokens", "n_unknown") == expected
    )


def test_long_words_are_tokenized_without_truncation(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(f"a\n##a\n##{'a' * 500}b\n")
    docs_df = documents(spark, ["a" * 1_000_000, "a" * 501 + "b", "a" * 9 + "c a"])
    counts_df = with_token_counts(docs_df, read_vocabulary(str(tmp_path / "vocab.txt")))
    assert collect_in_id_order(counts_df, "n_tokens", "n_unknown") == [
        (1_000_000, 0),
        (2, 0),
        (2, 1),
    ]
