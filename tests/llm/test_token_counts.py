"""Test WordPiece token counts against the Hugging Face tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from marketmood.llm import queries
from marketmood.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    read_vocabulary,
    add_single_char_pieces,
)
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS

VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=4), max_size=12)


def count_tokens_greedily(word, vocabulary):
    n_tokens = 0
    while word:
        match_length = max(
            (
                n
                for n in range(1, len(word) + 1)
                if "##" * bool(n_tokens) + word[:n] in vocabulary
            ),
            default=0,
        )
        if match_length == 0:
            return 0
        word, n_tokens = word[match_length:], n_tokens + 1
    return n_tokens


def build_wordpiece_tokenizer(vocabulary):
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=1000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def count_with_tokenizer(rows, vocabulary):
    encodings = build_wordpiece_tokenizer(vocabulary).encode_batch(
        [text or "" for _, text in rows]
    )
    return [
        (row[0], len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
        for row, encoding in zip(rows, encodings)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return add_single_char_pieces(
        read_vocabulary(queries.resolve_tokenizer_path(queries.COUNTING_VOCABULARY))
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12)),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    pieces = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert list(map(WordPieceAutomaton(pieces).count, words)) == [
        count_tokens_greedily(word, pieces) for word in words
    ]


def test_handles_long_word_with_repeated_partial_matches():
    assert (
        WordPieceAutomaton(["a", "##a", "##" + "a" * 500 + "b"]).count("a" * 200_000)
        == 200_000
    )


def test_handles_edge_case_rows_and_column_collisions(table, vocabulary):
    texts = [text for text in EDGE_CASE_TEXTS if len(text or "") != 70_000] + [
        "##a, (b)—“c” $5 \U0001d11e"
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result = count_tokens(
        table(rows, DOCUMENTS_SCHEMA).withColumn("n_tokens", lit("own")), vocabulary
    )
    assert_same_rows(result.drop("text"), count_with_tokenizer(rows, vocabulary))
    assert "Exchange" not in get_physical_plan(result)


def test_handles_empty_input_and_empty_vocabulary(documents):
    assert count_tokens(documents([]), ["a"]).collect() == []
    assert_same_rows(count_tokens(documents(["a b"]), []), [(0, "a b", 2, 2, 2)])


def test_read_vocabulary_loads_text_and_json_and_rejects_non_wordpiece(tmp_path):
    (tmp_path / "pieces.txt").write_text("a\n##b\n")
    build_wordpiece_tokenizer(["a", "##b"]).save(str(tmp_path / "pieces.json"))
    assert read_vocabulary(str(tmp_path / "pieces.txt")) == ["a", "##b"]
    assert read_vocabulary(str(tmp_path / "pieces.json")) == ["[UNK]", "a", "##b"]
    with pytest.raises(ValueError, match="no word pieces"):
        read_vocabulary(queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def test_word_piece_counts_query_matches_tokenizer(spark, data_dir, vocabulary):
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.word_piece_counts(spark, data_dir),
        count_with_tokenizer(rows, vocabulary),
    )
