"""Test substring deduplication against brute-force counts of word n-grams."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marketmood.llm import queries
from marketmood.llm.fm_index import FMIndex
from marketmood.llm.frames import lengths_to_offsets
from marketmood.llm.queries_sql import REPEATED_PASSAGES_SQL
from marketmood.llm.substring_dedup import remove_duplicate_substrings
from tests.helpers import assert_matches_sql, assert_same_rows, assert_scalable_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    split_words,
)


def reference_deduplicated_words(texts, window):
    tokenized_texts = [tuple(split_words(text)) for text in texts]
    counts = Counter(
        words[i : i + window]
        for words in tokenized_texts
        for i in range(len(words) - window + 1)
    )
    for words in tokenized_texts:
        duplicate_starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        ]
        duplicate_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


def assert_removes_duplicate_spans(rows, texts, window):
    for row, text, expected_words in zip(
        rows, texts, reference_deduplicated_words(texts, window), strict=True
    ):
        words = split_words(text)
        assert (split_words(row.text), row.n_words, row.n_removed) == (
            expected_words,
            len(words),
            len(words) - len(expected_words),
        )
        assert sum(end - start for start, end in row.removed) == row.n_removed
        assert row.n_removed or row.text == text


SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(0, 3), max_size=20), min_size=1, max_size=6
)


@settings(max_examples=150, deadline=None, database=None)
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY, st.integers(1, 2))
def test_matching_statistics_match_brute_force(
    indexed_sequences, query_sequences, min_count
):
    def flatten(sequences):
        return np.array(sum(sequences, []), np.int64), lengths_to_offsets(
            [len(sequence) for sequence in sequences]
        )

    counts = Counter(
        tuple(s[i:j])
        for s in indexed_sequences
        for i in range(len(s))
        for j in range(i + 1, len(s) + 1)
    )
    expected = [
        sum(counts[tuple(s[i:j])] >= min_count for j in range(i + 1, len(s) + 1))
        for s in query_sequences
        for i in range(len(s))
    ]
    actual = FMIndex(*flatten(indexed_sequences)).matching_statistics(
        *flatten(query_sequences), np.full(len(query_sequences), min_count)
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "limits",
    [{}, {"shard_passages": 16, "hot_anchor": 3}],
    ids=["one shard", "hot anchors"],
)
def test_removes_only_duplicate_passages(documents, limits):
    passage = generate_prose(1, 60)
    min_length_passage = generate_prose(2, 35)
    short_passage = generate_prose(3, 34)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(10 + n, 5 * n)} {passage}\n{generate_prose(30 + n, 40)}"
            for n in range(8)
        ),
        *(
            f"a{n} {shared} b{n}"
            for n in range(2)
            for shared in (min_length_passage, short_passage)
        ),
        passage.replace(" ", " \t\n"),
        passage.upper(),
        f"{generate_prose(4, 40)} between {generate_prose(4, 40)}",
        "ha " * 36,
        "ho " * 35,
        "tick tock tack " * 13,
    ]
    result = remove_duplicate_substrings(documents(texts), **limits)
    assert_scalable_plan(result)
    assert_removes_duplicate_spans(result.orderBy("doc_id").collect(), texts, 35)


@pytest.mark.parametrize("window", [1, 12])
def test_deduplicates_random_texts_with_two_word_vocabulary(documents, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)] + [
        "c"
    ]
    result = remove_duplicate_substrings(
        documents(texts), window, shard_passages=64, hot_anchor=20
    )
    assert_removes_duplicate_spans(result.orderBy("doc_id").collect(), texts, window)


def test_handles_null_and_duplicate_ids_and_column_collisions(table):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g h i\nj"),
        (None, "k  g h i"),
    ]
    df = table(rows, DOCUMENTS_SCHEMA).withColumns(
        {name: lit(7) for name in ("N_Words", "intervals", "id_hash", "a.b")}
    )
    result = remove_duplicate_substrings(df, window=3).select(
        "doc_id", "text", "n_words", "intervals", "id_hash", "`a.b`"
    )
    expected = [
        (1, "", 3),
        (1, "", 3),
        (1, "d e f", 3),
        (None, "j", 4),
        (None, "k  ", 4),
    ]
    assert_same_rows(result, [(*row, 7, 7, 7) for row in expected])


def test_handles_empty_input(documents):
    assert remove_duplicate_substrings(documents([])).collect() == []


def test_repeated_passages_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir), REPEATED_PASSAGES_SQL, data_dir
    )
