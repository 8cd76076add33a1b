"""Test spelling variant grouping against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketmood.llm import acceptor, queries, spelling_variants
from marketmood.llm.acceptor import Acceptor
from marketmood.llm.queries_sql import SPELLING_GROUPS_SQL
from marketmood.llm.spelling_variants import (
    group_spellings,
    normalize_spellings,
    extract_word_occurrences,
)
from tests.helpers import assert_matches_sql, assert_same_rows, assert_scalable_plan
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS

WORD_STRATEGY = st.text("abé🙂", max_size=5)
WORD_LISTS_STRATEGY = st.lists(
    st.sets(WORD_STRATEGY, min_size=1, max_size=40).map(sorted), min_size=1, max_size=3
)


def are_edit_neighbours(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    deletion_positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_positions)


def reference_groups(occurrences, min_length=7, ratio=10):
    counts = {
        word: n
        for word, n in Counter(filter(None, occurrences)).items()
        if len(word) >= min_length and n >= 2
    }
    neighbours = {
        word: [other for other in counts if are_edit_neighbours(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def build_acceptor(word_lists):
    list_ids, words = zip(
        *(
            (list_id, word)
            for list_id, word_list in enumerate(word_lists)
            for word in word_list
        ),
        strict=True,
    )
    return Acceptor(pa.array(words), np.array(list_ids)), list_ids, words


@settings(max_examples=200, deadline=None, database=None)
@given(WORD_LISTS_STRATEGY)
def test_acceptor_has_one_state_per_suffix_set(word_lists):
    prefixes = {
        (list_id, word[:length])
        for list_id, word_list in enumerate(word_lists)
        for word in word_list
        for length in range(6)
    }
    suffix_sets = {
        frozenset(w[len(prefix) :] for w in word_lists[list_id] if w.startswith(prefix))
        for list_id, prefix in prefixes
    }
    assert build_acceptor(word_lists)[0].size == len(suffix_sets)


@settings(max_examples=300, deadline=None, database=None)
@given(WORD_LISTS_STRATEGY, st.sampled_from([2, 1_000]))
def test_one_edit_pairs_yields_each_pair_once(word_lists, block_size):
    automaton, list_ids, words = build_acceptor(word_lists)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(acceptor, "_BLOCK_STATES", block_size)
        blocks = list(automaton.one_edit_pairs(automaton.prefixes.lengths >= 0))
    actual = sorted(
        tuple(sorted(pair)) for block in blocks for pair in zip(*block, strict=True)
    )
    pairs = itertools.combinations(range(len(words)), 2)
    assert actual == [
        (a, b)
        for a, b in pairs
        if list_ids[a] == list_ids[b] and are_edit_neighbours(words[a], words[b])
    ]


def test_variants_resolve_to_root_and_ties_break_lexicographically(table):
    counts = {
        "definitely": 20_000,
        "definately": 2_000,
        "definatly": 200,
        "defnatly": 20,
        "defnatl": 2,
    }
    counts |= {
        "walkinb": 30,
        "walkina": 30,
        "walkinz": 3,
        "walking": 4,
        "solitary": 2,
        "solitarx": 1,
        "short": 9,
    }
    occurrences = table(zip([None, "", *Counter(counts).elements()]), "word string")
    rows_by_word = {
        row.word: row[1:]
        for row in group_spellings(occurrences.withColumn("n", lit("x"))).collect()
    }
    assert rows_by_word["defnatl"] == ("defnatly", "definitely", 2, 1, 20)
    assert rows_by_word["walkinz"] == ("walkina", "walkina", 3, 3, 30)
    assert rows_by_word["walking"] == (None, "walking", 4, 3, None)
    assert (
        rows_by_word["solitary"] == (None, "solitary", 2, 0, None)
        and len(rows_by_word) == 10
    )


@pytest.mark.parametrize(("shortest", "partition_words"), [(1, 100_000), (7, 6)])
def test_dense_vocabulary_groups_match_reference(table, shortest, partition_words):
    rng = random.Random(shortest)
    words = ["".join(rng.choices("aabé", k=rng.randint(1, 10))) for _ in range(700)]
    words += ["x" * 3_000, "x" * 2_999, "x" * 1_500 + "y" + "x" * 1_499]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 2, 2, 3, 7, 20]))
    ]
    result = group_spellings(
        table(zip(occurrences), "word string"),
        shortest,
        ratio=3,
        partition_words=partition_words,
    )
    assert_scalable_plan(result)
    assert_same_rows(result, reference_groups(occurrences, shortest, ratio=3))


def test_long_common_prefix_does_not_cause_partition_skew(table):
    words = [
        ("internationalis" + "".join(suffix), 2)
        for suffix in itertools.product("abcde", repeat=4)
    ]
    entries = spelling_variants._partition_vocabulary(
        table(words, "word string, n long"), 30
    )
    assert (
        entries.groupBy("partition_hash").count().agg(F.max("count")).first()[0] <= 30
    )


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(table, documents):
    text = "ÉCOLIERS, écoliers-Station1sixsix STATIONS漢stations"
    df = table(
        [(None, text), (None, text), (2, None), (3, "")], DOCUMENTS_SCHEMA
    ).withColumn("word", lit("x"))
    expected = ["Écoliers", "écoliers", "station", "stations", "stations"]
    assert_same_rows(
        extract_word_occurrences(df), [(None, word) for word in expected * 2]
    )
    assert ("x" * 70_000,) in group_spellings(
        extract_word_occurrences(documents(EDGE_CASE_TEXTS * 2))
    ).select("word").collect()


def test_handles_empty_input(documents):
    assert group_spellings(extract_word_occurrences(documents([]))).count() == 0


def test_spelling_groups_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.spelling_groups(spark, data_dir), SPELLING_GROUPS_SQL, data_dir
    )


def test_normalize_spellings_replaces_only_variants(table, either_lookup):
    counts = {
        "received": 20,
        "receved": 2,
        "écolier": 20,
        "Écolier": 2,
        "écollier": 2,
        "unrelated": 2,
    }
    groups = group_spellings(table(zip(Counter(counts).elements()), "word string"))
    # The misspellings are intentional test data.
    expected_texts = {
        "Receved,\nreceved2 RECEVED 🙂 receved": "Received,\nreceived2 RECEIVED 🙂 received",
        "reCeved unreceved unrelated Écolier l'écollier": "reCeved unreceved unrelated Écolier l'écolier",
    }
    rows = [
        (None, None),
        *enumerate([*EDGE_CASE_TEXTS, *expected_texts]),
        *[(7, next(iter(expected_texts)))] * 2,
    ]
    colliding_columns = dict.fromkeys(
        ["row", "parts", "token", "_row", "a.b"], lit("x")
    )
    result = normalize_spellings(
        table(rows, DOCUMENTS_SCHEMA).withColumns(colliding_columns), groups
    )
    assert result.columns == ["doc_id", "text", *colliding_columns]
    assert_same_rows(
        result,
        [(doc_id, expected_texts.get(text, text), *"xxxxx") for doc_id, text in rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "nothing changes"), (2, None)]])
def test_normalize_spellings_is_noop_without_variants(table, rows):
    assert_same_rows(
        normalize_spellings(
            table(rows, DOCUMENTS_SCHEMA), table([], "word string, root string")
        ),
        rows,
    )
