"""Tests for benchmark decontamination. The questions are synthetic."""

import logging
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, lower, regexp_replace, trim

from marketmood.llm import queries
from marketmood.llm.decontamination import (
    MatchRules,
    drop_contaminated,
    find_leaks,
    find_matches,
    flag_contaminated,
)
from marketmood.llm.templates import NAME, NUMBER, OPENER, UNIT, WORD, build_templates
from tests.helpers import assert_same_rows, assert_scalable_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_words,
    generate_prose,
)

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = "{0} walks {3} {5} to see {1} and {1} walks {4} {6} to see {2}. How far does {0} walk?"
QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 12, 7, "miles", "miles")
RIDDLE = "which heavy stone floats longest on still water when nobody throws another one after it at night"
BENCHMARK = [
    (1, QUESTION),
    (2, RIDDLE),
    (3, "why do purple owls whistle backwards"),
    (4, "it is"),
    (5, None),
    (6, ""),
]

CASES = {
    "verbatim": (QUESTION, 1),
    "other case, spacing and punctuation": (QUESTION.upper().replace(" ", ",\n "), 1),
    "other names, numbers and units": (
        QUESTION_TEMPLATE.format(
            "Émile", "Yuki", "Émile", "1,200.5", "nine", "km", "km"
        ),
        1,
    ),
    "singular and plural unit": (
        QUESTION_TEMPLATE.format("Ann", "Joe", "Ann", 1, 3, "yard", "yards"),
        1,
    ),
    "most of an item": (" ".join(RIDDLE.split()[2:-1]), 2),
    "one word inserted": (RIDDLE.replace("when", "only when"), 2),
    "a short item whole": ("Why do purple owls whistle backwards?", 3),
    "one name stands for two": (
        QUESTION_TEMPLATE.format("Ann", "Ann", "Ann", 1, 2, "km", "km"),
        None,
    ),
    "two names stand for one": (
        QUESTION_TEMPLATE.format("Ann", "Joe", "Sue", 1, 2, "km", "km"),
        None,
    ),
    "units that differ": (
        QUESTION_TEMPLATE.format("Ann", "Joe", "Ann", 1, 2, "km", "hours"),
        None,
    ),
    "slots of another kind": (
        QUESTION_TEMPLATE.format("Ann", "Joe", "Ann", "Many", "Few", 3, 4),
        None,
    ),
    "a few words of an item": (" ".join(RIDDLE.split()[:9]), None),
    "part of a short item": ("why do purple owls whistle", None),
    "a common phrase": ("it is", None),
}


@pytest.fixture(scope="module")
def flagged(table):
    texts = [
        (name, f"{generate_prose(1, 50)} {text} {generate_prose(2, 50)}")
        for name, (text, _) in CASES.items()
    ]
    result = flag_contaminated(
        table(texts, "doc_id string, text string"), table(BENCHMARK, ITEMS_SCHEMA)
    )
    assert_scalable_plan(result)
    return {row.doc_id: row for row in result.collect()}


@pytest.mark.parametrize("name", CASES)
def test_flags_expected_benchmark_item(flagged, name):
    item_id = CASES[name][1]
    assert (flagged[name].contaminated, flagged[name].item_id) == (
        item_id is not None,
        item_id,
    )


def test_changed_slots_are_counted(flagged):
    assert (flagged["verbatim"].matched_tokens, flagged["verbatim"].changed_slots) == (
        20,
        0,
    )
    assert flagged["other names, numbers and units"].changed_slots == 9


def test_slot_heavy_windows_match_only_with_consistent_slots(documents, table):
    format_question = "{0} ran {2} km on Monday, {3} km on Tuesday and {4} {5} on Friday. How far did {1} run?".format
    texts = [
        format_question("Tom", "Tom", 6, 4, 9, "km"),
        f"{generate_prose(1, 50)} {format_question('Ann', 'Ann', 6, 4, 9, 'km')} {generate_prose(2, 50)}",
        format_question("Ann", "Joe", 6, 4, 9, "km"),
        format_question("Tom", "Tom", 6, 4, 9, "hours"),
    ]
    benchmark = table(
        [
            (item_id, format_question("Tom", "Tom", 5, 3, 7, "km"))
            for item_id in (1, None)
        ],
        ITEMS_SCHEMA,
    )
    expected = [
        (doc_id, item_id, 20, 20, changed_slots)
        for doc_id, changed_slots in ((0, 3), (1, 5))
        for item_id in (1, None)
    ]
    assert_same_rows(find_matches(documents(texts), benchmark), expected)


@pytest.mark.usefixtures("either_lookup")
def test_item_with_few_words_requires_full_template_match(table):
    items = [
        (1, "add 1 2 3 4 5 6 7 8 9 to 10 11 12 13 14 15"),
        (2, "add 5 km to 3 km"),
        (3, "2 3 5 7 11 13 17 19 23"),
    ]
    partial_item = "add 9 8 7 6 5 4 3 2 1 to 20 21 22 23 24"
    texts = [
        f"{partial_item} 25",
        f"{generate_prose(1, 30)} add 6 miles to 4 miles. {generate_prose(2, 30)}",
        partial_item,
        "4 " * 40,
        items[2][1],
    ]
    matches = find_matches(
        table(enumerate(texts), DOCUMENTS_SCHEMA).coalesce(1),
        table(items, ITEMS_SCHEMA),
    )
    assert_same_rows(matches, [(0, 1, 17, 17, 14), (1, 2, 6, 6, 4), (4, 3, 9, 9, 0)])


def test_excerpt_excludes_numbers_far_from_seed_match(documents, table):
    texts = [f"{RIDDLE} {generate_prose(n, 60)} " + f"{n} " * 30 for n in range(5)] + [
        "7 " * 30
    ]
    doc_excerpts, matches = find_leaks(
        documents(texts),
        table([(1, f"{RIDDLE} 11 12 13 14 15 16 17 18")], ITEMS_SCHEMA),
    )
    assert (doc_excerpts.count(), matches.count()) == (5, 1)


def test_verbatim_windows_match_despite_inconsistent_name(documents, table):
    first, second = (" ".join(generate_words(seed, 24)) for seed in (1, 2))
    texts = [f"Alice {first} Carol {second}", f"Carol {first} Carol {second}"]
    matches = find_matches(
        documents(texts), table([(1, f"Alice {first} Alice {second}")], ITEMS_SCHEMA)
    )
    assert_same_rows(matches, [(0, 1, 50, 49, 0), (1, 1, 50, 50, 2)])


def test_classifies_tokens_by_kind():
    template, _ = build_templates(
        pa.array(["The 3.5km run, by Zoë: two hours", None]),
        pa.array(["the"], pa.large_string()),
    )
    assert template.kinds.tolist() == [
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        NAME,
        NUMBER,
        UNIT,
    ]
    assert template.bounds.tolist() == [0, 8, 8]


def test_second_template_merges_consecutive_capitalized_words_into_one_name():
    texts = pa.array(
        [
            "The cat saw Dr. J. O'Neil, Will and Mary Jane. The End",
            "Of A Very Long Title",
            "",
        ]
    )
    _, template = build_templates(texts, pa.array(["the", "will"], pa.large_string()))
    assert template.kinds.tolist() == [
        OPENER,
        WORD,
        WORD,
        NAME,
        NAME,
        WORD,
        NAME,
        NAME,
        *[WORD] * 5,
    ]
    assert template.bounds.tolist() == [0, 8, 13, 13]


def test_substituted_questions_fully_match_when_reference_regex_matches(
    documents, table
):
    rng = random.Random(5)
    names = [
        "Carl",
        "Rita",
        "Mary Jane",
        "Mr. Lee",
        "Will",
        "Don",
        "Anne-Marie",
        "Dr. J. Smith",
    ]
    questions = [
        "{0} bought {n} apples from {1} and gave {n} of them to {2}. How many apples does {3} have now?",
        "{0} owes {1} {n} dollars and {2} pays for {3}.",
        "When the bell rang, {0} lent {n} books to {1} while {2} was asking {3} for more of them.",
    ]
    name_pattern = "|".join(map(re.escape, names))
    slot_patterns = (
        f"({name_pattern})",
        rf"(?!\1)({name_pattern})",
        rf"(?!\1|\2)({name_pattern})",
        r"\1",
    )
    patterns = [
        re.compile(question.replace("?", "[?]").format(*slot_patterns, n=r"\d+"))
        for question in questions
    ]
    texts = []
    for _ in range(300):
        sampled_names = rng.choices(names, k=4)
        question = rng.choice(questions).format(
            *sampled_names[:3], rng.choice(sampled_names[::3]), n=rng.randrange(10, 99)
        )
        texts.append(f"{generate_prose(1, 12)} {question} {generate_prose(2, 12)}")
    items = [
        (item_id, question.format("Tom", "Anna", "Bob", "Tom", n=5))
        for item_id, question in enumerate(questions)
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(patterns)
        if pattern.search(text)
    ]
    assert 80 < len(expected) < 220
    full_matches = find_matches(documents(texts), table(items, ITEMS_SCHEMA)).filter(
        "matched_tokens = item_tokens"
    )
    actual = set(full_matches.select("doc_id", "item_id").collect())
    # The first question is long enough to match as two internally consistent spans around an insertion.
    assert actual >= set(expected) and [
        item_id for _, item_id in actual - set(expected)
    ] == [0]


def test_leading_common_word_is_slot_only_if_item_uses_it_as_name(documents, table):
    items = [
        (1, "What is the capital of France?"),
        (2, "Will paid 5 euros, so how much has Will lost?"),
    ]
    texts = ["Berlin is the capital of Germany.", "What is the capital of New Zealand?"]
    texts.append("Ann paid 7 euros, so how much has Ann lost?")
    assert_same_rows(
        find_matches(documents(texts), table(items, ITEMS_SCHEMA)).select(
            "doc_id", "item_id"
        ),
        [(1, 1), (2, 2)],
    )


def test_short_items_are_skipped_with_warning_unless_min_length_is_lowered(
    documents, table, caplog
):
    docs = documents(["So it is.", "Is it?", "A zebra!"])
    benchmark = table([(4, "it is"), (7, "zebra")], ITEMS_SCHEMA)
    with caplog.at_level(logging.WARNING):
        assert find_matches(docs, benchmark).count() == 0
    assert "Not searching 2 benchmark item(s)" in caplog.text
    assert_same_rows(
        find_matches(docs, benchmark, MatchRules(shortest_item=1)),
        [(0, 4, 2, 2, 0), (2, 7, 1, 1, 0)],
    )


def test_phrase_shared_by_many_documents_is_aligned_once(documents, table):
    items = [
        (n, " ".join([RIDDLE, "solve", *generate_words(100 + n, 9)])) for n in range(40)
    ]
    docs = documents(
        [
            f"{generate_prose(n, 10 + n)} {RIDDLE} {generate_prose(-n, 10)}"
            for n in range(50)
        ]
        + [items[7][1]]
    )
    benchmark = table(items, ITEMS_SCHEMA)
    doc_excerpts, matches = find_leaks(docs, benchmark)
    assert (doc_excerpts.count(), matches.count()) == (51, 2 * 40)
    expected = [*((n, True, 40, 0, 17, 0) for n in range(50)), (50, True, 40, 7, 27, 0)]
    assert_same_rows(flag_contaminated(docs, benchmark), expected)


def test_returns_all_matching_items_per_document(documents, table):
    matches = find_matches(
        documents([generate_prose(1, 30), f"{QUESTION} {RIDDLE}"]),
        table(BENCHMARK, ITEMS_SCHEMA),
    )
    assert_same_rows(matches, [(1, 1, 20, 20, 0), (1, 2, 17, 17, 0)])


@pytest.mark.usefixtures("either_lookup")
def test_handles_edge_case_rows_and_conflicting_columns(table):
    halves = RIDDLE.split(" when ")
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{halves[0]} when"),
        (20, halves[1]),
        (None, halves[1]),
        (30, "Clean."),
    ]
    contaminated = [
        (None, RIDDLE),
        (30, RIDDLE),
        (30, RIDDLE),
        (31, f"{generate_prose(3, 30_000)} {RIDDLE}"),
    ]
    docs = (
        table(clean + contaminated, DOCUMENTS_SCHEMA)
        .coalesce(1)
        .withColumns({"item_id": lit(9), "hash": lit(8)})
    )
    benchmark = table([(None, RIDDLE), *BENCHMARK, *BENCHMARK], ITEMS_SCHEMA)
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(*row, 9, 8) for row in clean]
    )


def test_handles_empty_tables(documents, table):
    assert (
        flag_contaminated(documents([]), table(BENCHMARK, ITEMS_SCHEMA)).collect() == []
    )
    assert_same_rows(
        flag_contaminated(documents([RIDDLE]), table([], ITEMS_SCHEMA)),
        [(0, False, 0, None, 0, 0)],
    )


def test_benchmark_leaks_query_flags_exactly_the_contaminated_documents(
    spark, data_dir
):
    normalized_text = trim(regexp_replace(lower("text"), r"[^\p{L}]+", " "))
    items = [
        text
        for (text,) in queries.read_corpus_table(spark, data_dir, "benchmark")
        .select(normalized_text)
        .collect()
    ]
    texts = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", normalized_text)
        .collect()
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_same_rows(
        queries.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"),
        expected,
    )
