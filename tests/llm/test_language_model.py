"""Test the interpolated n-gram model against a reference that uses exact counts and EM."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketmood.llm import queries
from marketmood.llm.language_model import fit_mixture_weights, score_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, split_words

START, END = " start", " end"


def generate_markov_text(seed):
    """Generate text from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    words = [seed % 7, seed % 5]
    for _ in range(rng.randrange(20, 80)):
        words.append(
            (3 * words[-2] + words[-1] + 1) % 11
            if rng.random() < 0.7
            else rng.randrange(11)
        )
    return " ".join(f"w{word}" for word in words)


def extract_ngram_events(text):
    tokens = [START, START, *split_words(text, lower=True), END]
    return [([(), (v,), (u, v)], w) for u, v, w in zip(tokens, tokens[1:], tokens[2:])]


def count(texts):
    ngrams = Counter(
        (context, w)
        for text in texts
        for contexts, w in extract_ngram_events(text)
        for context in contexts
    )
    return ngrams + Counter(context for context, _ in ngrams.elements())


def reference_scores(train_texts, texts):
    counts = count(train_texts)
    uniform_prob = 1 / (
        len({w for text in train_texts for _, w in extract_ngram_events(text)}) + 1
    )

    def estimate_components(contexts, w, excluded_counts):
        context_totals = [
            (context, counts[context] - excluded_counts[context])
            for context in contexts
        ]
        context_totals = [
            (context, total) for context, total in context_totals if total
        ]
        bucket = len(context_totals), context_totals[-1][1].bit_length()
        return bucket, [
            uniform_prob,
            *(
                (counts[context, w] - excluded_counts[context, w]) / total
                for context, total in context_totals
            ),
        ]

    held_out_probs = defaultdict(list)
    for text in train_texts:
        doc_counts = count([text])
        for bucket, probs in (
            estimate_components(*event, doc_counts)
            for event in extract_ngram_events(text)
        ):
            held_out_probs[bucket].append(probs)
    weights = {
        bucket: fit_mixture_weights(np.transpose(rows), np.ones(len(rows)))
        for bucket, rows in held_out_probs.items()
    }

    def interpolate(bucket, probs):
        nearest = min(
            (abs(size - bucket[1]), size)
            for length, size in weights
            if length == bucket[0]
        )[1]
        return weights[bucket[0], nearest] @ probs

    return [
        sum(
            math.log10(interpolate(*estimate_components(*event, Counter())))
            for event in extract_ngram_events(text)
        )
        for text in texts
    ]


def test_em_recovers_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    frequencies = 1e6 * np.array([0.25, 0.75]) @ components
    assert fit_mixture_weights(components, frequencies) == pytest.approx(
        [0.25, 0.75], abs=1e-4
    )


def test_counts_and_base_scores_on_edge_case_texts(documents):
    texts = [*EDGE_CASE_TEXTS, "One TWO one É é"]
    words = [[*split_words(text, lower=True), END] for text in texts]
    counts = Counter(
        word
        for doc_id, doc_words in enumerate(words)
        if doc_id % 2
        for word in doc_words
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            doc_id % 2 == 0,
            len(doc_words),
            sum(word in counts for word in doc_words),
            total,
        )
        + (
            math.fsum(
                math.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for word in doc_words
            ),
        )
        for doc_id, doc_words in enumerate(words)
    ]
    result = score_documents(documents(texts), col("doc_id") % 2 == 0)
    assert_same_rows(result.drop("score", "perplexity"), expected, tolerance=1e-6)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 3000, "fan_out": 3}],
    ids=["one level", "teams of blocks"],
)
def test_scores_match_reference(documents, sizes):
    texts = [generate_markov_text(seed) for seed in range(150)] + [
        "",
        "w1 w9 w9",
        "novel w1 w2",
    ]
    rows = (
        score_documents(documents(texts), col("doc_id") % 5 == 1, **sizes)
        .orderBy("doc_id")
        .collect()
    )
    expected = reference_scores(
        [text for doc_id, text in enumerate(texts) if doc_id % 5 != 1], texts
    )
    assert [row.score for row in rows] == pytest.approx(expected, rel=0.02)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


def test_handles_null_and_duplicate_ids_and_column_collisions(table):
    df = table(
        [(None, "a"), (2, "a b"), (2, "a b"), (1, "c")], DOCUMENTS_SCHEMA
    ).withColumn("score", lit("own"))
    scored = score_documents(df, col("doc_id") == 1, order=2)
    result = scored.select("doc_id", "held_out", "n_known", "train_tokens")
    assert_same_rows(
        result,
        [(None, False, 2, 8), (2, False, 3, 8), (2, False, 3, 8), (1, True, 1, 8)],
    )


def test_handles_empty_training_set_and_empty_input(documents):
    [row] = score_documents(documents(["a b"]), lit(True), order=2).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (
        3,
        0,
        0,
        0,
        0,
    )
    assert score_documents(documents([]), lit(False), order=2).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out = queries.language_model_scores(spark, data_dir).filter("held_out")
    [(base_score, model_score)] = held_out.agg(
        F.sum("base_score"), F.sum("score")
    ).collect()
    assert base_score < model_score < 0
