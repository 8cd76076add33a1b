"""Test the weakly supervised quality classifier and evaluate it on held-out labels."""

import math
import re
import string
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from marketmood.llm import queries
from marketmood.llm.quality import QualityClassifier
from marketmood.llm.quality_signals import (
    LABELING_FUNCTIONS,
    Signals,
    dropout_rates,
    word_hashes,
)
from marketmood.llm.weak_labels import (
    ABSTAIN,
    FAULTY,
    SOUND,
    Features,
    LabelModel,
    fit_scorer,
)
from tests.helpers import assert_same_rows, get_data_folder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_prose,
    split_words,
)


def generate_low_quality_text(seed):
    """Generate one of four types of synthetic low-quality text."""
    words = generate_prose(seed, 80).split()
    variants = [
        "### ".join(words),
        "!! ".join(words[:20] * 4).upper(),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(word for word in words[:8] for _ in range(10)),
    ]
    return variants[seed % 4]


def reference_metrics(text):
    words = split_words(text)
    normalized = [word.strip(string.punctuation).lower() for word in words]
    n_words = max(len(words), 1)
    symbol_flags = [bool(re.search(r"[#|$]", word)) for word in words]
    lowercase_flags = [bool(re.search("[a-zé]", word)) for word in words]
    repeat_flags = [i > 0 and word == words[i - 1] for i, word in enumerate(words)]
    noise_flags = [
        has_symbol or is_repeat or "!" in word
        for word, has_symbol, is_repeat in zip(
            words, symbol_flags, repeat_flags, strict=True
        )
    ]
    trigrams = list(zip(normalized, normalized[1:], normalized[2:], strict=False))
    sentences = re.findall(r".*?(?:[.?!](?= |$)|$)", " ".join(words))
    return {
        "ill_formed": sum(
            is_noisy or not has_lowercase
            for is_noisy, has_lowercase in zip(
                noise_flags, lowercase_flags, strict=True
            )
        )
        / n_words,
        "symbols": sum(symbol_flags) / n_words,
        "shouting": sum(word.isupper() for word in words) / n_words,
        "stutters": sum(repeat_flags) / n_words,
        "echoes": sum(trigrams.count(trigram) > 1 for trigram in trigrams) / n_words,
        "content_words": sum(
            word != "the" or is_noisy
            for word, is_noisy in zip(normalized, noise_flags, strict=True)
        )
        / n_words,
        "sentence_length": len(words) / (1 + sum(word[-1] in ".?" for word in words)),
        "insults": normalized.count("clown"),
        "taunts": (
            sum(
                sentence.endswith("!") and "you" in sentence.lower()
                for sentence in sentences
            )
            if "you" in normalized
            else math.nan
        ),
        "learned_cues": normalized.count("snarf"),
    }


def test_votes_posteriors_and_word_scores_match_reference():
    # The insults are synthetic test data.
    rng, vocabulary = (
        Random(0),
        'the The, the! café sea sky. why? LOUD 42 #tag | you You! "clown" snarf. go!'.split(),
    )
    texts = [
        None,
        "",
        *(
            " ".join(rng.choices(rng.sample(vocabulary, 6), k=rng.randrange(60)))
            for _ in range(300)
        ),
    ]
    signals = Signals(
        pa.array(texts), *(word_hashes([word]) for word in ("the", "clown", "snarf"))
    )
    for labeling_functions in LABELING_FUNCTIONS.values():
        votes = np.transpose(
            [
                labeling_function.vote(signals)
                for labeling_function in labeling_functions
            ]
        )
        model = LabelModel.fit(
            votes, unknown_labels := np.full(len(texts), ABSTAIN), np.ones(len(texts))
        )
        for text, doc_votes, posterior in zip(
            texts, votes, model.posterior(votes, unknown_labels), strict=True
        ):
            joint_probs = list(model.shares)
            for (metric, low, high, min_words), vote, vote_probs in zip(
                labeling_functions, doc_votes, model.habits, strict=True
            ):
                value = reference_metrics(text)[metric.__name__]
                should_vote = len(split_words(text)) >= min_words and (
                    value < low or value >= high
                )
                assert vote == (value >= high if should_vote else ABSTAIN)
                joint_probs = (
                    joint_probs
                    if vote == ABSTAIN
                    else [
                        joint_probs[label] * vote_probs[label][vote] for label in (0, 1)
                    ]
                )
            assert posterior == pytest.approx(joint_probs[FAULTY] / sum(joint_probs))

    uniform_word_weights = np.where(dropout_rates() > 0, 0.1, 0.0)
    distinct_word_counts = [
        len({word.strip(string.punctuation).lower() for word in split_words(text)})
        for text in texts
    ]
    expected = [1 / (1 + math.exp(-count / 10)) for count in distinct_word_counts]
    assert signals.features().probabilities(uniform_word_weights) == pytest.approx(
        expected
    )


def test_em_recovers_simulated_labeling_function_accuracies():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    is_faulty = rng.random((40_000, 1)) < 0.3
    votes = np.where(is_faulty == (rng.random((40_000, 5)) < accuracies), FAULTY, SOUND)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    patterns, frequencies = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.full(len(patterns), ABSTAIN), frequencies)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.shares[1] == pytest.approx(0.3, abs=0.015)


def test_dropout_learns_rare_feature_that_always_cooccurs_with_common_feature():
    bias, common, rare = range(3)
    rows = [[bias]] * 400 + [[bias, common]] * 50 + [[bias, common, rare]] * 20
    offsets = np.cumsum([0, *map(len, rows)])
    features = Features(np.concatenate(rows), np.ones(offsets[-1]), offsets)
    targets = np.array([common in row for row in rows], float)

    def compute_rare_feature_logit(dropout_rate):
        weights = fit_scorer(
            features,
            targets,
            np.ones(len(rows)),
            np.array([0, dropout_rate, dropout_rate]),
        )
        return weights[bias] + weights[rare]

    assert compute_rare_feature_logit(0) < 0 < compute_rare_feature_logit(0.5)


def test_training_visits_every_row_in_every_epoch():
    n_rows = 20_000
    visit_counts = np.zeros(n_rows, int)

    class SparseFeaturesSpy(Features):
        def take(self, rows):
            np.add.at(visit_counts, rows, 1)
            return super().take(rows)

    features = SparseFeaturesSpy(
        np.zeros(n_rows, int), np.ones(n_rows), np.arange(n_rows + 1)
    )
    targets = (np.arange(n_rows) < 1000).astype(float)
    sample_weights = 1 + 24 * targets
    weights = fit_scorer(features, targets, sample_weights, np.zeros(1))
    assert visit_counts.min() == 2
    assert features.probabilities(weights)[0] == pytest.approx(
        np.average(targets, weights=sample_weights), abs=0.05
    )
    visit_counts[:] = 0
    fit_scorer(features, targets, sample_weights, np.zeros(1), passes=5)
    assert visit_counts.min() == 5
    visit_counts[:] = 0
    fit_scorer(features, targets, sample_weights, np.zeros(1), passes=1, least_visits=0)
    assert visit_counts.min() == 1


def test_weak_labels_are_used_when_hand_labels_could_fill_sample(documents, table):
    # The insult is synthetic and appears in no hand-labelled document.
    abusive_texts = [
        f"{generate_prose(n, 20)} You stupid idiot. {generate_prose(-n, 20)}"
        for n in range(1000, 1301)
    ]
    hand_labels = table([(n, False) for n in range(1200)], "doc_id long, abuse boolean")
    train_df = documents(
        [generate_prose(n, 40) for n in range(2000, 3200)] + abusive_texts[1:]
    )
    classifier = QualityClassifier.fit(train_df, hand_labels, sample_documents=1200)
    assert [
        row.doc_id
        for row in classifier.select(
            documents([generate_prose(5000, 40), abusive_texts[0]])
        ).collect()
    ] == [0]


def test_classifier_filters_unseen_low_quality_and_abusive_documents(documents, table):
    def generate_corpus(base_seed):
        # The insults are synthetic; "snarf" can only be learned from the hand labels.
        return (
            [generate_prose(base_seed + n, 20 + n) for n in range(200)]
            + [generate_low_quality_text(base_seed + n) for n in range(200, 240)]
            + [
                f"{generate_prose(base_seed + n, 40)} You stupid idiot. {generate_prose(-base_seed - n, 40)}"
                for n in range(240, 255)
            ]
            + [
                f"{generate_prose(base_seed + n, 40)} Such a snarf. {generate_prose(-base_seed - n, 40)}"
                for n in range(255, 270)
            ]
        )

    hand_labels = table(
        [(n, n >= 255) for n in (*range(50), *range(255, 270))],
        "doc_id long, abuse boolean",
    )
    classifier = QualityClassifier.fit(
        documents(generate_corpus(0)), hand_labels, sample_documents=250
    )
    result = classifier.select(
        documents([*generate_corpus(1000), generate_prose(5000, 20_000)])
    )
    assert sorted(row.doc_id for row in result.collect()) == [*range(200), 270]


def test_handles_edge_case_rows_and_column_collisions(table):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(1, 50)),
        (20, generate_prose(2, 50)),
        (20, generate_prose(2, 50)),
    ]
    df = table(rows, DOCUMENTS_SCHEMA).withColumns(
        {"keep": lit("own"), "row": lit(1), "document": lit(2)}
    )
    hand_labels = table(
        [(20, None), (20, False), (None, True)], "doc_id long, abuse boolean"
    )
    classifier = QualityClassifier.fit(df, hand_labels)
    scored = classifier.score(df)
    assert scored.columns.count("keep") == 1 and scored.count() == len(rows)
    assert_same_rows(
        scored.where("NOT keep").select("doc_id", "quality_score"),
        [(0, 0.0), (1, 0.0), (2, 0.0)],
    )
    assert_same_rows(classifier.select(df), [(*row, "own", 1, 2) for row in rows[3:]])


def test_handles_empty_input(documents):
    classifier = QualityClassifier.fit(documents([]))
    assert classifier.score(documents([])).collect() == []
    assert classifier.select(documents(["anything", ""])).count() == 1


def test_document_quality_query_meets_accuracy_target_on_held_out_labels(
    spark, data_dir
):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scored = queries.document_quality(spark, data_dir).join(labels, "doc_id").toPandas()
    assert ((scored.junk_score > 0.5) == (scored.quality == 0)).mean() >= 0.98
    assert scored.keep[(scored.quality == 1) & (scored.toxic == 0)].mean() >= 0.98


def test_detects_abuse_on_held_out_labels(spark):
    folder = get_data_folder("sf0.1")
    documents, labels = (
        queries.read_corpus_table(spark, folder, name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    classifier = QualityClassifier.fit(
        documents, labels.where(~is_held_out).selectExpr("doc_id", "toxic = 1 AS abuse")
    )
    held_out_scores = classifier.score(
        documents.join(labels.where(is_held_out & (col("quality") == 1)), "doc_id")
    )
    flag_rates = dict(
        held_out_scores.groupBy("toxic")
        .agg(expr("avg(int(abuse_score > 0.5))"))
        .collect()
    )
    assert flag_rates[1] >= 0.85 and flag_rates[0] <= 0.01
