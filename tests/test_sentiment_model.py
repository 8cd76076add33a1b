"""Tests for the sentiment classifier: numerical correctness, training and persistence."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from marketmood.models.sentiment import network
from marketmood.models.sentiment.model import SentimentModel
from marketmood.schemas import LABELS
from marketmood.sources.files import exists
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    get_physical_plan,
    inject_crash_once,
)

CORPUS_SCHEMA = "corpus string, text_id long, label string, processed_text string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.Weights(
        rng.normal(size=(7, 4)), rng.normal(size=(5, 5)), rng.normal(size=(3, 6))
    )
    token_ids = np.array([[2, 3, 3, 0], [6, 0, 0, 0], [1, 2, 6, 3]])
    labels = np.array([0, 2, 1])

    def compute_loss():
        pooled = network.mean_embedding(weights.embeddings, token_ids)
        return -np.log(
            network.classify(pooled, weights.hidden, weights.output)[range(3), labels]
        ).mean()

    embedding_rows, gradients = network.compute_gradients(
        weights, token_ids, labels, kept=np.ones((3, 5))
    )
    for matrix, row_indices, gradient in zip(
        weights, (embedding_rows, range(5), range(3)), gradients, strict=True
    ):
        for (row, column), analytic_gradient in np.ndenumerate(gradient):
            loss_before = compute_loss()
            matrix[row_indices[row], column] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                analytic_gradient, abs=1e-4
            )


@pytest.mark.usefixtures("either_lookup")
def test_scoring_matches_numpy_reference(spark, table, odd_dir):
    model = SentimentModel.load(spark, odd_dir)
    embeddings = {
        token: np.array(embedding) for token, embedding in model.words.collect()
    }

    def compute_expected_row(text):
        tokens = (text.split(" ") + ["<PAD>"] * 100)[:100]
        pooled = np.mean(
            [embeddings.get(token, embeddings["<OOV>"]) for token in tokens], axis=0
        )
        exp_logits = np.exp(
            model.output @ np.r_[np.maximum(model.hidden @ np.r_[pooled, 1], 0), 1]
        )
        return (
            text,
            LABELS[exp_logits.argmax()],
            *(exp_logits / exp_logits.sum()).tolist(),
        )

    texts = [
        "profit",
        "unheard of",
        "café loss café «",
        "slump " * 100 + "surge",
        "profit",
    ]
    scored_df = model.score(table([(text,) for text in texts], "processed_text string"))
    assert_same_rows(scored_df, map(compute_expected_row, texts), tolerance=1e-12)


def test_common_words_in_large_vocabulary_are_scored_without_shuffle(
    spark, table, odd_dir, set_broadcast_budget
):
    set_broadcast_budget(0)
    texts_df = table([("profit loss unheard",)] * 50, "processed_text string")
    assert "Exchange" not in get_physical_plan(
        SentimentModel.load(spark, odd_dir).score(texts_df)
    )


@pytest.mark.parametrize("common_words", [0, 2])
def test_rare_word_join_matches_broadcast_lookup(
    spark, table, odd_dir, set_broadcast_budget, monkeypatch, common_words
):
    texts = [
        "profit unheard " * 9 + "loss loss",
        "café <PAD> <OOV> of",
        "slump " * 100 + "surge",
        "loss",
        "",
        None,
    ]
    texts_df = table([(text,) for text in texts * 2], "processed_text string")
    expected = SentimentModel.load(spark, odd_dir).score(texts_df).collect()
    set_broadcast_budget(0)
    monkeypatch.setattr("marketmood.models.sentiment.model.HOT_KEYS", common_words)
    assert_same_rows(
        SentimentModel.load(spark, odd_dir).score(texts_df), expected, tolerance=1e-12
    )


def test_scoring_uses_single_python_udf_without_shuffle(spark, table, odd_dir):
    plan = get_physical_plan(
        SentimentModel.load(spark, odd_dir).score(
            table([("profit",)], "processed_text string")
        )
    )
    assert plan.count("class_probabilities(") == 1 and "Exchange" not in plan


def test_loaded_model_can_overwrite_its_source_files(spark, odd_dir, tmp_path):
    original = SentimentModel.load(spark, odd_dir)
    original.save(str(tmp_path))
    SentimentModel.load(spark, str(tmp_path)).save(str(tmp_path))
    reloaded = SentimentModel.load(spark, str(tmp_path))
    assert_same_rows(reloaded.words, original.words)
    assert np.array_equal(reloaded.hidden, original.hidden) and np.array_equal(
        reloaded.output, original.output
    )


def test_interrupted_save_preserves_previous_model(
    spark, odd_dir, tmp_path, monkeypatch
):
    original = SentimentModel.load(spark, odd_dir)
    original.save(str(tmp_path))
    inject_crash_once(monkeypatch, DataFrameWriter, "parquet", after=True)
    with pytest.raises(SimulatedCrash):
        SentimentModel(original.words.limit(3), -original.hidden, original.output).save(
            str(tmp_path)
        )
    assert_same_rows(SentimentModel.load(spark, str(tmp_path)).words, original.words)
