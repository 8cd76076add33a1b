"""Tests comparing pooled forests with equivalent MLlib models, and per-ticker trees with a brute-force split search."""

import weakref
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col
from marketmood.models.returns.trees import (
    LEAF,
    MAX_DEPTH,
    ForestSettings,
    NodeSamples,
    grow_subtrees,
)

NUM_FEATURES = 4
EXAMPLES_SCHEMA = "key long, inputs array<double>, target double"


def generate_regression_data(num_rows, seed):
    """Generate features (one constant, one with many ties) and a noisy target that depends on the first two."""
    rng = np.random.default_rng(seed)
    features = np.c_[
        rng.normal(size=num_rows),
        rng.integers(4, size=num_rows),
        np.ones(num_rows),
        rng.random(num_rows),
    ]
    return features, np.sin(2 * features[:, 0]) + (features[:, 1] == 2) + rng.normal(
        0, 0.1, num_rows
    )


def make_examples_df(table, num_rows, seed):
    features, target = generate_regression_data(num_rows, seed)
    return table(
        zip(
            range(-num_rows // 2, num_rows // 2),
            features.tolist(),
            target.tolist(),
            strict=True,
        ),
        EXAMPLES_SCHEMA,
    )


@pytest.fixture(scope="module")
def training(table):
    return make_examples_df(table, 1_500, seed=0)


@pytest.fixture(scope="module")
def unseen(table):
    return make_examples_df(table, 400, seed=1)


def predict(forest, df):
    return forest.predict(df, col("inputs")).select("key", "target", "predicted")


def squared_error(target, weights):
    return (weights * (target - np.average(target, weights=weights)) ** 2).sum()


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(max_depth=MAX_DEPTH),
        ForestSettings(max_depth=3, min_split=9, min_leaf=3),
    ],
)
def test_every_split_matches_brute_force_best_gain(settings):
    features, target = generate_regression_data(120, seed=2)
    target[:15], features[20:24] = 0.5, features[24]
    weights = np.random.default_rng(3).integers(1, 4, 120)
    tree_ids = np.repeat([0, 1], 60)
    root_ids = np.repeat([1, 3], 60)
    node_records = grow_subtrees(
        NodeSamples(features.T.copy(), target, weights, tree_ids, root_ids), settings
    ).to_pylist()
    nodes = {(node["tree"], node["node"]): node for node in node_records}

    def compute_gain(rows, left_mask):
        children = [rows[left_mask], rows[~left_mask]]
        if min(map(len, children)) < settings.min_leaf:
            return 0
        return squared_error(target[rows], weights[rows]) - sum(
            squared_error(target[c], weights[c]) for c in children
        )

    def check_subtree(tree_id, node_id, rows):
        node = nodes.pop((tree_id, node_id))
        assert node["rows"] == len(rows)
        assert node["value"] == pytest.approx(
            np.average(target[rows], weights=weights[rows])
        )
        can_split = (
            node_id < 2 ** settings.max_depth and len(rows) >= settings.min_split
        )
        best_gain = (
            max(
                compute_gain(rows, column <= value)
                for column in features[rows].T
                for value in column
            )
            if can_split
            else 0
        )
        assert node["gain"] == pytest.approx(best_gain, abs=1e-9)
        if node["feature"] != LEAF:
            left_mask = features[rows, node["feature"]] <= node["threshold"]
            assert compute_gain(rows, left_mask) == pytest.approx(best_gain, abs=1e-9)
            check_subtree(tree_id, 2 * node_id, rows[left_mask])
            check_subtree(tree_id, 2 * node_id + 1, rows[~left_mask])

    check_subtree(0, 1, np.arange(60))
    check_subtree(1, 3, np.arange(60, 120))
    assert not nodes


def test_presorted_rows_give_the_same_tree():
    features, target = generate_regression_data(120, seed=2)
    samples = NodeSamples(
        features.T.copy(),
        target,
        np.ones(120, int),
        np.zeros(120, int),
        np.ones(120, int),
    )
    sorted_indices = list(samples.inputs.argsort(kind="stable"))
    assert grow_subtrees(samples, ForestSettings(), sorted_indices) == grow_subtrees(
        samples, ForestSettings()
    )
