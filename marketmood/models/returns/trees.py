"""Forest settings, and regression trees over one ticker's rows inside a task, where MLlib cannot run.

A tree is a set of rows in a node table. The root is node 1 and the children of node ``n`` are ``2n`` and ``2n + 1``.
A row goes left if its input number ``feature`` is at most ``threshold``. ``value`` is the node's mean target,
``rows`` counts its distinct training rows and ``gain`` is the squared error that its split removes.
"""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketmood.operators.splits import SEED

ROOT = 1
LEAF = -1
# Forests round their targets to this many steps per unit, so that sums are exact in any order.
TARGET_GRID = 2.0**24
# A tree of this depth has under 2**21 nodes, however many rows it is fitted on.
MAX_DEPTH = 20
# Small trees are best grown side by side until they have about this many rows together.
BATCH_ROWS = 32_768

_DONE, _LEFT, _RIGHT = 0, 1, 2


@dataclass(frozen=True)
class ForestSettings:
    """A bootstrap forest on squared error that considers every input at every split.

    ``bins`` is the number of quantile ranges between which MLlib looks for splits; the cost of a fit grows with it.
    """

    trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    seed: int = SEED
    bins: int = 32

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.min_leaf < 1
            or self.min_split < 2
            or not 1 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(f"Invalid forest settings: {self}")

    def may_split(self, node: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Whether nodes with these numbers and row counts are shallow and large enough to split."""
        return (node < 2**self.max_depth) & (
            rows >= max(self.min_split, 2 * self.min_leaf)
        )


class NodeSamples(NamedTuple):
    """Weighted rows, each assigned to a ``node`` of a ``tree``. ``inputs`` has one array row per input.

    The rows of one node must be adjacent.
    """

    inputs: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    tree: np.ndarray
    node: np.ndarray


def grow_subtrees(
    sample: NodeSamples,
    settings: ForestSettings,
    orders: list[np.ndarray] | None = None,
) -> pa.Table:
    """Grow the whole subtree under each node of the sample, all nodes of a level at once.

    ``members`` lists the rows node by node, and each line of ``orders`` lists them node by node sorted by one
    input. The inputs are sorted only once, as moving rows to the children does not disturb their order.
    A caller that knows the first ``orders`` saves that sort too.
    """
    inputs, target = sample.inputs, sample.target
    starts = np.flatnonzero(
        np.r_[True, (np.diff(sample.tree) != 0) | (np.diff(sample.node) != 0)]
    )
    sizes = np.diff(np.r_[starts, len(target)])
    trees = sample.tree[starts].astype(np.int32)
    nodes = sample.node[starts].astype(np.int32)
    if orders is None:
        parts = zip(starts, np.split(inputs, starts[1:], axis=1), strict=True)
        orders = list(
            np.hstack([start + part.argsort(kind="stable") for start, part in parts])
        )
    members = np.arange(len(target))
    side = np.full(len(target), _LEFT, np.int8)
    # As one complex number, a row's weight and weighted residual are gathered and added up in a single pass.
    weight_and_residual = sample.weight.astype(np.complex128)

    levels = []
    while len(nodes):
        starts = np.cumsum(sizes) - sizes
        targets = target[members]
        weights = sample.weight[members]
        low = np.minimum.reduceat(targets, starts)
        high = np.maximum.reduceat(targets, starts)
        mass = np.add.reduceat(weights, starts, dtype=np.float64)
        value = np.clip(np.add.reduceat(weights * targets, starts) / mass, low, high)
        weight_and_residual.imag[members] = weights * (targets - value.repeat(sizes))

        feature = np.full(len(nodes), LEAF, np.int32)
        threshold, gain = np.zeros((2, len(nodes)))
        tried = (low < high) & settings.may_split(nodes, sizes)
        if tried.any():
            side[members[~tried.repeat(sizes)]] = _DONE
            if levels or not tried.all():
                for place, order in enumerate(orders):
                    orders[place] = _partition_by_side(order, side)
            best = _find_best_splits(
                inputs,
                orders,
                weight_and_residual,
                sizes[tried],
                mass[tried],
                settings.min_leaf,
            )
            feature[tried], threshold[tried], gain[tried] = best
        columns = {
            "feature": feature,
            "threshold": threshold,
            "value": value,
            "rows": sizes,
            "gain": gain,
        }
        levels.append(pa.table({"tree": trees, "node": nodes, **columns}))

        split = feature != LEAF
        goes_right = inputs[feature.repeat(sizes), members] > threshold.repeat(sizes)
        side[members] = np.where(
            split.repeat(sizes), np.where(goes_right, _RIGHT, _LEFT), _DONE
        )
        members = _partition_by_side(members, side)
        right_sizes = np.add.reduceat(goes_right, starts, dtype=np.int64)[split]
        sizes = np.r_[sizes[split] - right_sizes, right_sizes]
        trees = np.tile(trees[split], 2)
        nodes = np.r_[2 * nodes[split], 2 * nodes[split] + 1]
    return pa.concat_tables(levels).combine_chunks()


def _partition_by_side(order: np.ndarray, side: np.ndarray) -> np.ndarray:
    """The rows of all left children, then those of all right children."""
    sides = side[order]
    return order[
        np.concatenate([(sides == _LEFT).nonzero()[0], (sides == _RIGHT).nonzero()[0]])
    ]


def _find_best_splits(
    inputs: np.ndarray,
    orders: list[np.ndarray],
    weight_and_residual: np.ndarray,
    sizes: np.ndarray,
    mass: np.ndarray,
    min_leaf: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's best feature, threshold and gain.

    A node's residuals add up to 0, so one running sum over all nodes gives every left side's total ``s``, and a
    cut removes a squared error of ``s**2 * mass / (left mass * right mass)``.
    """
    starts = np.cumsum(sizes) - sizes
    left_rows = np.arange(sizes.sum()) - starts.repeat(sizes) + 1
    allowed = (left_rows >= min_leaf) & (sizes.repeat(sizes) - left_rows >= min_leaf)
    mass_before = (np.cumsum(mass) - mass).repeat(sizes)
    # The extra 1 keeps the divisor positive behind a node's last row, where no cut is allowed anyway.
    mass_through = np.cumsum(mass).repeat(sizes) + ~allowed

    best = np.zeros(len(allowed))
    scores = np.empty((len(inputs), len(allowed)))
    for column, order, score in zip(inputs, orders, scores, strict=True):
        values = column[order]
        is_cut = np.append(values[:-1] != values[1:], False)
        # Picking out the cuts only pays where most neighbours are equal.
        few = 2 * np.count_nonzero(is_cut) < len(is_cut)
        cuts = is_cut.nonzero()[0] if few else slice(None)
        running = weight_and_residual.take(order)
        running = np.cumsum(running, out=running)[cuts]
        balance = running.real - mass_before[cuts]
        balance *= mass_through[cuts] - running.real
        if few:
            score.fill(0)
            score[cuts] = running.imag**2 / balance
        else:
            np.multiply(running.imag, is_cut, out=score)
            score *= score
            score /= balance
        np.maximum(best, score, out=best)

    usable = best * allowed
    node_best = np.maximum.reduceat(usable, starts)
    winners = np.flatnonzero(usable == node_best.repeat(sizes))
    cut = winners[np.searchsorted(winners, starts)]
    feature = scores[:, cut].argmax(axis=0)
    neighbours = np.array([order[cut + [[0], [1]]] for order in orders])[
        feature, :, np.arange(len(cut))
    ]
    below, above = inputs[feature, neighbours.T].astype(np.float64)
    middle = below / 2 + above / 2
    return (
        np.where(node_best > 0, feature, LEAF),
        np.where(middle < above, middle, below),
        node_best * mass,
    )


def build_tree_arrays(nodes: pa.Table) -> SimpleNamespace:
    """Lay whole trees out as arrays for :func:`walk`. A leaf is its own left child and sends every row there."""
    columns = {
        name: nodes[name].to_numpy()
        for name in ("tree", "node", "feature", "threshold", "value", "rows")
    }
    keys = columns["tree"].astype(np.int64) << 32 | columns["node"]
    order = keys.argsort()
    linked = SimpleNamespace(
        **{name: column[order] for name, column in columns.items()}
    )
    keys = keys[order]
    is_leaf = linked.feature == LEAF
    linked.left = np.where(
        is_leaf, np.arange(len(keys)), np.searchsorted(keys, keys + linked.node)
    ).astype(np.int32)
    linked.threshold[is_leaf] = np.inf
    linked.roots = np.flatnonzero(linked.node == ROOT)
    return linked


def find_leaves(linked: SimpleNamespace, rows: np.ndarray) -> np.ndarray:
    """The leaves that the rows reach, with one line per tree."""
    at = linked.roots[:, None]
    row_numbers = np.arange(len(rows))
    while True:
        below = linked.left[at] + (
            rows[row_numbers, linked.feature[at]] > linked.threshold[at]
        )
        if np.array_equal(below, at):
            return at
        at = below
