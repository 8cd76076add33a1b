"""Find connected components of similar documents without materializing every pair in a group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketmood.llm.frames import map_group_batches, run_starts, stored

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PIVOTS = 4
_SMALL_GROUP_BLOCKS = 2
_TILE_KEY = ["group", "row", "column"]
_LINK_SCHEMA = "doc_id long, parent long"
_BATCH_ROWS = 2048
_PARTITION_ROWS = 500_000


def connect_within_groups(
    members: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairPredicate],
    refine_groups: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the connected components formed by linking documents in the same group that satisfy a predicate.

    ``members`` is a materialized DataFrame with ``group``, ``doc_id``, ``size`` and ``load`` (the fraction of a block
    the member occupies). ``make_predicate`` takes a batch with the columns of ``features`` and returns a predicate
    over pairs of its rows. The output format matches ``connected_components``.

    Each group is first split into blocks that share a few pivots, which connects large sets of near-duplicates in
    linear time. Only members outside the group's largest component are then compared with the other blocks, one tile
    (block pair) at a time, so no match is missed. A tile skips connected pairs and emits at most one edge per member.

    The tile count is quadratic in those remaining members, so groups with too many blocks of them are not tiled
    directly. Their members, each with its ``label``, are passed to ``refine_groups``, which returns edges connecting
    all pairs that could still match. The resulting components replace the group; this requires disjoint groups that
    are keyed by a member's id. Without ``refine_groups``, an oversized group is merged into one component, which is
    appropriate when the predicate only generates candidates.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        df = tiles.join(features, "doc_id").repartition(*_TILE_KEY)
        return map_group_batches(
            df,
            _TILE_KEY,
            partial(_link_within_tiles, make_predicate),
            _LINK_SCHEMA,
            _BATCH_ROWS,
        )

    n_rows = members.count()
    members = _partition_by_size(members, n_rows)
    # Use the smallest member as a pivot, since it is the most likely to be contained in all the others.
    sort_keys = [
        col("size"),
        *(xxhash64("doc_id", lit(seed)) for seed in range(_PIVOTS)),
    ]
    pivots = array(*(min_by("doc_id", sort_key) for sort_key in sort_keys))
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), pivots.alias("pivots")
    )
    large_groups = stored(_partition_by_size(group_stats.filter("blocks > 1"), n_rows))
    blocks = _assign_blocks(
        members.join(large_groups, "group", "left").fillna({"blocks": 1})
    )
    components = connected_components(find_edges(blocks), n_rows)
    if large_groups.isEmpty():
        return components
    labeled = members.join(large_groups, "group", "left_semi").join(
        components, "doc_id", "left"
    )
    labeled = stored(
        _partition_by_size(
            labeled.withColumn("label", coalesce("parent", "doc_id")), n_rows
        )
    )
    skewed_groups = stored(
        _plan_group_blocks(labeled)
        .filter(col("loose") > _SMALL_GROUP_BLOCKS)
        .select("group", "largest")
    )
    if not skewed_groups.isEmpty():
        skewed = labeled.join(skewed_groups, "group")
        labeled = labeled.join(skewed_groups, "group", "left_anti")
        if refine_groups is None:
            components = components.union(
                skewed.select(greatest("doc_id", "largest"), least("doc_id", "largest"))
            )
        else:
            subgroups = connected_components(
                refine_groups(skewed), n_rows
            ).withColumnRenamed("parent", "group")
            labeled = labeled.unionByName(
                skewed.drop("group", "largest").join(subgroups, "doc_id")
            )
        labeled = stored(_partition_by_size(labeled, n_rows))
    return connected_components(
        components.unionByName(find_edges(_remaining_tiles(labeled, n_rows))), n_rows
    )


def _plan_group_blocks(members: DataFrame) -> DataFrame:
    """Return each group's ``largest`` component and the block counts inside (``settled``) and outside (``loose``) it."""
    component_loads = members.groupBy("group", "label").agg(F.sum("load").alias("load"))
    return component_loads.groupBy("group").agg(
        max_by("label", struct("load", "label")).alias("largest"),
        ceil(F.max("load")).alias("settled"),
        ceil(F.sum("load") - F.max("load")).alias("loose"),
    )


def _partition_by_size(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce by row count rather than the session default, since edge data is usually much smaller than the corpus."""
    return df.coalesce(1 + n_rows // _PARTITION_ROWS)


def _hash_block_index(n_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id", "group"), col(n_blocks_col))


def _assign_blocks(members: DataFrame) -> DataFrame:
    all_blocks = sequence(lit(0), col("blocks") - 1)
    block_ids = when(array_contains("pivots", col("doc_id")), all_blocks).otherwise(
        array(_hash_block_index("blocks"))
    )
    label = col("doc_id").alias("label")
    return members.select(
        "group",
        explode(block_ids).alias("row"),
        lit(0).alias("column"),
        "doc_id",
        label,
    )


def _remaining_tiles(members: DataFrame, n_rows: int) -> DataFrame:
    """Pair each block outside the largest component with every block in its group, including that component's."""
    in_largest = col("label") == col("largest")
    block_id = when(in_largest, col("loose") + _hash_block_index("settled")).otherwise(
        _hash_block_index("loose")
    )
    partner_blocks = sequence(
        lit(0), col("loose") + when(in_largest, 0).otherwise(col("settled")) - 1
    )
    block_plan = stored(
        _partition_by_size(_plan_group_blocks(members).filter("loose > 0"), n_rows)
    )
    paired = members.join(block_plan, "group").withColumn(
        "partner", explode(partner_blocks)
    )
    tile_cols = least(block_id, "partner").alias("row"), greatest(
        block_id, "partner"
    ).alias("column")
    return paired.select("group", *tile_cols, "doc_id", "label")


def _link_within_tiles(
    make_predicate: Callable[[pa.RecordBatch], PairPredicate], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Link each label to the smallest in its component. Comparisons are vectorized across tiles by row distance."""
    is_match = make_predicate(batch)
    labels, nodes = np.unique(batch["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    tile_offsets = np.append(
        run_starts(*(batch[key].to_numpy() for key in _TILE_KEY)), len(batch)
    )
    tile_end = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
    rows = np.arange(len(batch))
    for distance in range(1, np.diff(tile_offsets).max()):
        rows = rows[rows + distance < tile_end[rows]]
        candidates = rows[roots[nodes[rows]] != roots[nodes[rows + distance]]]
        if len(candidates):
            matches = candidates[is_match(candidates, candidates + distance)]
            _union_roots(roots, nodes[matches], nodes[matches + distance])
    return _links_to_roots(labels, roots)


def _links_to_roots(labels: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    has_parent = roots != np.arange(len(labels))
    return pa.record_batch(
        {"doc_id": labels[has_parent], "parent": labels[roots[has_parent]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def connected_components(edges: DataFrame, n_edges: int) -> DataFrame:
    """Map each document to the smallest id in its connected component. The root maps to itself.

    Each edge points from a ``doc_id`` to a smaller ``parent``; ``n_edges`` is an estimate used for partitioning. Each
    iteration first runs union-find within each partition. A document's edge to its smallest parent is then redirected
    to the grandparent (pointer jumping) and its other edges move up to the parents, so even a chain converges in a
    logarithmic number of iterations.
    """
    while True:
        edges = stored(
            edges.repartition(1 + n_edges // _PARTITION_ROWS).mapInArrow(
                _merge_links, _LINK_SCHEMA
            )
        )
        by_node = edges.selectExpr(
            "stack(2, doc_id, parent, parent, NULL) AS (doc_id, above)"
        ).groupBy("doc_id")
        # Converged when no document has two parents, or both a parent and a child.
        is_converged = expr(
            "count(above) = 0 OR (count(above) = count(*) AND min(above) = max(above)) AS final"
        )
        min_parents = stored(
            _partition_by_size(
                by_node.agg(F.min("above").alias("best"), is_converged), n_edges
            )
        )
        if min_parents.filter("NOT final").isEmpty():
            return min_parents.selectExpr("doc_id", "coalesce(best, doc_id) AS parent")
        grandparents = min_parents.selectExpr("doc_id AS parent", "best AS above")
        endpoints = "IF(parent = best, doc_id, best), coalesce(above, parent)"
        joined = edges.join(min_parents, "doc_id").join(grandparents, "parent", "left")
        edges = joined.selectExpr(
            f"greatest({endpoints}) AS doc_id", f"least({endpoints}) AS parent"
        )


def _merge_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        labels, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = np.arange(len(labels))
        _union_roots(roots, left, right)
        yield _links_to_roots(labels, roots)
