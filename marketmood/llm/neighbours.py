"""Approximate nearest neighbour search with shifted Hilbert curves (Liao, Lopez and Leutenegger 2001).

Candidates are range-partitioned and sorted along several curves, together with a few probes per query: its own
position and positions just across the nearest grid boundaries. Each query is compared with the candidates in a window
around each probe, and the results are merged and ranked by exact inner product. A task processes one block of a curve,
so a candidate is shuffled once per curve regardless of the number of probes.

The windows are tuned on brute-force ground truth for a bounded sample of queries, choosing the cheapest probe count
and window radius that meet the target recall. For clustered vectors this scans a small fraction of the table. For
unstructured vectors no ordering helps much, and the cost remains a substantial fraction of a full scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode,
    spark_partition_id,
    struct,
    xxhash64,
)

from marketmood.llm.block_search import (
    SEARCH_RESULT_SCHEMA,
    ProbeWindows,
    merge_finds,
    to_padded_matrix,
    search_full_block,
    search_windows,
)
from marketmood.llm.frames import map_group_batches, lengths_to_offsets, stored
from marketmood.llm.hilbert import AXES, HilbertCurves
from marketmood.operators.lookup import join_lookup, estimate_size_bytes
from marketmood.workspace import small_table

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_KEY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters: number of curves, maximum probes per curve, target recall and per-task size limits.

    The grids are fitted on ``fit_vectors`` vectors and the windows are tuned on ``sample_queries`` queries. A task
    compares one block of ``block_size`` candidates with up to about ``lane_size`` queries, in pages of ``page_size``.
    """

    curves: int = 8
    probes: int = 32
    recall: float = 0.96
    fit_vectors: int = 4096
    sample_queries: int = 256
    page_size: int = 32
    block_size: int = 8192
    lane_size: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.probes <= 1 << AXES:
            raise ValueError(
                f"The number of probes must lie between 1 and {1 << AXES}."
            )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, as query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id are dropped, as are vectors that are null, empty or zero, or contain a
    null or non-finite component. Shorter vectors are zero-padded, and duplicate ids keep the lexicographically
    greatest embedding. If either input is empty, no rows are returned.
    """
    candidates = stored(_prepare_vectors(vectors))
    queries = stored(_prepare_vectors(queries))
    [(size, max_norm, width)] = candidates.agg(
        count("*"), F.max("norm"), F.max(F.size("embedding"))
    ).collect()
    [(query_width,)] = queries.agg(F.max(F.size("embedding"))).collect()
    if not size or not query_width:
        return small_table(vectors.sparkSession, [], _RESULT_SCHEMA)
    width = max(width, query_width)

    sample = to_padded_matrix(
        _sample_by_hash(candidates, settings.fit_vectors)["embedding"], width
    )
    curves = HilbertCurves.fit(sample, max_norm, settings.curves, settings.seed)
    entries = _compute_curve_keys(candidates, curves, width).unionByName(
        _compute_curve_keys(queries, curves, width, settings.probes)
    )
    places = _places(entries, size)
    ground_truth = stored(
        _search_exact(
            candidates, _sample_by_hash(queries, settings.sample_queries), k, width
        )
    )
    windows = _measure_windows(ground_truth, places, settings)

    query_blocks, candidate_blocks = _assign_search_tasks(
        places, windows, size, settings
    )
    query_blocks = query_blocks.join(queries, "vec_id")
    candidate_blocks = candidate_blocks.join(candidates, "vec_id")
    task_keys = ["block", "lane"]
    cogrouped = (
        query_blocks.toDF(*query_blocks.columns)
        .groupBy(task_keys)
        .cogroup(candidate_blocks.toDF(*candidate_blocks.columns).groupBy(task_keys))
    )
    return _rank_top_k(
        cogrouped.applyInArrow(
            partial(search_windows, k, width, windows), SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, part) -> total + double(part) * double(part))) AS norm"
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding", norm_expr)
    df = df.filter(
        col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )
    return (
        df.groupBy("vec_id")
        .agg(F.max(struct("embedding", "norm")).alias("one"))
        .select("vec_id", "one.*")
    )


def _sample_by_hash(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()


def _compute_curve_keys(
    vectors: DataFrame, curves: HilbertCurves, width: int, probes: int | None = None
) -> DataFrame:
    """Compute the Hilbert ``key`` per ``curve`` for each candidate (null ``probe``) or each of a query's ``probes``."""
    key_fn = (
        curves.keys if probes is None else partial(curves.probe_keys, probes=probes)
    )

    @arrow_udf("array<long>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        chunks = np.split(
            to_padded_matrix(embeddings, width),
            range(_KEY_BATCH_SIZE, len(embeddings), _KEY_BATCH_SIZE),
        )
        keys = np.concatenate([key_fn(chunk) for chunk in chunks])
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys[0].size, keys.ravel()
        )

    entries = vectors.select(
        "vec_id", posexplode(compute_keys("embedding")).alias("entry", "key")
    )
    curve_expr, probe_expr = (
        ("entry", "int(NULL)")
        if probes is None
        else (f"int(entry DIV {probes})", f"entry % {probes}")
    )
    return entries.selectExpr(
        "vec_id", f"{curve_expr} AS curve", f"{probe_expr} AS probe", "key"
    )


def _places(entries: DataFrame, size: int) -> DataFrame:
    """Compute each entry's position (``place``): the number of candidates that precede it on its curve.

    Ids break ties, so many identical vectors spread across partitions and blocks instead of causing skew. Queries sort
    before candidates with the same key.
    """

    def add_running_count(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            running_counts = total + lengths_to_offsets(
                batch["probe"].is_null().to_numpy(zero_copy_only=False)
            )
            yield batch.append_column("before", pa.array(running_counts[:-1]))
            total = running_counts[-1]

    sorted_entries = entries.orderBy("curve", "key", asc_nulls_last("probe"), "vec_id")
    sorted_entries = sorted_entries.select(
        "vec_id", "curve", "probe", spark_partition_id().alias("part")
    )
    local_positions = stored(
        sorted_entries.mapInArrow(
            add_running_count,
            "vec_id long, curve int, probe int, part int, before long",
        )
    )
    partition_counts = np.array(
        sorted(local_positions.groupBy("part").agg(count_if(isnull("probe"))).collect())
    )
    partition_counts[:, 1] = lengths_to_offsets(partition_counts[:, 1])[:-1]
    offsets = small_table(
        entries.sparkSession, partition_counts.tolist(), "part int, earlier long"
    )
    position_expr = f"earlier + before - curve * {size}L AS place"
    return local_positions.join(broadcast(offsets), "part").selectExpr(
        "vec_id", "curve", "probe", position_expr
    )


def _search_exact(
    candidates: DataFrame, queries: pa.Table, k: int, width: int
) -> DataFrame:
    """Find the exact nearest neighbours of a bounded set of queries by brute force."""

    def search_partition(
        broadcast_queries: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        top_k = []
        for batch in batches:
            results = search_full_block(
                k, width, broadcast_queries.value, pa.table(batch)
            ).to_batches()
            top_k = (
                [merge_finds(k, pa.concat_batches([*top_k, *results]))]
                if results
                else top_k
            )
        yield from top_k

    broadcast_queries = candidates.sparkSession.sparkContext.broadcast(queries)
    return _rank_top_k(
        candidates.mapInArrow(
            partial(search_partition, broadcast_queries), SEARCH_RESULT_SCHEMA
        ),
        k,
    )


def _measure_windows(
    ground_truth: DataFrame, places: DataFrame, settings: SearchSettings
) -> ProbeWindows:
    """Find the window radius that meets the target recall for each probe count, and return the cheapest option."""
    probe_positions = places.filter("probe IS NOT NULL").selectExpr(
        "vec_id AS query_id", "curve", "probe", "place AS origin"
    )
    neighbour_positions = (
        places.filter("probe IS NULL")
        .drop("probe")
        .join(broadcast(ground_truth), "vec_id")
    )
    pairs = probe_positions.join(broadcast(neighbour_positions), ["query_id", "curve"])
    min_gaps = (
        pairs.groupBy("query_id", "vec_id", "probe")
        .agg(expr("min(abs(place - origin)) AS gap"))
        .toArrow()
    )
    if not len(min_gaps):
        return ProbeWindows(1, 1, settings.page_size)
    sorted_gaps = min_gaps.sort_by(
        [(name, "ascending") for name in ("query_id", "vec_id", "probe")]
    )
    gaps = np.minimum.accumulate(
        sorted_gaps["gap"].to_numpy().reshape(-1, settings.probes), axis=1
    )
    radii = np.maximum(
        np.quantile(gaps, settings.recall, axis=0, method="higher"), 1
    ).tolist()
    options = (
        ProbeWindows(probes, radius, settings.page_size)
        for probes, radius in enumerate(radii, start=1)
    )
    return min(
        options,
        key=lambda option: option.probes * (2 * option.reach + option.page_size),
    )


def _assign_search_tasks(
    places: DataFrame, windows: ProbeWindows, size: int, settings: SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Assign queries and candidates to search tasks keyed by ``block`` and ``lane``.

    ``lane`` is a salt that limits skew: a heavily queried block has its queries split across lanes and its candidates
    replicated to each lane. Blocks with no queries are dropped.
    """
    block_size = settings.block_size
    first_block = f"curve * {math.ceil(size / block_size)}L"
    low = f"greatest(place - {windows.reach}, 0)"
    high = f"least(place + {windows.reach}, {size - 1})"
    block_range_expr = (
        f"explode(sequence({low} DIV {block_size}, {high} DIV {block_size})) AS reached"
    )
    query_blocks = stored(
        places.filter(col("probe") < windows.probes)
        .selectExpr("*", block_range_expr)
        .groupBy("vec_id", expr(f"{first_block} + reached AS block"))
        .agg(expr(f"collect_list(place - reached * {block_size}) AS places"))
    )
    lane_counts = stored(
        query_blocks.groupBy("block").agg(
            ceil(count("*") / settings.lane_size).alias("lanes")
        )
    )
    join_lane_counts = partial(
        join_lookup,
        table=lane_counts,
        key="block",
        measured=estimate_size_bytes(lane_counts),
    )
    candidate_blocks = places.filter("probe IS NULL").withColumn(
        "block", expr(f"{first_block} + place DIV {block_size}")
    )
    return (
        join_lane_counts(query_blocks).selectExpr(
            "vec_id", "places", "block", "pmod(xxhash64(vec_id), lanes) AS lane"
        ),
        join_lane_counts(candidate_blocks).selectExpr(
            "vec_id", "place", "block", "explode(sequence(0L, lanes - 1)) AS lane"
        ),
    )


def _rank_top_k(results: DataFrame, k: int) -> DataFrame:
    merged = map_group_batches(
        results.repartition("query_id"),
        ["query_id"],
        partial(merge_finds, k),
        SEARCH_RESULT_SCHEMA,
        8192,
    )
    ranked = merged.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )
