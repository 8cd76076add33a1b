"""Per-task nearest-neighbour search: the top-k inner products between a set of queries and one block of vectors."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketmood.llm.frames import lengths_to_offsets, run_starts

SEARCH_RESULT_SCHEMA = "query_id long, ids array<long>, scores array<double>"

_MAX_SCORES_PER_BATCH = 1 << 21


class ProbeWindows(NamedTuple):
    """Settings that determine which candidates a query scans.

    A query scans the pages of ``page_size`` candidates within ``reach`` positions of its first ``probes`` probes.
    """

    probes: int
    reach: int
    page_size: int

    def pages(self, positions: pa.ListArray, block_size: int) -> np.ndarray:
        """Return a query-by-page mask of pages to scan, given the positions of probes whose windows overlap the block."""
        query_indices = positions.value_parent_indices().to_numpy()
        centres = positions.flatten().to_numpy()
        first_page, last_page = (
            np.clip(centres + offset, 0, block_size - 1) // self.page_size
            for offset in (-self.reach, self.reach)
        )
        deltas = np.zeros(
            (len(positions), (block_size - 1) // self.page_size + 2), np.int16
        )
        np.add.at(deltas, (query_indices, first_page), 1)
        np.add.at(deltas, (query_indices, last_page + 1), -1)
        return np.cumsum(deltas[:, :-1], axis=1, dtype=np.int16) > 0


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to ``width``."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def search_windows(
    k: int, width: int, windows: ProbeWindows, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` neighbours around its ``places``, given relative to the block's first ``place``."""
    page_mask = windows.pages(queries["places"].combine_chunks(), len(block))
    return _search_pages(
        k, width, queries, block.sort_by("place"), page_mask, windows.page_size
    )


def search_full_block(
    k: int, width: int, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` neighbours from a full scan of the block."""
    return _search_pages(
        k, width, queries, block, np.ones((len(queries), 1), bool), len(block)
    )


def _search_pages(
    k: int,
    width: int,
    queries: pa.Table,
    block: pa.Table,
    page_mask: np.ndarray,
    page_size: int,
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    ids = block["vec_id"].to_numpy()
    query_vectors = to_padded_matrix(queries["embedding"], width)
    block_vectors = to_padded_matrix(block["embedding"], width)
    # Rounding in a matrix product varies by position, so use it only to shortlist candidates, with a tolerance.
    tolerance = (
        1e-12 * width * queries["norm"].to_numpy() * block["norm"].to_numpy().max()
    )
    by_page_count = np.argsort(page_mask.sum(axis=1), kind="stable")
    results = []
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(ids))
    for batch in np.split(
        by_page_count, range(batch_size, len(by_page_count), batch_size)
    ):
        # Shortlist one extra candidate, since a query may match itself.
        rows, columns = _shortlist_candidates(
            k + 1,
            query_vectors[batch],
            block_vectors,
            page_mask[batch],
            page_size,
            tolerance[batch],
        )
        is_not_self = query_ids[batch[rows]] != ids[columns]
        rows = batch[rows[is_not_self]]
        columns = columns[is_not_self]
        scores = np.zeros(len(rows))
        for left, right in zip(query_vectors.T, block_vectors.T, strict=True):
            scores += left[rows] * right[columns]
        results.append(_select_top_k(k, query_ids[rows], ids[columns], scores))
    return pa.Table.from_batches(results).combine_chunks()


def _shortlist_candidates(
    count: int,
    query_vectors: np.ndarray,
    block_vectors: np.ndarray,
    page_mask: np.ndarray,
    page_size: int,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs within ``tolerance`` of each query's ``count`` largest inner products.

    Only the pages selected by ``page_mask`` are scored.
    """
    slots = np.cumsum(page_mask, axis=1) - 1
    approx_scores = np.full((len(query_vectors), slots.max() + 1, page_size), -np.inf)
    slot_pages = np.zeros(approx_scores.shape[:2], np.int64)
    for page in np.flatnonzero(page_mask.any(axis=0)):
        rows = np.flatnonzero(page_mask[:, page])
        page_vectors = block_vectors[page * page_size : (page + 1) * page_size]
        approx_scores[rows, slots[rows, page], : len(page_vectors)] = (
            query_vectors[rows] @ page_vectors.T
        )
        slot_pages[rows, slots[rows, page]] = page
    approx_scores = approx_scores.reshape(len(query_vectors), -1)
    count = min(count, approx_scores.shape[1])
    thresholds = np.maximum(
        np.partition(approx_scores, -count, axis=1)[:, -count] - tolerance,
        np.finfo(float).min,
    )
    rows, columns = np.nonzero(approx_scores >= thresholds[:, None])
    return (
        rows,
        slot_pages[rows, columns // page_size] * page_size + columns % page_size,
    )


def _select_top_k(
    k: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Return one row per query with its top ``k`` distinct neighbours, ordered by descending score."""
    order = np.lexsort([ids, -scores, query_ids])
    order = order[run_starts(query_ids[order], ids[order])]
    starts = run_starts(query_ids[order])
    sizes = np.diff(starts, append=len(order))
    top_indices = order[np.arange(len(order)) - np.repeat(starts, sizes) < k]
    offsets = lengths_to_offsets(np.minimum(sizes, k))
    ids, scores = (
        pa.ListArray.from_arrays(offsets, values[top_indices])
        for values in (ids, scores)
    )
    return pa.record_batch(
        {"query_id": query_ids[order[starts]], "ids": ids, "scores": scores}
    )


def merge_finds(k: int, results: pa.RecordBatch) -> pa.RecordBatch:
    """Merge the results from several blocks into the top ``k`` neighbours per query."""
    query_ids = np.repeat(
        results["query_id"].to_numpy(), results["ids"].value_lengths()
    )
    return _select_top_k(
        k,
        query_ids,
        results["ids"].flatten().to_numpy(),
        results["scores"].flatten().to_numpy(),
    )
