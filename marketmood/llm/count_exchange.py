"""Compute corpus-wide key counts from per-block partial counts.

A corpus has about as many distinct trigrams as words, so one Spark row per key would shuffle many times the text size.
Instead, each block's sorted keys are shuffled as a few compressed arrays, one per key range, and the totals are
returned in the same order without their keys. Keys are pre-aggregated per block, so frequent keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketmood.llm.frames import lengths_to_offsets

_PARTIAL_COUNTS_SCHEMA = "key_range long, block long, keys binary, counts binary"
_TOTALS_SCHEMA = "key_range long, block long, totals binary, distinct long"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers by splitting them into byte planes and applying Zstandard."""
    byte_width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` as signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress sorted unsigned 64-bit keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_keys``."""
    return np.cumsum(unpack(packed).view(np.uint64))


def unpack_all(parts: Iterable[bytes]) -> np.ndarray:
    """Unpack and concatenate several packed arrays."""
    return np.concatenate([unpack(part) for part in parts])


class GroupedHashes:
    """Hashes grouped by value: distinct ``keys``, inverse indices (``places``) and the stable sort ``order``."""

    def __init__(self, hashes: np.ndarray) -> None:
        # Sorting values is several times faster than argsort, so pack the index into the low bits.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        self.order = (
            np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
            & index_mask
        ).view(np.int64)
        sorted_hashes = hashes[self.order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            self.order = self.order[np.argsort(sorted_hashes, stable=True)]
            sorted_hashes = hashes[self.order]
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        self.keys = sorted_hashes[is_new]
        self.places = np.empty(len(hashes), np.int64)
        self.places[self.order] = np.cumsum(is_new) - 1


def compute_global_counts(
    counts_df: DataFrame, num_blocks: int, fan_out: int
) -> DataFrame:
    """Return the global counts of each block's keys.

    The input has about ``num_blocks`` rows of ``block``, ``keys`` and ``counts``. The result has ``block``, ``totals``
    (a list for ``unpack_all``) and ``distinct``, which sums to the number of keys with a positive total. Each block is
    split into at most ``fan_out`` parts to keep the parts large; more blocks than that use tree aggregation.
    """
    return _exchange_counts(
        counts_df.withColumn("key_range", lit(0)), 1, max(num_blocks, 1), fan_out
    ).drop("key_range")


def _exchange_counts(
    counts_df: DataFrame, num_ranges: int, num_blocks: int, fan_out: int
) -> DataFrame:
    num_groups = -(-num_blocks // fan_out)
    num_splits = -(-num_blocks // num_groups)
    parts_df = counts_df.mapInArrow(
        partial(_split, num_ranges * num_splits, num_splits), _PARTIAL_COUNTS_SCHEMA
    )
    grouped_parts = parts_df.withColumn(
        "team", pmod(xxhash64("block"), lit(num_groups))
    ).groupBy("key_range", "team")
    if num_groups == 1:
        totals_df = grouped_parts.applyInArrow(_distribute_local_totals, _TOTALS_SCHEMA)
    else:
        parent_totals = _exchange_counts(
            grouped_parts.applyInArrow(_merge_partial_counts, _PARTIAL_COUNTS_SCHEMA),
            num_ranges * num_splits,
            num_groups,
            fan_out,
        )
        parent_totals = parent_totals.toDF(
            "key_range", "team", "totals", "distinct"
        ).groupBy("key_range", "team")
        totals_df = grouped_parts.cogroup(parent_totals).applyInArrow(
            _distribute_parent_totals, _TOTALS_SCHEMA
        )
    ordered_totals = sort_array(collect_list(struct("key_range", "totals")))["totals"]
    by_block = totals_df.groupBy(
        expr(f"key_range DIV {num_splits}").alias("key_range"), "block"
    )
    return by_block.agg(
        ordered_totals.alias("totals"), F.sum("distinct").alias("distinct")
    )


def _split(
    num_ranges: int, num_splits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            [row] = batch.slice(row_idx, 1).to_pylist()
            keys, counts = unpack_keys(row["keys"]), unpack(row["counts"])
            subranges = range(
                row["key_range"] * num_splits, (row["key_range"] + 1) * num_splits
            )
            split_points = np.searchsorted(
                keys,
                np.array([(i << 64) // num_ranges for i in subranges[1:]], np.uint64),
            )
            yield pa.record_batch(
                {
                    "key_range": list(subranges),
                    "block": [row["block"]] * num_splits,
                    "keys": [pack_keys(part) for part in np.split(keys, split_points)],
                    "counts": [pack(part) for part in np.split(counts, split_points)],
                }
            )


class _MergedCounts:
    """Partial counts from several blocks, summed by key within one key range."""

    def __init__(self, parts: pa.Table) -> None:
        keys = [unpack_keys(part.as_py()) for part in parts["keys"]]
        self._senders = {"key_range": parts["key_range"], "block": parts["block"]}
        self._cuts = lengths_to_offsets([len(part) for part in keys])[1:-1]
        merged = GroupedHashes(np.concatenate(keys))
        self.keys = merged.keys
        self._places = merged.places
        self.counts = np.bincount(self._places, unpack_all(parts["counts"].to_pylist()))

    def answer(self, totals: np.ndarray, num_distinct: int) -> pa.Table:
        """Return the totals for each source block's keys, reporting ``num_distinct`` on the first row only."""
        packed_totals = [
            pack(part) for part in np.split(totals[self._places], self._cuts)
        ]
        return pa.table(
            {
                **self._senders,
                "totals": packed_totals,
                "distinct": [num_distinct] + [0] * len(self._cuts),
            }
        )


def _merge_partial_counts(parts: pa.Table) -> pa.Table:
    merged = _MergedCounts(parts)
    group_key = {"key_range": parts["key_range"][:1], "block": parts["team"][:1]}
    return pa.table(
        {**group_key, "keys": [pack_keys(merged.keys)], "counts": [pack(merged.counts)]}
    )


def _distribute_local_totals(parts: pa.Table) -> pa.Table:
    merged = _MergedCounts(parts)
    return merged.answer(merged.counts, np.count_nonzero(merged.counts))


def _distribute_parent_totals(parts: pa.Table, above: pa.Table) -> pa.Table:
    return _MergedCounts(parts).answer(
        unpack_all(above["totals"][0].as_py()), above["distinct"][0].as_py()
    )
