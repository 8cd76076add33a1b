"""Pack documents into training sequences with best-fit decreasing bin packing (Ding et al. 2024).

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns the pieces to sequences and
``assemble_sequences`` concatenates their token ids. Only documents longer than the context window are split, and only
into full windows and one remainder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from marketmood.llm.frames import (
    columns_except,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    stored,
)
from marketmood.llm.token_ids import BatchEncoder

_ID_BYTES = 4
_TOKENIZE_BATCH_BYTES = 8 << 20


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, window: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into full windows and a remainder.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit integers). A null
    or empty text yields only ``end_id``. Every row is a document, even if its id is null or duplicated, and other
    columns are ignored. The tokenizer file only needs to be readable on the driver.
    """
    texts = documents.select("doc_id", "text")
    schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return map_text_batches(
        texts,
        partial(
            _tokenize_and_split_batch, BatchEncoder(tokenizer_path), window, end_id
        ),
        schema,
        _TOKENIZE_BATCH_BYTES,
    )


def pack_pieces(
    pieces: DataFrame, window: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, each packed independently. A shard is a random
    sample of the lengths, so it packs as tightly as the full dataset and leaves only its last few sequences partly
    filled. Ties in length are ordered by ``doc_id`` and ``start``. A length outside 1 to ``window`` raises an error.
    Empty input returns no rows.
    """
    pieces = stored(pieces.select(columns_except(pieces, ("sequence_id", "offset"))))
    n_shards = max(1, -(-pieces.count() // shard_pieces))
    shard = (
        pmod(xxhash64("doc_id", "start", "length"), lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    sharded_pieces = pieces.select(
        shard, "length", struct("*").alias("piece")
    ).repartitionById(n_shards, "shard")
    sorted_pieces = sharded_pieces.sortWithinPartitions(
        "shard", desc("length"), "piece.doc_id", "piece.start"
    )
    schema = (
        sharded_pieces.select("piece")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_pieces.mapInArrow(
        partial(_pack_shards, window, n_shards), schema
    ).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id``, padding to ``window`` unless ``n_tokens`` is a power of two."""
    ordered_parts = sort_array(collect_list(struct("offset", "ids")))["ids"]
    grouped = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), ordered_parts.alias("parts")
    )

    @arrow_udf("array<int>")
    def concat_and_pad(sequences: pa.Array) -> pa.Array:
        rows = [
            np.frombuffer(b"".join(parts), "<i4") for parts in sequences.to_pylist()
        ]
        pad_lengths = [
            window - len(ids) if len(ids).bit_count() > 1 else 0 for ids in rows
        ]
        padded = [
            np.pad(ids, (0, size), constant_values=pad_id)
            for ids, size in zip(rows, pad_lengths, strict=True)
        ]
        return pa.array(padded, pa.list_(pa.int32()))

    return grouped.select(
        "sequence_id", "n_tokens", concat_and_pad("parts").alias("ids")
    )


class BestFitPacker:
    """Best-fit bin packer for one shard, with sequences indexed by remaining capacity.

    Leaf ``r`` of a segment tree is set if any sequence has exactly ``r`` free slots, and an internal node is set if any
    leaf below it is. Finding the best fit therefore takes O(log window) time, regardless of the data size.
    """

    def __init__(self, window: int) -> None:
        self._window, self._opened = window, 0
        self._leaves = 1 << window.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the fullest sequence it fits in, or to a new one; return the sequence index and offset."""
        if not length or not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self._window}."
            )
        capacity = self._tightest(length)
        if capacity is None:
            sequence_index = self._opened
            capacity = self._window
            self._opened += 1
        else:
            sequence_index = self._by_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._by_room[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _tightest(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._occupied[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._occupied[2 * node])
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._occupied[node] = bool(self._by_room[capacity])
        while node := node >> 1:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )


def _tokenize_and_split_batch(
    encoder: BatchEncoder, window: int, end_id: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    starts = concat_ranges(0, piece_counts) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * _ID_BYTES),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )


def _pack_shards(
    window: int, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["shard"].to_pylist(), batch["length"].to_pylist(), strict=True
        ):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(window)
            sequence_index, offset = packer.place(length)
            sequence_ids.append(sequence_index * n_shards + shard)
            offsets.append(offset)
        yield pa.record_batch(
            {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )
