"""Word-level exact substring deduplication, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so the corpus is sharded by content.
A window's *anchor* (minimizer) is the smallest hash of its short n-grams, and consecutive windows with the same anchor
form a *passage*. Identical windows have identical anchors, so partitioning by anchor co-locates all duplicates.

1. Count the anchors. A passage with a unique anchor cannot have a duplicate, so its text is not shuffled.
2. Shuffle the remaining passages to their shards. To avoid skew, passages with a hot anchor are split into single
   windows and partitioned by their own hash, and identical passages are pre-aggregated into one row with a count.
3. Index each shard and query the index with its passages. The intervals where the matching statistics reach the
   window length are joined back to the documents.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    first,
    inline,
    sort_array,
    struct,
)

from marketmood.llm.fm_index import FMIndex
from marketmood.llm.frames import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    columns_except,
    join_on_row_key,
    map_group_batches,
    map_text_batches,
    concat_ranges,
    row_key,
    run_starts,
    stored,
    struct_of,
    make_text_udf,
)
from marketmood.llm.words import (
    WordSpans,
    strings_from_offsets,
    get_bytes_and_offsets,
    window_hashes,
)

ANCHOR_WORDS = 8

_LOCATION_SCHEMA = f"{ROW_KEY_FIELDS}, start int"
_RESULT_COLUMNS = ("text", "n_words", "n_removed", "removed")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 35,
    shard_passages: int = 4096,
    hot_anchor: int = 1024,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, even within one document.
    ``text`` is replaced by the remaining text with its original whitespace. ``n_words``, ``n_removed`` and ``removed``
    (word position ranges, end exclusive) are added, overwriting columns with those names. Empty input returns no rows.

    Null texts and texts shorter than a window are unchanged. Each row is a separate document even if its ``doc_id`` is
    null or duplicated, so duplicate rows match each other. ``shard_passages`` sets the size of each index, and anchors
    with more than ``hot_anchor`` passages are spread across shards; neither affects the result.
    """
    texts = documents.select(*row_key(documents), "text")
    candidates = texts.join(
        stored(_find_candidate_passages(texts, window, hot_anchor)), ROW_KEY
    )
    locations = map_text_batches(
        candidates,
        partial(_list_passage_locations, window),
        f"route long, digest long, further long, {_LOCATION_SCHEMA}",
    )
    passages = (
        map_text_batches(
            candidates,
            partial(_list_passages, window),
            "route long, digest long, copies long, text string",
        )
        .repartition("route")
        .groupBy("route", "digest")
        .agg(F.sum("copies").alias("copies"), first("text").alias("text"))
    )
    schema = "route long, digest long, first long, beyond long"
    matches = map_group_batches(
        passages,
        ["route"],
        partial(_find_duplicates_in_shard, window),
        schema,
        shard_passages,
    )
    interval = struct(
        expr("start + first AS start"), expr("start + beyond + further AS end")
    )
    duplicates = stored(
        locations.join(matches, ["route", "digest"])
        .groupBy(*ROW_KEY)
        .agg(collect_set(interval).alias("intervals"))
    )

    result = make_text_udf(_remove_intervals, _RESULT_SCHEMA)(
        documents["text"], duplicates["intervals"]
    )
    joined = join_on_row_key(documents, duplicates, "left")
    return joined.select(
        *columns_except(documents, _RESULT_COLUMNS), inline(array(result))
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, hot_anchor: int
) -> DataFrame:
    """Return each document's passages whose anchor occurs more than once, sorted by position."""
    anchors = map_text_batches(
        texts,
        partial(_list_anchors, window),
        f"anchor long, windows int, {_LOCATION_SCHEMA}",
    )
    counts = anchors.groupBy("anchor").count()
    shared_anchors = stored(
        counts.filter("count > 1").select(
            "anchor", (col("count") > hot_anchor).alias("hot")
        )
    )
    passages = sort_array(
        collect_set(struct("start", "anchor", "windows", "hot"))
    ).alias("passages")
    return anchors.join(shared_anchors, "anchor").groupBy(*ROW_KEY).agg(passages)


def _list_anchors(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans.of(batch["text"])
    anchor_words = min(ANCHOR_WORDS, (window + 1) // 2)
    ngram_hashes = window_hashes(words.hashes(), anchor_words)
    min_hashes = ngram_hashes.copy()
    width = 1
    ngrams_per_window = window - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    starts = words.window_starts(window)
    anchors = min_hashes[starts]
    doc_idx = words.owners()[starts]
    # A passage also ends where its anchor leaves the window, so a second occurrence always counts as a second passage.
    anchor_exits = ngram_hashes[starts] == anchors
    group_starts = run_starts(doc_idx, anchors, np.cumsum(anchor_exits) - anchor_exits)
    n_windows = np.diff(group_starts, append=len(starts)).astype(np.int32)
    location_cols = _location_columns(
        batch, words, doc_idx[group_starts], starts[group_starts]
    )
    return pa.record_batch(
        {
            "anchor": anchors[group_starts].view(np.int64),
            "windows": n_windows,
            **location_cols,
        }
    )


def _location_columns(
    batch: pa.RecordBatch, words: WordSpans, doc_idx: np.ndarray, starts: np.ndarray
) -> dict:
    key_cols = {name: batch[name].take(doc_idx) for name in ROW_KEY}
    return {**key_cols, "start": (starts - words.bounds[doc_idx]).astype(np.int32)}


class _Passages:
    """The candidate passages in a batch, with their document indices, word ranges and shuffle keys."""

    def __init__(self, batch: pa.RecordBatch, window: int) -> None:
        self.words = WordSpans.of(batch["text"])
        fields = batch["passages"].flatten().flatten()
        starts, anchors, n_windows, is_hot = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        doc_idx = np.repeat(np.arange(len(batch)), batch["passages"].value_lengths())
        n_splits = np.where(is_hot, n_windows, 1)
        self.owners = np.repeat(doc_idx, n_splits)
        self.firsts = concat_ranges(self.words.bounds[doc_idx] + starts, n_splits)
        self.beyonds = self.firsts + np.repeat(n_windows - n_splits, n_splits) + window
        hashes = memoryview(self.words.hashes())
        spans = map(slice, self.firsts.tolist(), self.beyonds.tolist())
        digest_halves = np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(hashes[span]) for span in spans), np.int64
        )
        self.is_window = np.repeat(is_hot, n_splits)
        self.routes = np.where(
            self.is_window, digest_halves[::2], np.repeat(anchors, n_splits)
        )
        self.digests = digest_halves[1::2]

        order = np.lexsort([self.routes, self.digests])
        group_starts = run_starts(self.routes[order], self.digests[order])
        counts = np.diff(group_starts, append=len(order))
        self.distinct = order[group_starts]
        self.copies = np.empty(len(order), np.int64)
        self.copies[order] = np.repeat(counts, counts)


def _list_passage_locations(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the join keys and document location of each passage.

    Adjacent single windows that are already known duplicates have the same result, so only the first is emitted, with
    the number of windows that follow it in ``further``.
    """
    passages = _Passages(batch, window)
    is_duplicate = passages.is_window & (passages.copies > 1)
    continues_run = np.zeros(len(is_duplicate), bool)
    continues_run[1:] = (
        is_duplicate[1:]
        & is_duplicate[:-1]
        & (np.diff(passages.firsts) == 1)
        & (np.diff(passages.owners) == 0)
    )
    group_starts = np.flatnonzero(~continues_run)
    keys = {
        "route": passages.routes[group_starts],
        "digest": passages.digests[group_starts],
    }
    location_cols = _location_columns(
        batch,
        passages.words,
        passages.owners[group_starts],
        passages.firsts[group_starts],
    )
    return pa.record_batch(
        {
            **keys,
            "further": np.diff(group_starts, append=len(is_duplicate)) - 1,
            **location_cols,
        }
    )


def _list_passages(window: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    passages = _Passages(batch, window)
    unique_idx = passages.distinct
    words = passages.words
    data = words.data.tobytes()
    spans = map(
        slice,
        words.starts[passages.firsts[unique_idx]].tolist(),
        words.ends[passages.beyonds[unique_idx] - 1].tolist(),
    )
    return pa.record_batch(
        {
            "route": passages.routes[unique_idx],
            "digest": passages.digests[unique_idx],
            "copies": passages.copies[unique_idx],
            "text": pa.array([data[span] for span in spans], pa.string()),
        }
    )


def _find_duplicates_in_shard(window: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    """Find each passage's interval of duplicate windows. All its windows contain the anchor, so it has at most one."""
    words = WordSpans.of(shard["text"])
    _, symbols = words.distinct()
    # Identical passages are indexed only once, so a single match is enough when there are multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(symbols, words.bounds).matching_statistics(
        symbols, words.bounds, min_occurrences
    )
    starts = np.flatnonzero(match_lengths >= window)
    passage_idx = words.owners()[starts]
    group_starts = run_starts(passage_idx)
    relative_starts = starts - words.bounds[passage_idx]
    keys = {
        name: shard[name].take(passage_idx[group_starts])
        for name in ("route", "digest")
    }
    ends = np.maximum.reduceat(relative_starts + match_lengths[starts], group_starts)
    return pa.record_batch(
        {**keys, "first": relative_starts[group_starts], "beyond": ends}
    )


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    doc_idx, starts, ends = _merge_intervals(words, intervals)
    bounds = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    base = words.bounds[doc_idx]

    # Each removed range includes its trailing whitespace, up to the next word or the end of the text.
    _, offsets = get_bytes_and_offsets(texts)
    byte_starts = words.starts[base + starts]
    sizes = (
        np.minimum(
            np.append(words.starts, len(words.data))[base + ends], offsets[doc_idx + 1]
        )
        - byte_starts
    )
    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, sizes))
    cleaned = strings_from_offsets(
        remaining_bytes, offsets - np.append(0, np.cumsum(sizes))[bounds]
    ).cast(pa.string())
    return struct_of(
        text=cleaned.take(
            pa.array(
                np.arange(len(texts)),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            )
        ),
        n_words=words.counts,
        n_removed=np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64),
        removed=pa.ListArray.from_arrays(bounds, struct_of(start=starts, end=ends)),
    )


def _merge_intervals(
    words: WordSpans, intervals: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent word intervals, returning the document index, start and end of each."""
    doc_idx = np.repeat(
        np.arange(len(intervals)), intervals.value_lengths().fill_null(0)
    )
    starts, ends = (field.to_numpy() for field in intervals.flatten().flatten())
    order = np.lexsort([starts, doc_idx])
    starts, ends = starts[order], ends[order]
    # Pad each document by one position so that intervals never merge across document boundaries.
    base = words.bounds[doc_idx] + doc_idx
    prev_max_end = np.maximum.accumulate(np.append(-1, base + ends))[:-1]
    group_starts = np.flatnonzero(base + starts > prev_max_end)
    return (
        doc_idx[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )
