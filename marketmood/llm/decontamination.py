"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Documents and items are converted to templates. Each token window is hashed twice, with placeholders and verbatim,
so that copies in a different letter case are also found. A bounded-size Bloom filter discards nearly all corpus
windows before the hash join with the benchmark windows. Matches at the same shift form an *alignment*. Its verbatim
matches always count. Placeholder matches count only if its slots are consistent: the item's names and units must map
one-to-one to the document's. Both readings of a text are evaluated (see :mod:`marketmood.llm.templates`), and the one
that covers more of the item is used.

Alignment uses seed-and-extend. A *seed* is a verbatim window, a window with at least half ordinary words, or the full
template of an item that has no such window. The item's remaining windows are then compared at the seed's shift. This
lets slot-heavy windows count in full without joining every numeric table to every item with a few consecutive numbers.

A document's *excerpt* is the set of windows it shares with the benchmark. Excerpts are deduplicated before alignment,
so boilerplate shared by many items and documents does not produce a Cartesian product of the two.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from marketmood.llm.frames import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    broadcast_if_small,
    join_on_row_key,
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    row_key,
    stored,
)
from marketmood.llm.templates import (
    NAME,
    NUMBER,
    OPENER,
    UNIT,
    WORD,
    Template,
    build_templates,
)
from marketmood.llm.words import mix64, stop_words, window_hashes

logger = logging.getLogger(__name__)

_WINDOW_SCHEMA = (
    "reading byte, hash long, position long, values array<long>, kinds array<byte>"
)
_BLOOM_BITS_PER_WINDOW = 256
_MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document to a benchmark item. All lengths are in tokens.

    A document must match ``least_tokens`` of the item, or ``least_share`` of a shorter item. Items shorter than
    ``window`` must match in full. Items shorter than ``shortest_item`` are too generic to indicate contamination, so
    they are skipped and counted in a warning; set it to 1 to include them. An item made up only of numbers, only of
    names or only of units shares its template with any such list, so it must match verbatim.
    """

    window: int = 8
    least_tokens: int = 13
    least_share: float = 0.8
    shortest_item: int = 5


class Leaks(NamedTuple):
    """``holders`` maps each ``ROW_KEY`` to its ``excerpt``; ``matches`` lists the items matched by each excerpt."""

    holders: DataFrame
    matches: DataFrame


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: MatchRules = MatchRules(),
    common_words: Iterable[str] | None = None,
) -> Leaks:
    """Find matching (``excerpt``, ``item_id``) pairs with ``matched_tokens``, ``item_tokens`` and ``changed_slots``.

    ``common_words`` defaults to Spark's stop words. Null texts, empty texts and empty tables produce no matches.
    Each document is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored.
    """
    common_vocab = pa.array(
        sorted(stop_words() if common_words is None else common_words),
        pa.large_string(),
    )
    items_df = benchmark_df.select("item_id", "text")
    texts_df = documents_df.select(*row_key(documents_df), "text")
    schema = f"item_id {items_df.dtypes[0][1]}, item_tokens long, seed boolean, whole boolean, {_WINDOW_SCHEMA}"
    item_windows_df = stored(
        map_text_batches(
            items_df,
            partial(
                _extract_template_windows, partial(_item_windows, rules), common_vocab
            ),
            schema,
        )
    )
    skipped_df = items_df.join(
        item_windows_df.select(col("item_id").alias("id")),
        expr("item_id <=> id"),
        "left_anti",
    )
    if num_skipped := skipped_df.count():
        logger.warning(
            "Not searching %d benchmark item(s) of under %d tokens.",
            num_skipped,
            rules.shortest_item,
        )
    [(num_windows, widths, full_seed_lengths, reach)] = item_windows_df.agg(
        count("*"),
        collect_set(size("kinds")),
        collect_set(when(col("whole"), col("item_tokens"))),
        F.max(when(~col("seed"), col("item_tokens"))),
    ).collect()
    bloom_filter = documents_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows_df, num_windows)
    )
    lookup_df = broadcast_if_small(item_windows_df)
    lengths_by_width = {
        width: [n for n in full_seed_lengths if min(n, rules.window) == width]
        for width in widths or [rules.window]
    }
    extract_candidates = partial(
        _extract_template_windows,
        partial(_document_windows, lengths_by_width, reach or 0, bloom_filter),
        common_vocab,
    )
    candidates_df = map_text_batches(
        texts_df,
        extract_candidates,
        f"{ROW_KEY_FIELDS}, {_WINDOW_SCHEMA}",
        size=2 << 20,
    ).drop("kinds")
    hits_df = stored(
        _with_excerpt_digest(candidates_df.join(lookup_df, "hash", "left_semi"))
    )
    aligned_df = _align_excerpts(hits_df.drop(*ROW_KEY).distinct(), lookup_df)
    return Leaks(
        hits_df.select(*ROW_KEY, "excerpt").distinct(),
        _score_alignments(aligned_df, rules),
    )


def find_matches(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    rules: MatchRules = MatchRules(),
    common_words: Iterable[str] | None = None,
) -> DataFrame:
    """Return the matches from ``find_leaks``, joined to the ``doc_id`` of every row that contains them."""
    doc_excerpts_df, matches_df = find_leaks(
        documents_df, benchmark_df, rules, common_words
    )
    doc_keys_df = documents_df.select("doc_id", *row_key(documents_df))
    return (
        doc_keys_df.join(doc_excerpts_df, ROW_KEY)
        .join(matches_df, "excerpt")
        .drop("excerpt", *ROW_KEY)
    )


def flag_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best ``find_leaks`` match for each row.

    The best match has the most tokens, with ties broken by smallest ``item_id``. Clean rows have a null ``item_id``.
    """
    doc_excerpts_df, matches_df = find_leaks(documents_df, benchmark_df, rules)
    best_match = F.min(
        struct(-col("matched_tokens"), "item_id", "matched_tokens", "changed_slots")
    ).alias("best")
    summary_df = matches_df.groupBy("excerpt").agg(
        count("*").alias("n_items"), best_match
    )
    return (
        documents_df.select("doc_id", *row_key(documents_df))
        .join(doc_excerpts_df.join(summary_df, "excerpt"), ROW_KEY, "left")
        .withColumn("contaminated", col("n_items").isNotNull())
        .select(
            "doc_id",
            "contaminated",
            "n_items",
            "best.item_id",
            "best.matched_tokens",
            "best.changed_slots",
        )
        .fillna(0, ["n_items", "matched_tokens", "changed_slots"])
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, unchanged. Text is not shuffled as long as leaks are few."""
    doc_excerpts_df, matches_df = find_leaks(documents_df, benchmark_df, rules)
    contaminated_keys_df = stored(
        doc_excerpts_df.join(matches_df, "excerpt", "left_semi").select(ROW_KEY)
    )
    return join_on_row_key(
        documents_df, broadcast_if_small(contaminated_keys_df), "left_anti"
    )


def _with_excerpt_digest(windows: DataFrame) -> DataFrame:
    """Make positions relative to each document's first window and add a digest of all its windows."""
    doc_window = Window.partitionBy(ROW_KEY)
    min_position = F.min("position").over(Window.partitionBy(*ROW_KEY, "reading"))
    rebased_df = (
        windows.distinct()
        .repartition(*ROW_KEY)
        .withColumn("position", col("position") - min_position)
    )
    return rebased_df.withColumn(
        "excerpt", bit_xor(xxhash64("position", "hash", "values")).over(doc_window)
    )


def _align_excerpts(excerpts_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per token of each item window that matches an excerpt at a seed's shift."""
    hits_df = excerpts_df.withColumnsRenamed(
        {"position": "found_at", "values": "now"}
    ).drop("reading")
    # Wrap the join key in a struct so that items with a null id also match.
    item_key = struct("item_id", "item_tokens", "reading").alias("item")
    item_windows_df = windows.select(
        item_key,
        "seed",
        "hash",
        "position",
        expr("kinds AS kind"),
        col("values").alias("was"),
    )
    seed_hits_df = hits_df.join(item_windows_df.filter("seed"), "hash").withColumn(
        "shift", expr("found_at - position")
    )
    extended_df = (
        seed_hits_df.select("excerpt", "item", "shift")
        .distinct()
        .join(item_windows_df.filter("NOT seed"), "item")
        .withColumn("found_at", expr("position + shift"))
        .join(hits_df, ["excerpt", "found_at", "hash"])
    )
    tokens = posexplode(arrays_zip("kind", "was", "now")).alias("step", "token")
    is_verbatim = expr("was = now").alias("as_written")
    return seed_hits_df.unionByName(extended_df).select(
        "excerpt", "item.*", "position", "shift", is_verbatim, tokens
    )


def _score_alignments(aligned_df: DataFrame, rules: MatchRules) -> DataFrame:
    """Count tokens matched verbatim or in a consistent alignment. The item length bounds every collected set."""
    token_position = col("position") + col("step")
    pair = struct("token.was", "token.now")
    alignments_df = aligned_df.groupBy(
        "excerpt", "item_id", "item_tokens", "reading", "shift"
    ).agg(
        collect_set(token_position).alias("covered"),
        collect_set(when(col("as_written"), token_position)).alias("copied"),
        collect_set(when(col("token.kind").isin(NAME, UNIT), pair)).alias("slots"),
        collect_set(
            when(expr(f"token.kind = {OPENER} AND token.was != token.now"), pair)
        ).alias("openers"),
        size(collect_set(when(pair["was"] != pair["now"], token_position))).alias(
            "changed"
        ),
    )
    min_distinct = least(
        size(array_distinct("slots.was")), size(array_distinct("slots.now"))
    )
    # An item's OPENER token may change only if it also appears as a name elsewhere.
    is_consistent = (min_distinct == size("slots")) & (
        size(array_except("openers", "slots")) == 0
    )
    sort_key = expr("struct(1 - matched_tokens / item_tokens, reading, -item_tokens)")
    min_tokens = least(lit(rules.least_tokens), rules.least_share * col("item_tokens"))
    return (
        alignments_df.withColumn(
            "changed", when(is_consistent, col("changed")).otherwise(0)
        )
        .withColumn(
            "place",
            explode(when(is_consistent, col("covered")).otherwise(col("copied"))),
        )
        .groupBy("excerpt", "item_id", "item_tokens", "reading")
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            F.min("changed").alias("changed_slots"),
        )
        .filter(col("matched_tokens") >= min_tokens)
        .groupBy("excerpt", "item_id")
        .agg(
            min_by(
                struct("item_tokens", "matched_tokens", "changed_slots"), sort_key
            ).alias("best")
        )
        .select("excerpt", "item_id", "best.*")
    )


def _extract_template_windows(
    windows: Callable[[Template, pa.RecordBatch], pa.RecordBatch],
    common_vocab: pa.Array,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    return pa.concat_batches(
        [
            windows(template, batch)
            for template in build_templates(batch["text"], common_vocab)
        ]
    )


def _window_hashes(template: Template, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the verbatim and placeholder-masked hashes of each window. They are equal if the window has no slots."""
    verbatim, masked = (
        window_hashes(tokens, width)
        for tokens in (template.values, template.with_placeholders())
    )
    return verbatim + template.reading, masked + template.reading


def _is_word_rich(template: Template, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the given windows in which at least half of the tokens are ordinary words."""
    return (
        2
        * sum(
            template.kinds.take(starts + offset, mode="clip") == WORD
            for offset in range(width)
        )
        >= width
    )


def _span_hashes(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray | int
) -> np.ndarray:
    """Combine each span of ``counts`` window hashes into one hash, in constant time per span."""
    prefix_sums = np.cumsum(hashes, dtype=np.uint64)
    return mix64(
        mix64(hashes[starts]) + prefix_sums[starts + counts - 1] - prefix_sums[starts]
    )


def _window_columns(
    template: Template, window_groups: list[tuple[np.ndarray, np.ndarray, int]]
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return the source row index and output columns of each window, dropping those that cross a text boundary."""
    starts, hashes = (
        np.concatenate([group[field] for group in window_groups]) for field in (0, 1)
    )
    widths = np.concatenate(
        [np.full(len(group_starts), width) for group_starts, _, width in window_groups]
    )
    row_idx = np.searchsorted(template.bounds, starts, side="right") - 1
    in_bounds = starts + widths <= template.bounds[row_idx + 1]
    row_idx = row_idx[in_bounds]
    starts = starts[in_bounds]
    hashes = hashes[in_bounds]
    widths = widths[in_bounds]
    token_idx = concat_ranges(starts, widths)
    offsets = lengths_to_offsets(widths)
    return row_idx, {
        "reading": np.full(len(hashes), template.reading, np.int8),
        "hash": hashes.view(np.int64),
        "position": starts - template.bounds[row_idx],
        "values": pa.ListArray.from_arrays(
            offsets, template.values[token_idx].view(np.int64)
        ),
        "kinds": pa.ListArray.from_arrays(offsets, template.kinds[token_idx]),
    }


def _item_windows(
    rules: MatchRules, template: Template, batch: pa.RecordBatch
) -> pa.RecordBatch:
    lengths = np.diff(template.bounds)
    window_groups = []
    seed_flags = []
    full_seed_flags = []
    can_mask = np.all(
        [
            np.diff(lengths_to_offsets(template.kinds != kind)[template.bounds])
            for kind in (NUMBER, NAME, UNIT)
        ],
        0,
    )
    for width in range(min(rules.shortest_item, rules.window), rules.window + 1):
        counts = np.where(
            np.minimum(lengths, rules.window) == width, lengths - width + 1, 0
        )
        starts, offsets = concat_ranges(
            template.bounds[:-1], counts
        ), lengths_to_offsets(counts)
        verbatim, masked = (
            hashes[starts] for hashes in _window_hashes(template, width)
        )
        is_word_rich = _is_word_rich(template, starts, width)
        use_masked = (masked != verbatim) & np.repeat(can_mask, counts)
        needs_full_seed = (
            can_mask
            & (counts > 0)
            & (np.diff(lengths_to_offsets(is_word_rich)[offsets]) == 0)
        )
        span_starts = offsets[:-1][needs_full_seed]
        for positions, hashes, is_seed, is_full_seed in (
            (starts, verbatim, True, False),
            (starts[use_masked], masked[use_masked], is_word_rich[use_masked], False),
            (
                starts[span_starts],
                _span_hashes(masked, span_starts, counts[needs_full_seed]),
                True,
                True,
            ),
        ):
            window_groups.append((positions, hashes, width))
            seed_flags.append(np.full(len(positions), is_seed))
            full_seed_flags.append(np.full(len(positions), is_full_seed))
    row_idx, columns = _window_columns(template, window_groups)
    flags = {
        "seed": np.concatenate(seed_flags),
        "whole": np.concatenate(full_seed_flags),
    }
    return pa.record_batch(
        {
            "item_id": batch["item_id"].take(row_idx),
            "item_tokens": lengths[row_idx],
            **flags,
            **columns,
        }
    )


def _document_windows(
    lengths_by_width: dict[int, list[int]],
    reach: int,
    bloom_filter: Broadcast,
    template: Template,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    """Return candidate seed windows, plus non-seed windows close enough to a seed to belong to the same item.

    ``lengths_by_width`` maps each window width to the lengths of the items seeded by their full template. ``reach``
    is the length of the longest item that has non-seed windows.
    """
    window_groups, non_seed_groups = [], []
    for width, full_seed_lengths in lengths_by_width.items():
        verbatim, masked = _window_hashes(template, width)
        starts = _probe_bloom_filter(
            bloom_filter.value, verbatim, np.arange(len(verbatim))
        )
        window_groups.append((starts, verbatim[starts], width))
        starts = _probe_bloom_filter(
            bloom_filter.value, masked, np.flatnonzero(masked != verbatim)
        )
        is_word_rich = _is_word_rich(template, starts, width)
        window_groups.append(
            (starts[is_word_rich], masked[starts[is_word_rich]], width)
        )
        starts = starts[~is_word_rich]
        row_idx = np.searchsorted(template.bounds, starts, side="right") - 1
        doc_starts = template.bounds[row_idx]
        doc_ends = template.bounds[row_idx + 1]
        hashes = masked[starts]
        non_seed_groups.append(
            (
                starts,
                hashes,
                width,
                np.maximum(starts - reach, doc_starts),
                np.minimum(starts + reach, doc_ends),
            )
        )
        for length in full_seed_lengths:
            num_windows = length - width + 1
            span_starts = np.arange(len(starts) - num_windows + 1)
            is_contiguous = (
                starts[span_starts + num_windows - 1]
                == starts[span_starts] + num_windows - 1
            )
            span_starts = span_starts[
                is_contiguous & (starts[span_starts] + length <= doc_ends[span_starts])
            ]
            span_hashes = _span_hashes(hashes, span_starts, num_windows)
            hit_idx = _probe_bloom_filter(
                bloom_filter.value, span_hashes, np.arange(len(span_hashes))
            )
            window_groups.append(
                (starts[span_starts[hit_idx]], span_hashes[hit_idx], width)
            )
    seed_starts = np.sort(np.concatenate([starts for starts, _, _ in window_groups]))
    for starts, hashes, width, low, high in non_seed_groups:
        is_near_seed = np.searchsorted(seed_starts, low) < np.searchsorted(
            seed_starts, high
        )
        window_groups.append((starts[is_near_seed], hashes[is_near_seed], width))
    row_idx, columns = _window_columns(template, window_groups)
    return pa.record_batch(
        {name: batch[name].take(row_idx) for name in ROW_KEY} | columns
    )


def _probe_bloom_filter(
    bitmap: np.ndarray, hashes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the ``indices`` whose hashes may be in the Bloom filter."""
    for shift in (0, 32):
        bit_idx = hashes[indices] >> shift & 64 * len(bitmap) - 1
        indices = indices[
            bitmap[(bit_idx >> 6).view(np.int64)] >> (bit_idx & 63) & 1 == 1
        ]
    return indices


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter that sets two bits per window. Past the 32 MiB cap, only the false positive rate grows."""
    num_bits = min(_MAX_BLOOM_BITS, _BLOOM_BITS_PER_WINDOW << num_windows.bit_length())
    positions_df = windows.selectExpr(
        f"explode(array(hash & {num_bits - 1}, shiftright(hash, 32) & {num_bits - 1})) AS place"
    )
    words = (
        positions_df.groupBy(expr("place DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap.view(np.uint64)
