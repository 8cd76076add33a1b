"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek 2011).

The first pass labels each block by its length, stop-word density and link density. The second resolves undecided
blocks from their nearest decided neighbors. Markup signals are applied between the passes, because ads and comments
can look like article text. First-pass labels identify boilerplate marks that only wrap the main content (see
:mod:`marketmood.llm.html_evidence`); the remaining marks reject their blocks, or leave them undecided if the signal
is weak. A content zone (an article or main element) is exempt from the stop-word check, and excludes the rest of the
page only if it contains most of the good text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketmood.llm.frames import (
    lengths_to_offsets,
    run_starts,
    struct_of,
    make_text_udf,
    with_struct_fields,
)
from marketmood.llm.html_blocks import ARTICLE, HINTED, MAIN, NAMED, PAGE, split_blocks
from marketmood.llm.html_evidence import score_boilerplate
from marketmood.llm.words import WordSpans, stop_words

_BAD, _SHORT, _NEAR_GOOD, _GOOD = range(4)
_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "links": pa.float64(),
        **dict.fromkeys(["zone", "heading", "box", "mark"], pa.int64()),
    }
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.08
    high_stop_density: float = 0.18
    link_density: float = 0.5


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    stop_list: Iterable[str] | None = None,
) -> DataFrame:
    """Add ``text``, the newline-joined content blocks of ``html``, plus ``n_chars``, ``n_blocks`` and ``n_kept``.

    Character references are decoded and whitespace is collapsed within each block; two consecutive ``<br>`` tags end
    a block. Null, empty or text-free HTML yields an empty string. Rows are processed independently and in full, and
    existing columns with the output names are overwritten. The default stop list is Spark's for English, German,
    French and Spanish; text in languages the list does not cover is classified by length and link density only.
    Empty input returns an empty DataFrame.
    """
    stop_array = pa.array(
        sorted(stop_words() if stop_list is None else stop_list), pa.large_string()
    )
    udf = make_text_udf(
        partial(_extract_batch, rules, stop_array),
        "text string, n_chars long, n_blocks long, n_kept long",
    )
    return with_struct_fields(pages, udf("html"))


def _extract_batch(
    rules: BlockRules, stop_list: pa.Array, html_batch: pa.Array
) -> pa.Array:
    parsed_pages = [split_blocks(html) for html in html_batch.to_pylist()]
    pages = pa.array([page.blocks for page in parsed_pages], pa.list_(_BLOCK_TYPE))
    texts, *fields = pages.flatten().flatten()
    link_density, zones, heading_levels, boxes, marks = (
        field.to_numpy() for field in fields
    )
    page_ids = pc.list_parent_indices(pages).to_numpy()
    page_offsets = pages.offsets.to_numpy().astype(np.int64)

    strict_labels, relaxed_labels = _classify_context_free(
        rules, stop_list, texts, link_density, page_ids << 32 | marks
    )
    page_masks = zip(
        parsed_pages,
        np.split(strict_labels >= _NEAR_GOOD, page_offsets[1:-1]),
        strict=False,
    )
    strengths = np.array(
        [
            strength
            for page, mask in page_masks
            for strength in score_boilerplate(page, mask)
        ],
        int,
    )
    in_zone = (zones != PAGE) & (strengths < NAMED)
    is_heading = heading_levels > 0
    labels = np.select(
        [strengths >= NAMED, in_zone | is_heading],
        [_BAD, relaxed_labels],
        strict_labels,
    )
    labels = np.where(
        (strengths == HINTED) & ~in_zone, np.minimum(strict_labels, _SHORT), labels
    )
    is_good = _classify_with_context(
        labels,
        run_starts(page_ids, np.where(in_zone, zones, PAGE)),
        in_zone,
        is_heading,
        boxes,
    )
    good_lengths = is_good * pc.utf8_length(texts).to_numpy()
    keep_mask = is_good & (
        zones
        >= _select_content_zones(len(pages), page_ids, zones, good_lengths)[page_ids]
    )
    output_offsets = lengths_to_offsets(keep_mask)[page_offsets]
    text = pc.binary_join(
        pa.ListArray.from_arrays(output_offsets, texts.filter(keep_mask)), "\n"
    )
    n_chars = pc.utf8_length(text).cast(pa.int64())
    return struct_of(
        text=text,
        n_chars=n_chars,
        n_blocks=np.diff(page_offsets),
        n_kept=np.diff(output_offsets),
    )


def _select_content_zones(
    n_pages: int, page_ids: np.ndarray, zones: np.ndarray, good_lengths: np.ndarray
) -> np.ndarray:
    """Return, for each page, the highest zone such that most of the good text is in that zone or a higher one."""
    page_chars, main_chars, article_chars = (
        np.bincount(page_ids, good_lengths * (zones >= zone), n_pages)
        for zone in (PAGE, MAIN, ARTICLE)
    )
    return np.select(
        [2 * article_chars > page_chars, 2 * main_chars > page_chars],
        [ARTICLE, MAIN],
        PAGE,
    )


def _classify_context_free(
    rules: BlockRules,
    stop_list: pa.Array,
    texts: pa.Array,
    link_density: np.ndarray,
    section_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the first pass, returning each block's strict label and a relaxed one for tables, lists and headings.

    The stop-word check is skipped in sections where most of the longer text has few stop words, since the stop list
    probably does not cover their language.
    """
    words = WordSpans.of(texts)
    vocab, word_indices = words.distinct()
    is_stop = pc.is_in(
        pc.utf8_lower(pc.ascii_trim(vocab, '.,;:!?"()')), stop_list
    ).to_numpy(zero_copy_only=False)
    stop_density = words.totals(is_stop[word_indices]) / words.counts
    lengths = pc.utf8_length(texts).to_numpy()
    is_short = lengths < rules.short_length
    is_link_heavy = link_density > rules.link_density

    section_ids = np.unique(section_ids, return_inverse=True)[1]
    coverage_votes = np.where(
        stop_density >= rules.low_stop_density, lengths, -lengths
    ) * (~is_short & ~is_link_heavy)
    stop_density[np.bincount(section_ids, coverage_votes)[section_ids] < 0] = (
        rules.high_stop_density
    )
    is_good = (lengths >= rules.long_length) & (stop_density >= rules.high_stop_density)
    relaxed_labels = np.select(
        [is_link_heavy, is_short, is_good], [_BAD, _SHORT, _GOOD], _NEAR_GOOD
    )
    fails_strict_check = np.where(
        is_short, link_density > 0, stop_density < rules.low_stop_density
    )
    return np.where(fails_strict_check, _BAD, relaxed_labels), relaxed_labels


def _classify_with_context(
    labels: np.ndarray,
    region_starts: np.ndarray,
    in_zone: np.ndarray,
    is_heading: np.ndarray,
    boxes: np.ndarray,
) -> np.ndarray:
    """Run the second pass, returning a boolean mask of main-content blocks.

    A near-good block needs one good neighbor, and a short heading needs a good block after it. Other short blocks
    need two good neighbors, or one if it shares their container or they are in a content zone (``in_zone``). Region
    boundaries count as good neighbors inside a content zone and as bad ones elsewhere.
    """
    indices = np.arange(len(labels))
    region_sizes = np.diff(region_starts, append=len(labels))
    starts = np.repeat(region_starts, region_sizes)
    ends = np.repeat(region_starts + region_sizes, region_sizes)

    def find_good_neighbors(
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for a good previous decided block, a good next one, and either in the same container."""
        is_decided = (labels == _GOOD) | (labels == _BAD)
        is_good = np.append(labels == _GOOD, False)
        prev_idx = np.maximum.accumulate(np.where(is_decided, indices, -1))
        next_idx = np.minimum.accumulate(
            np.where(is_decided, indices, len(labels))[::-1]
        )[::-1]
        neighbors = np.stack([prev_idx, next_idx])
        in_region = np.stack([prev_idx >= starts, next_idx < ends])
        same_container = (
            in_region & (boxes > 0) & (np.append(boxes, 0)[neighbors] == boxes)
        )
        return *np.where(in_region, is_good[neighbors], in_zone), (
            same_container & is_good[neighbors]
        ).any(axis=0)

    prev_good, next_good, _ = find_good_neighbors(labels)
    labels = np.where(
        labels == _NEAR_GOOD,
        np.where(prev_good | next_good | in_zone, _GOOD, _BAD),
        labels,
    )
    prev_good, next_good, good_in_container = find_good_neighbors(labels)
    inherits_good = good_in_container | np.where(
        in_zone, prev_good | next_good, next_good & (prev_good | is_heading)
    )
    return (labels == _GOOD) | (labels == _SHORT) & inherits_good
