"""Score blocks as boilerplate by combining markup signals with text-based classification.

Markup alone is unreliable: a form or an element with class ``sticky-header`` may wrap the entire article. Blocks are
therefore classified by their text first, and boilerplate marks on elements that wrap the main content are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from marketmood.llm.html_blocks import (
    ARTICLE,
    LANDMARK,
    NAMED,
    PAGE,
    UNMARKED,
    TextBlock,
    ParsedPage,
)

# Text weight for an element that has a headline and is either unmarked or in an article or main zone.
_CLEAR_STORY_WEIGHT = 4.0
# Text weight for an element marked as boilerplate on a page with no headline.
_UNTITLED_WEIGHT = 0.1


def score_boilerplate(page: ParsedPage, prose_mask: Sequence[bool]) -> list[int]:
    """Return each block's boilerplate signal strength. ``prose_mask`` flags blocks the first pass rated as prose."""
    if not page.blocks:
        return []
    wrapper_marks = set()
    mark = _find_main_content_mark(page, prose_mask)
    while mark:
        wrapper_marks.add(mark)
        mark = page.marks[mark].parent
    strengths = [UNMARKED]
    for mark, (strength, parent) in enumerate(page.marks[1:], start=1):
        strengths.append(
            UNMARKED if mark in wrapper_marks else max(strength, strengths[parent])
        )
    return _penalize_outside_main_content(
        page, [strengths[block.mark] for block in page.blocks]
    )


def _is_headline(block: TextBlock) -> bool:
    return block.heading == 1 and not block.link_density


def _find_main_content_mark(page: ParsedPage, prose_mask: Sequence[bool]) -> int:
    """Return the id of the mark whose own blocks are most likely the main content, or 0 for the page root."""
    by_mark: dict[int, list[TextBlock]] = defaultdict(list, {0: []})
    for block, is_prose in zip(page.blocks, prose_mask, strict=True):
        if is_prose or block.zone != PAGE and not block.link_density:
            by_mark[block.mark].append(block)
    headline_marks = {
        block.mark
        for block in page.blocks
        if block.heading == 1 and by_mark.get(block.mark)
    }

    def score_mark(mark: int) -> float:
        n_chars = sum(len(b.text) for b in by_mark[mark])
        in_content_zone = any(b.zone for b in by_mark[mark])
        if mark in headline_marks:
            return n_chars * (_CLEAR_STORY_WEIGHT if in_content_zone or not mark else 1)
        if not mark:
            return n_chars
        may_wrap_content = page.marks[mark].strength < LANDMARK and (
            in_content_zone or len(by_mark[mark]) > 1
        )
        return (
            n_chars * _UNTITLED_WEIGHT if may_wrap_content and not headline_marks else 0
        )

    return max(by_mark, key=score_mark)


def _penalize_outside_main_content(page: ParsedPage, strengths: list[int]) -> list[int]:
    """Raise blocks in the headline's zone but outside the main container to at least ``NAMED`` strength.

    The main container is the smallest one with the headline and at least half of the non-link text. This catches
    unmarked comments and sidebars. Nothing changes if the headline is missing or already in an article zone.
    """
    candidates = [
        block
        for block, strength in zip(page.blocks, strengths, strict=True)
        if strength < NAMED
    ]
    headline = next(filter(_is_headline, candidates), None)
    parents = page.parents
    if headline is None or headline.zone == ARTICLE:
        return strengths
    text_lengths = [0.0] * len(parents)
    ends = list(range(1, len(parents) + 1))
    for block in candidates:
        if block.zone == headline.zone:
            text_lengths[block.box] += len(block.text) * (1 - block.link_density)
    for box in reversed(range(len(parents))):
        ends[parents[box]] = max(ends[parents[box]], ends[box])
    prefix_sums, main_box = [0, *accumulate(text_lengths)], headline.box
    while 2 * (prefix_sums[ends[main_box]] - prefix_sums[main_box]) < prefix_sums[-1]:
        main_box = parents[main_box]
    return [
        (
            max(strength, NAMED)
            if block.zone == headline.zone
            and not main_box <= block.box < ends[main_box]
            else strength
        )
        for block, strength in zip(page.blocks, strengths, strict=True)
    ]
