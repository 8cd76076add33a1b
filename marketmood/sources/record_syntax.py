"""Vectorized boundary detection for CSV records and JSON array elements.

A *chunk* (the ``piece`` column) is the text between two delimiters: a CSV line, or the text after an opening brace in
JSON. A scan takes the bytes of consecutive chunks and the initial quote state. It needs no other preceding context.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_QUOTE, _COMMA, _BACKSLASH, _RETURN, _CLOSING_BRACE = b'",\\\r}'

# These match, in order: a quoted field without its closing quote, a complete quoted or unquoted field, and a field
# with its trailing comma, anchored to the end of the previous match.
CSV_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'{CSV_OPEN_FIELD_PATTERN}"|(?!")[^,]*+'
CSV_NEXT_FIELD_PATTERN = rf"\G({CSV_FIELD_PATTERN}),"


class ScanResult(NamedTuple):
    """Per-chunk results: whether it ends ``in_quotes``, whether it ``may_end`` a record, and its nesting depth change.

    A candidate is an actual record end if the cumulative depth from the start of the file is 0.
    """

    in_quotes: np.ndarray
    may_end: np.ndarray
    nesting: np.ndarray


class RecordSyntax(NamedTuple):
    """A file format. ``scan`` takes bytes, chunk offsets ending with the total length, and the initial quote state."""

    delimiter: str
    scan: Callable[[np.ndarray, np.ndarray, bool], ScanResult]
    first_depth: int = 0


def _find_odd_length_runs(
    data: np.ndarray, is_chunk_start: np.ndarray, byte: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of every odd-length run of ``byte`` within a chunk."""
    positions = np.flatnonzero(data == byte)
    run_starts = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | is_chunk_start[positions]
    )
    run_lengths = np.diff(run_starts, append=len(positions))
    is_odd = run_lengths % 2 == 1
    return (
        positions[run_starts[is_odd]],
        positions[run_starts[is_odd]] + run_lengths[is_odd] - 1,
    )


def _mark_chunk_starts(offsets: np.ndarray) -> np.ndarray:
    mask = np.zeros(offsets[-1] + 1, bool)
    mask[offsets] = True
    return mask


def scan_csv(data: np.ndarray, offsets: np.ndarray, in_quotes: bool) -> ScanResult:
    """Scan CSV chunks for quote state and record ends. Blank lines do not end a record.

    Doubled quotes leave the state unchanged. Any other quote closes a quoted field, but opens one only at a field's
    start. The state is thus the parity of field-start quotes since the last quote elsewhere, such as an inch mark.
    """
    is_chunk_start = _mark_chunk_starts(offsets)
    quotes, _ = _find_odd_length_runs(data, is_chunk_start, _QUOTE)
    at_field_start = is_chunk_start[quotes] | (data[quotes - 1] == _COMMA)
    quote_counts = np.arange(1, len(quotes) + 1)
    last_reset = np.maximum.accumulate(
        np.where(at_field_start, -int(in_quotes), quote_counts)
    )
    quote_states = np.append(in_quotes, (quote_counts - last_reset) % 2 == 1)[
        np.searchsorted(quotes, offsets[1:])
    ]

    lengths = np.diff(offsets)
    is_blank = lengths == 0
    is_blank[lengths == 1] = data[offsets[:-1][lengths == 1]] == _RETURN
    return ScanResult(quote_states, ~quote_states & ~is_blank, np.zeros_like(lengths))


def scan_json(data: np.ndarray, offsets: np.ndarray, in_quotes: bool) -> ScanResult:
    """Scan JSON chunks, deriving quote state from unescaped quote parity and nesting from unquoted braces."""
    is_chunk_start = _mark_chunk_starts(offsets)
    _, backslashes = _find_odd_length_runs(data, is_chunk_start, _BACKSLASH)
    escaped = backslashes[~is_chunk_start[backslashes + 1]] + 1
    is_quote = data == _QUOTE
    is_quote[escaped] = False
    quotes = np.flatnonzero(is_quote)

    def is_quoted(positions: np.ndarray) -> np.ndarray:
        return (np.searchsorted(quotes, positions) + in_quotes) % 2 == 1

    braces = np.flatnonzero(data == _CLOSING_BRACE)
    quote_states = is_quoted(offsets)
    closing_counts = np.diff(np.searchsorted(braces[~is_quoted(braces)], offsets))
    return ScanResult(
        quote_states[1:], ~quote_states[1:], ~quote_states[:-1] - closing_counts
    )


CSV_SYNTAX = RecordSyntax("\n", scan_csv)
CSV_CR_SYNTAX = RecordSyntax("\r", scan_csv)
# Each chunk counts its preceding opening brace. A file's first chunk has none, so the depth starts at -1.
JSON_SYNTAX = RecordSyntax("{", scan_json, first_depth=-1)
