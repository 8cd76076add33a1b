"""Recover valid records from malformed CSV that may contain multiline records.

A single missing quote inverts the quoting state for the rest of a file, so quote parity is unreliable here. The result
matches a sequential parser that accepts a record starting on the current line if it has valid quoting and the header's
field count, and otherwise rejects only that line. Spark computes this in parallel:

1. Parse each line containing a quote twice: as the start of a record, and as the continuation of a quoted field. A line
   on which the continued record must end, validly or not, is a *stop*. Stops split the file into *segments*.
2. A record opened in a segment ends at the next stop, so a running field count and one join yield the candidate spans.
3. A stop may itself start a candidate, which is discarded if the previous record consumed that line. In a chain of such
   overlapping candidates, a running maximum selects every other one.

Records and malformed regions can be of any length, and only lines belonging to the same record are ever grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, regexp_count

from marketmood.operators.ordering import with_running_aggregates
from marketmood.sources.lines import merge_lines
from marketmood.sources.record_syntax import (
    CSV_FIELD_PATTERN,
    CSV_NEXT_FIELD_PATTERN,
    CSV_OPEN_FIELD_PATTERN,
)
from marketmood.workspace import materialize

_OPEN_RECORD_PATTERN = rf"\A(?:(?:{CSV_FIELD_PATTERN}),)*+{CSV_OPEN_FIELD_PATTERN}\z"
_COMPLETE_RECORD_PATTERN = rf"\A(?:(?:{CSV_FIELD_PATTERN}),)*+(?:{CSV_FIELD_PATTERN})\z"


def merge_multiline_records(lines: DataFrame, delimiter: str) -> DataFrame:
    """Merge each valid multiline record into its first line, leaving other lines unchanged.

    ``lines`` holds numbered lines with three extra columns: ``is_header``, ``width`` (the header's field count) and
    ``line`` (the text without its carriage return). The result excludes header rows and those three columns.
    """
    return merge_lines(
        lines.filter("NOT is_header"),
        _resolve_overlaps(_find_candidate_spans(_with_parse_states(lines))),
        delimiter,
    )


def _count_complete_fields(line: Column) -> Column:
    return regexp_count(concat(line, lit(",")), lit(CSV_NEXT_FIELD_PATTERN)).cast(
        "long"
    )


def _with_parse_states(lines: DataFrame) -> DataFrame:
    """Parse headers and lines containing quotes both as a record start and as a quoted field's continuation.

    As a start, a line ``opens`` a quoted field after ``lead`` complete fields. As a continuation, it completes ``more``
    fields. A header is a stop that closes no record, which prevents records from spanning files.
    """
    line = col("line")
    is_header = col("is_header")
    continuation = concat(lit('"'), line)
    return lines.filter(line.contains('"') | is_header).select(
        "position",
        "width",
        (~is_header & line.rlike(_OPEN_RECORD_PATTERN)).alias("opens"),
        _count_complete_fields(line).alias("lead"),
        (is_header | ~continuation.rlike(_OPEN_RECORD_PATTERN)).alias("stops"),
        (~is_header & continuation.rlike(_COMPLETE_RECORD_PATTERN)).alias("closes"),
        _count_complete_fields(continuation).alias("more"),
    )


def _find_candidate_spans(parse_states: DataFrame) -> DataFrame:
    """Return the ``last`` line and earliest starts (``on_stop``, ``after_stop``) per ``segment`` with a valid record."""
    running_counts = with_running_aggregates(
        parse_states,
        "position",
        F.sum,
        segment=col("stops").cast("long"),
        seen=col("more"),
    )
    running_counts = running_counts.fillna(0, ["segment", "seen"])
    starts = running_counts.filter("opens AND lead < width").selectExpr(
        "segment + int(stops) AS segment",
        "seen + more - lead AS fields_before",
        "position",
        "stops",
    )
    ends = running_counts.filter("closes").selectExpr(
        "segment", "seen + more - width AS fields_before", "position AS last"
    )
    matched_spans = starts.join(ends, ["segment", "fields_before"]).groupBy(
        "segment", "last"
    )
    return matched_spans.agg(
        expr("min(position) FILTER (WHERE stops) AS on_stop"),
        expr("min(position) FILTER (WHERE NOT stops) AS after_stop"),
    )


def _resolve_overlaps(candidates: DataFrame) -> DataFrame:
    """Select non-overlapping records and return the ``first`` and ``last`` line of each.

    A segment always yields a record if the previous segment has no candidate, or if the record can start after the stop.
    """
    candidates = materialize(candidates)
    with_predecessor = candidates.join(
        candidates.selectExpr("segment + 1 AS segment", "true AS follows"),
        "segment",
        "left",
    )
    anchor_segment = expr(
        "IF(follows IS NULL OR after_stop IS NOT NULL, segment, NULL)"
    )
    first_expr = "IF(follows AND (segment - last_sure) % 2 = 1, after_stop, coalesce(on_stop, after_stop)) AS first"
    return (
        with_running_aggregates(
            with_predecessor, "segment", F.max, last_sure=anchor_segment
        )
        .selectExpr(first_expr, "last")
        .filter("first IS NOT NULL")
    )
