"""Recover valid records from malformed JSON, such as an array whose writer was killed and restarted.

A single missing quote or brace invalidates quote and brace counts for the rest of the file, so neither is used here:

1. Quotes inside JSON strings are escaped, so a brace followed by a quoted key and a colon cannot be inside a string.
   If the key is a column name or the first key in the file, it starts a record regardless of the preceding text.
2. Files are split into chunks at opening braces. A chunk that does not start a record is merged into the previous one,
   producing *segments* from one record start to the next. Only segments containing additional braces are shuffled.
3. Each segment is parsed independently up to its last closing brace, falling back to its first. Any remaining text is
   reported as malformed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    bool_or,
    btrim,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    rtrim,
    substr,
    substring_index,
    when,
)

from marketmood.operators.lookup import join_lookup, estimate_size_bytes
from marketmood.operators.ordering import with_running_aggregates
from marketmood.sources.lines import merge_lines, read_numbered_lines
from marketmood.workspace import prevent_filter_pushdown, materialize

JSON_WHITESPACE = " \t\r\n"

_RECORD_SEPARATOR_CHARS = JSON_WHITESPACE + ",[]"
# A string's closing quote is followed by whitespace or punctuation, which distinguishes it from a key's opening quote.
_FIRST_KEY_PATTERN = r'\A\s*+"([^\s,:\]}"][^"]*+)"\s*+:'
_FLAT_OBJECT_PATTERN = r'(?s)\A\{(?:[^"{}]++|"(?:[^"\\]++|\\.)*+")*+\}'
_RECORD_SCHEMA = "map<string, string>"


def recover_records(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Return each valid ``record`` as a string map, plus a null record with a ``loss`` reason per malformed fragment.

    Every row includes its ``file``, its ``text``, and the number of the ``brace`` that opens its segment in that file.
    """
    segments = _with_parsed_records(
        _build_segments(read_numbered_lines(spark, path, "{"), column_names)
    )
    unparsed_text = substr(col("text").cast("binary"), col("bytes_read") + 1).cast(
        "string"
    )
    remainder = btrim(unparsed_text, lit(_RECORD_SEPARATOR_CHARS))
    parse_error = when(remainder.startswith("{"), "broken_record").when(
        remainder != "", "stray_text"
    )
    flagged_segments = segments.withColumns(
        {
            "loss": when(col("stays_open"), "cut_short").otherwise(parse_error),
            "rest": remainder,
        }
    )

    error_placeholder = array_repeat(
        lit(None).cast(_RECORD_SCHEMA), col("loss").isNotNull().cast("int")
    )
    return flagged_segments.withColumn(
        "record", explode(concat("records", error_placeholder))
    ).selectExpr(
        "file",
        "line_number - 1 AS brace",
        "record",
        "IF(record IS NULL, loss, NULL) AS loss",
        "IF(record IS NULL, rest, text) AS text",
    )


def truncate_after_last_brace(text: Column) -> Column:
    """Return ``text`` up to and including its last closing brace, or an empty string if it has none."""
    num_bytes = octet_length(text) - octet_length(substring_index(text, "}", -1))
    return substr(text.cast("binary"), lit(1), num_bytes).cast("string")


def _build_segments(chunks: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Merge chunks into one ``text`` segment per record or file start, flagging unterminated arrays as ``stays_open``."""
    is_first_chunk = col("line_number") == 1
    key = regexp_extract("text", _FIRST_KEY_PATTERN, 1)
    keyed_chunks = chunks.withColumns(
        {"name": key, "opens_array": is_first_chunk & col("text").contains("[")}
    )
    ambiguous_chunks = materialize(
        keyed_chunks.filter(is_first_chunk | ~col("name").isin(*column_names)).drop(
            "text"
        )
    )
    first_key = expr(
        "max(name) FILTER (WHERE line_number = 2 AND name != '') AS first_name"
    )
    files = materialize(
        ambiguous_chunks.groupBy("file").agg(
            first_key, bool_or("opens_array").alias("is_array")
        )
    )
    size_bytes = estimate_size_bytes(files)

    continuations = join_lookup(
        ambiguous_chunks, files, "file", measured=size_bytes
    ).filter("line_number > 1 AND NOT name <=> first_name")
    running_counts = with_running_aggregates(
        continuations.select("position"), "position", F.sum, earlier=lit(1)
    )
    runs = running_counts.groupBy(expr("position - coalesce(earlier, 0) AS run"))
    spans = runs.agg(expr("min(position) - 1 AS first"), expr("max(position) AS last"))

    text = when(is_first_chunk, ltrim("text", lit(_RECORD_SEPARATOR_CHARS))).otherwise(
        concat(lit("{"), "text")
    )
    is_unterminated = (
        col("is_array")
        & col("is_last")
        & ~rtrim("text", lit(JSON_WHITESPACE)).endswith("]")
    )
    segments = join_lookup(
        merge_lines(chunks, spans, "{"), files, "file", measured=size_bytes
    )
    return segments.withColumn("stays_open", is_unterminated).withColumn("text", text)


def _with_parsed_records(segments: DataFrame) -> DataFrame:
    """Add the ``records`` parsed from the start of each segment and their length as ``bytes_read``."""
    # The parser ignores trailing content, so a sentinel field after the records confirms they were fully parsed.
    wrapper_schema = (
        f"records array<{_RECORD_SCHEMA}>, got_through boolean, rejected string"
    )
    is_valid = expr("parsed.got_through AND parsed.rejected IS NULL")
    result = segments.withColumns(
        {"records": array().cast(f"array<{_RECORD_SCHEMA}>"), "bytes_read": lit(0)}
    )
    for candidate in (
        truncate_after_last_brace(col("text")),
        regexp_extract("text", _FLAT_OBJECT_PATTERN, 0),
    ):
        unparsed_text = when(col("bytes_read") == 0, candidate)
        wrapped = concat(
            lit('{"records":['), unparsed_text, lit('],"got_through":true}')
        )
        parsed = from_json(
            wrapped, wrapper_schema, {"columnNameOfCorruptRecord": "rejected"}
        )
        parsed_columns = {
            "records": array_compact("parsed.records"),
            "bytes_read": octet_length(candidate),
        }
        updates = {
            name: when(is_valid, value).otherwise(col(name))
            for name, value in parsed_columns.items()
        }
        result = (
            prevent_filter_pushdown(result.withColumn("parsed", parsed))
            .withColumns(updates)
            .drop("parsed")
        )
    return result
