"""Read and write JSON Lines and JSON array files. Both formats are read in parallel across tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    assert_true,
    bool_or,
    col,
    concat,
    expr,
    format_string,
    from_json,
    lit,
    map_keys,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import StructField, StructType

from marketmood.functions.dates import written_day
from marketmood.functions.labels import label_polarity
from marketmood.functions.numbers import finite_or_null
from marketmood.operators.lookup import join_lookup
from marketmood.schemas import (
    ARCHIVED_ARTICLES_SCHEMA,
    DATE,
    DOUBLE,
    INPUT_TABLE_SCHEMAS,
    STRING,
    quote_identifier,
    require_columns,
)
from marketmood.sources.files import require_paths, write_single_file
from marketmood.sources.json_salvage import (
    JSON_WHITESPACE,
    recover_records,
    truncate_after_last_brace,
)
from marketmood.sources.record_files import MalformedFileError, RecordFiles
from marketmood.sources.record_syntax import JSON_SYNTAX
from marketmood.workspace import prevent_filter_pushdown, materialize

# Most other tools load a whole array into memory, so array files are kept small.
RECORDS_PER_ARRAY = 20_000


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON Lines with ISO dates and explicit nulls, overwriting any existing output."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_json_lines`, failing on malformed records."""
    require_paths(spark, path)
    return spark.read.json(path, schema, mode="FAILFAST")


def write_json_arrays(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_ARRAY
) -> None:
    """Write one JSON array per file, for tools that expect each file to be a single document.

    Dates become midnight timestamps. NaN and infinite values, which JSON does not support, become null.
    """

    def add_array_delimiters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_written = 0
        for batch in batches:
            index_in_file = (
                rows_written + np.arange(batch.num_rows)
            ) % records_per_file
            prefix = pc.if_else(index_in_file == 0, "[\n", ",")
            suffix = pc.if_else(index_in_file == records_per_file - 1, "\n]", "")
            lines = pc.binary_join_element_wise(
                prefix, batch["line"].cast(pa.string()), suffix, ""
            )
            yield pa.record_batch({"line": lines})
            rows_written += batch.num_rows
        if rows_written == 0 or rows_written % records_per_file:
            yield pa.record_batch({"line": ["]" if rows_written else "[]"]})

    records = df.select(_serialize_record(df.schema).alias("line"))
    lines = (
        df.sparkSession.sql("SELECT '[]'")
        if df.isEmpty()
        else records.mapInArrow(add_array_delimiters, "line string")
    )
    lines.write.mode("overwrite").option("maxRecordsPerFile", records_per_file).text(
        path
    )


def write_json_array_file(
    df: DataFrame, path: str, order: str, even_if_empty: bool = True
) -> None:
    """Write a pretty-printed JSON array to a single file, overwriting any existing file.

    Values are serialized as in :func:`write_json_arrays`. Records are sorted by the ``order`` column, which must be
    unique and is excluded from the output.
    """
    record = _serialize_record(df.drop(order).schema, pretty="true")
    indented = replace(concat(lit("  "), record), lit("\n"), lit("\n  "))
    records = materialize(
        df.select(col(order).alias("order"), indented.alias("record"))
    )
    [(min_order, max_order)] = records.agg(F.min("order"), F.max("order")).collect()
    if min_order is not None:
        prefix = when(col("order") == min_order, "[\n").otherwise("")
        suffix = when(col("order") == max_order, "\n]").otherwise(",")
        write_single_file(
            records.orderBy("order").select(concat(prefix, "record", suffix)), path
        )
    elif even_if_empty:
        write_single_file(df.sparkSession.sql("SELECT '[]'"), path)


def _serialize_record(schema: StructType, **options: str) -> Column:
    columns = {field.name: col(quote_identifier(field.name)) for field in schema}
    columns |= {
        field.name: finite_or_null(columns[field.name])
        for field in schema
        if field.dataType == DOUBLE
    }
    record = struct(*(column.alias(name) for name, column in columns.items()))
    return to_json(
        record,
        {
            "ignoreNullFields": "false",
            "dateFormat": "yyyy-MM-dd'T00:00:00.000'",
            **options,
        },
    )


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read files containing either one JSON array or concatenated JSON objects, ignoring the time part of dates.

    Arrays are never loaded as a single string, regardless of indentation. If ``position`` is given, a column with that
    name holds each record's 1-based index in its file. Truncated files and non-record content raise an error, at the
    latest when the malformed part is read. An explicit schema would silently turn missing fields into nulls, so an
    error is also raised if a file has records but a ``required`` field is missing from all of them.
    """
    files = RecordFiles(spark, path, JSON_SYNTAX)
    files.require_whole("is cut short or has unbalanced braces")
    leading_records = files.openings()
    file_formats = _detect_file_formats(leading_records)
    objects = _extract_json_objects(files.records, file_formats)
    missing_fields = _get_missing_fields(
        from_json("object", "map<string, string>"), required
    )
    # The first record almost always has every required field, which avoids a full scan.
    if required and _find_file_missing_fields(
        _extract_json_objects(leading_records, file_formats).select(
            "file", missing_fields
        ),
        required,
    ):
        _require_fields(objects.select("file", missing_fields), required)

    date_columns = [field.name for field in schema if field.dataType == DATE]
    parse_schema = StructType(
        [
            StructField(field.name, STRING) if field.name in date_columns else field
            for field in schema
        ]
    )
    record = from_json("object", parse_schema, {"mode": "FAILFAST"}).alias("record")
    position_columns = [col("number").alias(position)] if position else []
    records = prevent_filter_pushdown(objects.select("number", record)).select(
        *position_columns, "record.*"
    )
    finite_columns = {
        field.name: finite_or_null(col(field.name))
        for field in schema
        if field.dataType == DOUBLE
    }
    return records.withColumns(
        {**finite_columns, **{name: written_day(col(name)) for name in date_columns}}
    )


def salvage_json(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Read scalar columns like :func:`read_json_records`, but emit a row per malformed fragment instead of failing.

    ``damage`` is null for valid records. Otherwise it is ``broken_record``, ``stray_text``, ``cut_short`` for the end
    of an unterminated array, or ``bad_<column>`` for a value of the wrong type. ``fragment`` then holds the offending
    text, located in ``file`` at or after opening brace number ``brace``.

    Missing commas and concatenated arrays are tolerated. The first key of a *nested* object must not be a column name
    or the first key in the file, or the object is treated as a new record that truncates the outer one.
    """
    record, columns = col("record"), []
    parse_error = when(record.isNull(), col("loss"))
    for field in schema:
        value = raw_value = record[field.name]
        if field.dataType == DATE:
            value = written_day(raw_value)
        elif field.dataType != STRING:
            # The parser returns NaN and infinite values in quotes.
            value = replace(raw_value, lit('"')).try_cast(field.dataType)
            parse_error = parse_error.when(
                raw_value.isNotNull() & value.isNull(), f"bad_{field.name}"
            )
        columns.append(
            (finite_or_null(value) if field.dataType == DOUBLE else value).alias(
                field.name
            )
        )

    flagged_records = recover_records(spark, path, schema.names).withColumn(
        "damage", parse_error
    )
    diagnostic_columns = (
        "damage",
        expr("IF(damage IS NULL, NULL, text) AS fragment"),
        "file",
        "brace",
    )
    result = materialize(
        flagged_records.select(
            *columns, *diagnostic_columns, _get_missing_fields(record, required)
        )
    )
    if required:
        _require_fields(result.select("file", "_absent").dropna(), required)
    return result.drop("_absent")


def _remove_whitespace(text: Column | str) -> Column:
    return translate(text, JSON_WHITESPACE, "")


def _detect_file_formats(leading_records: DataFrame) -> DataFrame:
    """Derive ``is_array`` for each file from the text before its first brace."""
    prefix = _remove_whitespace("text")
    file_prefixes = leading_records.filter("number = 0")
    is_valid = (prefix == "") | (
        prefix == when(col("records") == 1, "[]").otherwise("[")
    )
    for (file,) in file_prefixes.filter(~is_valid).select("file").take(1):
        raise MalformedFileError(f"{file} is cut short or does not hold JSON records.")
    return file_prefixes.select("file", (prefix != "").alias("is_array"))


def _extract_json_objects(records: DataFrame, file_formats: DataFrame) -> DataFrame:
    """Extract each record's JSON ``object``, validating its trailing delimiter for the file format and position."""
    suffix = substring_index("text", "}", -1)
    expected_suffix = (
        when(~col("is_array"), "")
        .when(col("number") == col("records") - 1, "]")
        .otherwise(",")
    )
    error_message = format_string(
        "%s is cut short or damaged after record %d.", "file", "number"
    )
    return (
        join_lookup(records.filter("number > 0"), file_formats, "file")
        .filter(
            assert_true(
                _remove_whitespace(suffix) == expected_suffix, error_message
            ).isNull()
        )
        .select(
            "file",
            "number",
            concat(lit("{"), truncate_after_last_brace(col("text"))).alias("object"),
        )
    )


def _get_missing_fields(record: Column, required: Sequence[str]) -> Column:
    return array_except(
        lit(list(required)).cast("array<string>"), map_keys(record)
    ).alias("_absent")


def _find_file_missing_fields(
    records: DataFrame, required: Sequence[str]
) -> list[tuple[str, list[str]]]:
    """Return at most one ``file`` where a required field never appears, along with the required fields that do."""
    present = (
        when(bool_or(~array_contains("_absent", name)), name) for name in required
    )
    fields_by_file = (
        prevent_filter_pushdown(records)
        .groupBy("file")
        .agg(array_compact(array(*present)).alias("fields"))
    )
    return fields_by_file.filter(size("fields") < len(required)).take(1)


def _require_fields(records: DataFrame, required: Sequence[str]) -> None:
    for file, present_fields in _find_file_missing_fields(records, required):
        require_columns(present_fields, required, f"JSON file {file}")


def read_scored_archive(
    spark: SparkSession, path: str, salvage: bool = False
) -> DataFrame:
    """Read scored articles from JSON files and add each article's polarity as ``sentiment_score``.

    Malformed input raises an error unless ``salvage`` is set, which adds the extra rows and columns of :func:`salvage_json`.
    """
    read_fn = salvage_json if salvage else read_json_records
    articles = read_fn(
        spark,
        path,
        ARCHIVED_ARTICLES_SCHEMA,
        required=INPUT_TABLE_SCHEMAS["scored_news"].names,
    )
    return articles.withColumn(
        "sentiment_score", label_polarity(col("sentiment_label"))
    )
