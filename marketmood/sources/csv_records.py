"""Parse CSV records into typed columns, mapping fields by the names in each file's header.

If all files share a header, the column indices are literals. If headers may differ, as when a vendor's schema drifts,
Spark computes the indices per file and joins them to the records, so one job can load any number of layouts.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    expr,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from marketmood.operators.lookup import join_lookup
from marketmood.schemas import STRING, require_columns
from marketmood.sources.record_files import MalformedFileError
from marketmood.sources.record_syntax import CSV_NEXT_FIELD_PATTERN
from marketmood.workspace import prevent_filter_pushdown, materialize

_UNQUOTED_NEWLINE_PATTERN = r'\A(?:[^"\r\n]++|"[^"]*+")*+[\r\n]'


def trim_record_line(column_name: str) -> Column:
    """Strip leading blank lines and the trailing carriage return from a raw record."""
    # Trimming scans the whole string, so avoid it in the common cases.
    record = col(column_name)
    without_cr = substr(record.cast("binary"), lit(1), octet_length(record) - 1).cast(
        "string"
    )
    needs_trim = (
        record.startswith("\n") | record.startswith("\r") | record.endswith("\r\r")
    )
    return (
        when(needs_trim, btrim(record, lit("\r\n")))
        .when(record.endswith("\r"), without_cr)
        .otherwise(record)
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each ``line`` into raw ``fields``, stopping at the first field with invalid quoting."""
    line = col("line")
    matched_fields = regexp_extract_all(
        concat(line, lit(",")), lit(CSV_NEXT_FIELD_PATTERN)
    )
    return prevent_filter_pushdown(
        lines.withColumn(
            "fields",
            when(line.contains('"'), matched_fields).otherwise(split(line, ",")),
        )
    )


def with_cells(lines: DataFrame) -> DataFrame:
    """Add the unquoted ``cells`` of each ``line``, or null if a closing quote is missing or followed by text."""
    cells = when(_has_valid_quotes(), transform("fields", _unquote_field))
    return with_fields(lines).withColumn("cells", cells).drop("fields")


class HeaderBinding(NamedTuple):
    """Expressions for a record's ``header``, expected field count (``width``) and 0-based column indices (``places``).

    They are only valid on DataFrames returned by :meth:`attach`.
    """

    header: Column
    width: Column
    places: list[tuple[StructField, Column]]
    layouts: DataFrame | None = None

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the per-file layouts on ``file``, unless all files share one layout."""
        return (
            df
            if self.layouts is None
            else join_lookup(df, self.layouts, "file", "left")
        )

    def typed_columns(self) -> tuple[list[Column], Column]:
        """Return the typed columns parsed from ``fields`` and an expression for the record's parse error."""
        parse_error = (
            when(self.width.isNull(), "no_header")
            .when(~_has_valid_quotes(), "open_quote")
            .when(size("fields") > self.width, "extra_field")
            .when(size("fields") < self.width, "missing_field")
        )
        columns = []
        for field, index in self.places:
            raw_value = get("fields", index)
            value = when(raw_value != "", _unquote_field(raw_value))
            columns.append(value.try_cast(field.dataType).alias(field.name))
            if field.dataType != STRING:
                parse_error = parse_error.when(
                    (value != "") & value.try_cast(field.dataType).isNull(),
                    f"bad_{field.name}",
                )
        return columns, parse_error


class CsvHeaders:
    """The header ``line`` of each ``file`` under ``path``."""

    def __init__(self, lines: DataFrame, path: str) -> None:
        self._lines, self._path = lines, path
        self._examples = [line for (line,) in lines.select("line").distinct().take(2)]

    @property
    def run_on(self) -> bool:
        """Whether a header contains multiple records because the files were split on the wrong line ending."""
        return any(len(_parse_first_records(line)) > 1 for line in self._examples)

    def bind(
        self, schema: StructType, optional: Sequence[str], mixed_headers: bool
    ) -> HeaderBinding:
        """Map ``schema`` columns to header indices, omitting ``optional`` columns that are missing from any file.

        For duplicate header names, the first occurrence is used. If there are no files, the schema serves as the header.
        """
        required = [name for name in schema.names if name not in optional]
        if len(self._examples) > 1:
            if not mixed_headers:
                raise MalformedFileError(
                    f"The files under {self._path} have different headers: {self._examples}"
                )
            return self._bind_each(schema, required)
        names = (
            _parse_first_records(self._examples[0])[0]
            if self._examples
            else schema.names
        )
        require_columns(names, required, f"CSV input {self._path}")
        field_indices = [
            (field, lit(names.index(field.name)))
            for field in schema
            if field.name in names
        ]
        return HeaderBinding(
            lit("".join(self._examples)), lit(len(names)), field_indices
        )

    def _bind_each(self, schema: StructType, required: list[str]) -> HeaderBinding:
        cells = when(~col("line").rlike(_UNQUOTED_NEWLINE_PATTERN), col("cells"))
        headers = materialize(with_cells(self._lines).withColumn("cells", cells))
        missing_column_aggs = (
            F.min(when(~array_contains("cells", name), col("file")))
            for name in schema.names
        )
        [(malformed_file, *files_missing_column)] = headers.agg(
            expr("min(file) FILTER (WHERE cells IS NULL)"), *missing_column_aggs
        ).collect()
        if malformed_file:
            raise MalformedFileError(
                f"{malformed_file} has a damaged header, or ends its lines unlike the other files."
            )
        missing_columns = {
            name: file
            for name, file in zip(schema.names, files_missing_column, strict=True)
            if file
        }
        for file in (
            missing_columns[name] for name in required if name in missing_columns
        ):
            require_columns(
                headers.filter(col("file") == file).first()["cells"],
                required,
                f"CSV file {file}",
            )

        common_fields = {
            f"place_{index}": field
            for index, field in enumerate(schema)
            if field.name not in missing_columns
        }
        index_columns = (
            (array_position("cells", field.name) - 1).cast("int").alias(name)
            for name, field in common_fields.items()
        )
        layouts = headers.select(
            "file",
            col("line").alias("header_line"),
            size("cells").alias("width"),
            *index_columns,
        )
        field_indices = [(field, col(name)) for name, field in common_fields.items()]
        return HeaderBinding(col("header_line"), col("width"), field_indices, layouts)


def _parse_first_records(text: str) -> list[list[str]]:
    """Parse at most the first two CSV records in ``text``."""
    return list(islice(csv.reader(io.StringIO(text, newline="")), 2))


def _has_valid_quotes() -> Column:
    return octet_length(array_join("fields", ",")) >= octet_length("line")


def _unquote_field(field: Column) -> Column:
    inner = substr(field.cast("binary"), lit(2), octet_length(field) - 2).cast("string")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
