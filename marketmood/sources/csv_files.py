"""Read and write RFC 4180 CSV files with headers, preserving string values exactly.

:func:`read_csv` supports multiline quoted fields and fails on malformed records. :func:`read_csv_lines` expects one
record per line, so it can flag malformed records instead. :func:`salvage_csv` supports multiline fields and flags
malformed records, at the cost of extra passes. All three split large files across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from marketmood.operators.lookup import join_lookup
from marketmood.schemas import BARS_SCHEMA
from marketmood.sources.csv_records import CsvHeaders, trim_record_line, with_fields
from marketmood.sources.csv_salvage import merge_multiline_records
from marketmood.sources.files import require_paths
from marketmood.sources.lines import read_numbered_lines
from marketmood.sources.record_files import RecordFiles
from marketmood.sources.record_syntax import CSV_SYNTAX, CSV_CR_SYNTAX
from marketmood.workspace import materialize

# Unicode noncharacter used as a placeholder for reader options that cannot be disabled.
_SENTINEL_CHAR = chr(0xFDD0)
_BYTE_ORDER_MARK = "\ufeff"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Fail if a header does not match the schema, instead of mapping columns by position.
    "enforceSchema": False,
    # By default "" would be read as null, and NUL characters inside quotes would be treated as escapes.
    "nullValue": _SENTINEL_CHAR,
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "recursiveFileLookup": True,
}


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**_READ_OPTIONS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, overwriting any existing output."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_output_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read this module's output. Spark's built-in reader suffices, as each file is well-formed and fits one task."""
    require_paths(spark, path)
    return _create_csv_reader(spark).schema(schema).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Sequence[str] = (),
    position: str | None = None,
    mixed_headers: bool = False,
) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring column order and extra columns.

    All files under ``path`` must have the same header unless ``mixed_headers`` is set. Only ``optional`` columns may
    be missing from a header, in which case they are omitted from the result. If ``position`` is given, a column with
    that name is added whose values increase in file and record order.

    Records must use the header's line ending (LF or bare CR), and blank lines are skipped. An empty field is read as
    null and ``""`` as an empty string. Quotes in unquoted fields are literal. A file that ends inside a quoted field
    fails immediately; any other malformed record fails when it is read.
    """
    line = trim_record_line("text").alias("line")
    for syntax in (CSV_SYNTAX, CSV_CR_SYNTAX):
        files = RecordFiles(spark, path, syntax)
        headers = CsvHeaders(
            files.openings().filter("number = 0").select("file", line), path
        )
        if not headers.run_on:
            break
    files.require_whole("ends inside a quoted field")
    binding = headers.bind(schema, optional, mixed_headers)

    records = binding.attach(
        with_fields(
            files.records.filter("number > 0").select(
                "file", "number", "position", line
            )
        )
    )
    columns, parse_error = binding.typed_columns()
    error_message = format_string(
        "Record %d of %s is damaged (%s).", "number", "file", parse_error
    )
    valid_records = records.filter(
        assert_true(parse_error.isNull(), error_message).isNull()
    )
    return valid_records.select(
        *columns, *([col("position").alias(position)] if position else [])
    )


def read_csv_lines(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Sequence[str] = (),
    mixed_headers: bool = False,
) -> DataFrame:
    """Read like :func:`read_csv`, but parse each line independently and add ``line`` and ``damage`` columns.

    ``damage`` is null for valid records. Otherwise it is ``open_quote``, ``extra_field``, ``missing_field``, or
    ``bad_<column>`` for a value of the wrong type. Fields before the error are still parsed; blank lines are skipped.
    """
    require_paths(spark, path)
    raw_lines = spark.read.text(path, recursiveFileLookup=True)
    line_columns = {
        "file": col("_metadata.file_path"),
        "line": ltrim("value", lit(_BYTE_ORDER_MARK)),
    }
    lines = raw_lines.withColumns(line_columns).filter("line != ''")
    first_block_lines = lines.filter("_metadata.file_block_start = 0").withColumn(
        "order", monotonically_increasing_id()
    )
    headers = CsvHeaders(
        first_block_lines.groupBy("file").agg(min_by("line", "order").alias("line")),
        path,
    )
    binding = headers.bind(schema, optional, mixed_headers)

    records = (
        binding.attach(lines.select(*line_columns))
        .filter(~col("line").eqNullSafe(binding.header))
        .drop("file")
    )
    columns, parse_error = binding.typed_columns()
    return with_fields(records).select(*columns, "line", parse_error.alias("damage"))


def salvage_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Sequence[str] = (),
    mixed_headers: bool = False,
) -> DataFrame:
    """Read like :func:`read_csv_lines`, but allow multiline records with valid quoting and the expected field count.

    Each row also has its ``file``, its starting ``line_number``, and a ``position`` that increases across all files.
    Well-formed files yield the same records as :func:`read_csv`, but the header must fit on one line. Records with
    invalid quoting or the wrong field count are parsed line by line, so any line that looks like a record is kept.
    """
    header = F.min(struct("position", "line")).alias("header")
    for syntax in (CSV_SYNTAX, CSV_CR_SYNTAX):
        lines = read_numbered_lines(spark, path, syntax.delimiter).withColumn(
            "line", trim_record_line("text")
        )
        files = materialize(lines.filter("line != ''").groupBy("file").agg(header))
        headers = CsvHeaders(files.select("file", "header.line"), path)
        if not headers.run_on:
            break
    binding = headers.bind(schema, optional, mixed_headers)

    header_info = {
        "is_header": expr("position = header.position"),
        "width": binding.width,
    }
    records = merge_multiline_records(
        binding.attach(join_lookup(lines, files, "file")).withColumns(header_info),
        syntax.delimiter,
    )
    parsed_records = with_fields(
        records.withColumn("line", trim_record_line("text"))
        .drop("text")
        .filter("line != ''")
    )
    columns, parse_error = binding.typed_columns()
    return binding.attach(parsed_records).select(
        *columns, "line", parse_error.alias("damage"), "file", "line_number", "position"
    )


def format_csv_field(value: Column, always_quote: Column | bool = False) -> Column:
    """Format a CSV field, leaving nulls blank and quoting strings that are empty or contain a separator or quote."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return coalesce(
        when(value.rlike(r'\A\z|[,"\r\n]') | always_quote, quoted), value, lit("")
    )


def write_bars_by_ticker(bars: DataFrame, path: str) -> None:
    """Write one date-sorted CSV file per ticker under ``symbol=<ticker>``, overwriting all existing partitions."""
    num_partitions = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        bars.select(
            *(col(name).alias(name.title()) for name in BARS_SCHEMA.names),
            url_encode("ticker").alias("symbol"),
        )
        .repartition(num_partitions, "symbol")
        .sortWithinPartitions("symbol", "date")
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS, partitionOverwriteMode="static")
        .partitionBy("symbol")
        .csv(path)
    )
