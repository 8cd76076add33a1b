"""Read per-ticker price files, each with its own header, from disk or from a table of lines.

Spark's CSV reader applies one column order to all files in a read. This module instead joins each record to the column
positions from its file's header, so any number of files and layouts load in one job.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_size,
    bool_or,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    regexp_replace,
    replace,
    size,
    split,
    split_part,
    transform,
    url_decode,
    when,
)

from marketmood.functions.dates import written_day
from marketmood.functions.numbers import parse_number
from marketmood.operators.lookup import join_lookup
from marketmood.schemas import OHLCV_COLUMNS
from marketmood.sources.csv_records import trim_record_line, with_cells
from marketmood.sources.record_files import RecordFiles
from marketmood.sources.record_syntax import CSV_SYNTAX, CSV_CR_SYNTAX
from marketmood.workspace import prevent_filter_pushdown, materialize

logger = logging.getLogger(__name__)

FILE_SUFFIX = "_prices.csv"
# Maps output columns to CSV headers. If there is no Date header, the date is read from the first column.
HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
    "adj_close": "Adj Close",
}

_UNQUOTED_CR_PATTERN = r'\A(?:[^"\r]++|"[^"]*+")*+\r'
_EXTRA_CELLS_EXPR = "transform_values(extras_at, (title, place) -> nullif(get(cells, place - 1), '')) AS extras"


def resolve_file_name(uri_col: str) -> Column:
    """Extract the file name, mapping the collection stage's ``symbol=TICKER`` partitions to price file names."""
    # Spark reports paths as URIs, where a plus sign is literal. The symbol was already encoded twice before that.
    path = url_decode(replace(uri_col, lit("+"), lit("%2B")))
    parent_dir, name = (split_part(path, lit("/"), lit(index)) for index in (-2, -1))
    symbol = regexp_replace(parent_dir, "^symbol=(__HIVE_DEFAULT_PARTITION__$)?", "")
    ticker = url_decode(replace(symbol, lit("%25"), lit("%")))
    return when(
        parent_dir.startswith("symbol="), concat(ticker, lit(FILE_SUFFIX))
    ).otherwise(name)


def _read_file_cells(files: RecordFiles, selected_files: DataFrame) -> DataFrame:
    """Parse the records of ``selected_files``. A file with an unterminated quote yields one row with null cells."""
    records = with_cells(
        files.records.select("file", "position", trim_record_line("text").alias("line"))
    )
    incomplete_files = files.files.filter("NOT is_whole").select("file")
    lines = records.unionByName(incomplete_files, allowMissingColumns=True)
    joined = join_lookup(
        lines,
        selected_files.select("file", resolve_file_name("file").alias("file_name")),
        "file",
    )
    return joined.selectExpr("position AS line_id", "file_name", "cells")


class PriceFiles:
    """Parses and validates the price files of watchlist tickers, or of all tickers if no watchlist is given.

    ``lines`` has ``line_id``, ``file_name``, and either a ``line`` to split on every comma or parsed ``cells``. Null
    cells indicate a record with malformed quoting, which invalidates its entire file.
    """

    def __init__(self, lines: DataFrame, watchlist: DataFrame | None = None) -> None:
        if "cells" not in lines.columns:
            lines = lines.filter("line != ''").withColumn("cells", split("line", ","))
        self._lines = lines.filter(col("file_name").endswith(FILE_SUFFIX)).selectExpr(
            "line_id",
            f"left(file_name, length(file_name) - {len(FILE_SUFFIX)}) AS ticker",
            "cells",
        )
        self._files = materialize(
            self._inspect(self._lines if watchlist is None else watchlist)
        )

    @classmethod
    def read(
        cls, spark: SparkSession, price_dir: str, watchlist: DataFrame | None = None
    ) -> PriceFiles:
        """Read the CSV files under a directory. Quoted headers and cells may contain commas, quotes and line breaks.

        Each file's record delimiter (LF or bare CR) is detected from its header.
        """
        files = RecordFiles(spark, price_dir, CSV_SYNTAX)
        headers = files.openings().filter("number = 0")
        cr_files = headers.filter(
            trim_record_line("text").rlike(_UNQUOTED_CR_PATTERN)
        ).select("file")
        if cr_files.isEmpty():
            lines = _read_file_cells(files, files.files)
        else:
            lines = _read_file_cells(
                files, files.files.join(cr_files, "file", "left_anti")
            )
            lines = lines.union(
                _read_file_cells(RecordFiles(spark, price_dir, CSV_CR_SYNTAX), cr_files)
            )
        return cls(materialize(lines), watchlist)

    def _inspect(self, watchlist: DataFrame) -> DataFrame:
        """Return the file status, line count and 1-based column positions (0 if absent) per watchlist ticker."""
        file_stats = self._lines.groupBy("ticker").agg(
            min_by("cells", "line_id").alias("header"),
            F.min("line_id").alias("header_id"),
            F.max(array_size("cells")).alias("widest"),
            bool_or(col("cells").isNull()).alias("is_garbled"),
            (count("*") - 1).alias("data_lines"),
        )
        positions = {
            f"{name}_at": array_position("header", header).cast("int")
            for name, header in HEADERS.items()
        }
        status = (
            when(col("is_garbled"), "open_quote")
            .when(col("header").isNull(), "missing")
            .when(least(*(f"{name}_at" for name in OHLCV_COLUMNS)) == 0, "bad_header")
            .when(col("widest") > size("header"), "ragged")
            .otherwise("loaded")
        )
        required_positions = array("date_at", *(f"{name}_at" for name in OHLCV_COLUMNS))
        first_positions = transform(
            array_remove("header", ""), lambda name: array_position("header", name)
        )
        extra_positions = array_except(
            first_positions.cast("array<int>"), required_positions
        )
        extras = map_from_arrays(
            transform(extra_positions, lambda i: element_at("header", i)),
            extra_positions,
        )
        return (
            watchlist.select("ticker")
            .distinct()
            .join(file_stats, "ticker", "left")
            .withColumns(positions)
            .withColumn("date_at", greatest("date_at", lit(1)))
            .select(
                "ticker",
                status.alias("status"),
                "data_lines",
                "header_id",
                *positions,
                extras.alias("extras_at"),
            )
        )

    def _parsed(self, *exprs: str) -> DataFrame:
        """Parse the data lines of the loadable files, setting invalid cells to null."""
        raw = (
            join_lookup(self._lines, self._files.filter("status = 'loaded'"), "ticker")
            .filter("line_id > header_id")
            .selectExpr(
                "line_id",
                "ticker",
                *(f"get(cells, {name}_at - 1) AS {name}" for name in HEADERS),
                *exprs,
            )
        )
        parsers = {
            name: written_day if name == "date" else parse_number for name in HEADERS
        }
        return prevent_filter_pushdown(
            raw.withColumns({name: parse(col(name)) for name, parse in parsers.items()})
        )

    def rows(self, with_extras: bool = False) -> DataFrame:
        """Return rows with a valid date and OHLCV values, without deduplicating. Log warnings for skipped files.

        ``with_extras`` adds an ``extras`` map from each additional header to its raw value (null if empty or missing).
        """
        skipped = (
            self._files.filter("status != 'loaded'")
            .groupBy("status")
            .agg(count("*"), F.min("ticker"))
        )
        for status, file_count, example in sorted(skipped.collect()):
            logger.warning(
                "Skipping %d price file(s) (%s), such as %s%s",
                file_count,
                status,
                example,
                FILE_SUFFIX,
            )
        extra_exprs = [_EXTRA_CELLS_EXPR] if with_extras else []
        return self._parsed(*extra_exprs).dropna(subset=["date", *OHLCV_COLUMNS])

    def extra_columns(self) -> DataFrame:
        """Return ``ticker`` and ``column_name`` for each distinct additional column in each loadable file."""
        loaded = self._files.filter("status = 'loaded'")
        return loaded.select(
            "ticker", explode(map_keys("extras_at")).alias("column_name")
        )

    def audit(self) -> DataFrame:
        """Report each watchlist ticker's load status and its counts of bad-date, bad-number and valid rows."""
        has_ohlcv = " AND ".join(f"{name} IS NOT NULL" for name in OHLCV_COLUMNS)
        counts = (
            self._parsed()
            .groupBy("ticker")
            .agg(
                expr("count_if(date IS NULL) AS bad_dates"),
                expr(
                    f"count_if(date IS NOT NULL AND NOT ({has_ohlcv})) AS bad_numbers"
                ),
                expr(f"count_if(date IS NOT NULL AND {has_ohlcv}) AS kept_rows"),
            )
        )
        return (
            self._files.select("ticker", "status", "data_lines")
            .join(counts, "ticker", "left")
            .fillna(0)
        )
