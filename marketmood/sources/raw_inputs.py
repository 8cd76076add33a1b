"""Read the collection stage's four raw sources from Parquet tables, falling back to flat files.

========  ========================  ==========================================
Source    Table                     Flat files
========  ========================  ==========================================
prices    ``price_bars.parquet``    ``prices/TICKER_prices.csv``
news      ``news_feed.parquet``     ``news_feed.csv``
phrases   ``phrase_lines.parquet``  ``phrases.csv`` (Latin-1, no header)
posts     ``coded_posts.parquet``   ``posts_train.csv`` and ``posts_valid.csv``
========  ========================  ==========================================

A CSV path may also be a directory of files. The ID column is optional in flat files; IDs are generated if it is
absent. The price directory may also be output from the collection stage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from marketmood.schemas import DOUBLE, LONG, RAW_NEWS_SCHEMA, STRING, build_schema
from marketmood.sources.csv_files import read_csv, read_csv_lines, salvage_csv
from marketmood.sources.files import exists
from marketmood.sources.json_files import read_scored_archive
from marketmood.sources.lines import read_numbered_lines
from marketmood.sources.price_files import PriceFiles, resolve_file_name
from marketmood.sources.tables import has_table, read_table, write_table
from marketmood.workspace import materialize

logger = logging.getLogger(__name__)

PRICE_FOLDER = "prices"
NEWS_FILE = "news_feed.csv"
PHRASE_FILE = "phrases.csv"
POST_FILES = {"train": "posts_train.csv", "valid": "posts_valid.csv"}
SCORED_NEWS_JSON = ("scored_news", "scored_news.json")

# Read labels as doubles: spreadsheets and dataframe libraries write 1 as 1.0 if any label is missing.
_POST_CSV_SCHEMA = build_schema(post_id=LONG, text=STRING, label=DOUBLE)


class MissingSourceError(FileNotFoundError):
    """Raised when a raw source exists neither as a table nor as flat files."""


def _resolve_source_paths(
    spark: SparkSession, input_dir: str, *names: str
) -> list[str]:
    paths = [f"{input_dir}/{name}" for name in names]
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingSourceError(f"Input not found: {', '.join(missing)}")
    return paths


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line``. IDs preserve line order across file splits."""
    lines = read_numbered_lines(spark, path).select(
        "position", resolve_file_name("file"), "text"
    )
    return lines.toDF("line_id", "file_name", "line")


def _quarantine_malformed_rows(
    df: DataFrame, error_cols: list[str], quarantine_path: str, label: str
) -> DataFrame:
    """Quarantine the ``error_cols`` of malformed rows, renaming ``damage`` to ``reason``, and return the valid rows."""
    malformed_df = (
        df.filter("damage IS NOT NULL")
        .select(error_cols)
        .withColumnRenamed("damage", "reason")
    )
    if count := write_table(malformed_df, quarantine_path).count():
        logger.warning("Set %d damaged %s aside in %s", count, label, quarantine_path)
    return df.filter("damage IS NULL")


@dataclass(frozen=True)
class _CsvSource:
    """The CSV inputs of one source. If the ``id_name`` column is absent, generated IDs increase within each input."""

    spark: SparkSession
    paths: list[str]
    schema: StructType
    id_name: str
    mixed_headers: bool

    def read(self, quarantine_path: str | None, multiline: bool) -> DataFrame:
        """Return the valid records; see :func:`read_feed` for the options."""
        if quarantine_path is None:
            return self._numbered(self._parts(read_csv, position="position")).select(
                self.schema.names
            )
        df = self._judged_records() if multiline else self._judged_lines()
        error_cols = [
            self.id_name,
            *(name for name in df.columns if name not in self.schema.names),
        ]
        return _quarantine_malformed_rows(
            df, error_cols, quarantine_path, f"line(s) of {', '.join(self.paths)}"
        ).select(self.schema.names)

    def _parts(
        self, reader: Callable[..., DataFrame], **options: str
    ) -> list[DataFrame]:
        common_options = {
            "optional": [self.id_name],
            "mixed_headers": self.mixed_headers,
        }
        return [
            reader(self.spark, path, self.schema, **common_options, **options)
            for path in self.paths
        ]

    def _numbered(self, dfs: list[DataFrame]) -> DataFrame:
        dfs_with_ids = []
        for index, df in enumerate(dfs):
            if self.id_name not in df.columns:
                df = df.withColumn(self.id_name, col("position") * len(dfs) + index)
            dfs_with_ids.append(df.drop("position"))
        return reduce(DataFrame.unionByName, dfs_with_ids)

    def _judged_lines(self) -> DataFrame:
        df = reduce(DataFrame.unionByName, self._parts(read_csv_lines))
        if self.id_name in df.columns:
            return df
        return materialize(
            df.select(monotonically_increasing_id().alias(self.id_name), "*")
        )

    def _judged_records(self) -> DataFrame:
        df = self._numbered(self._parts(salvage_csv))
        return materialize(
            df.withColumn("line", expr("IF(damage IS NULL, NULL, line)"))
        )


def read_price_files(spark: SparkSession, input_dir: str) -> PriceFiles:
    """Read the watchlist tickers' price files from the ``price_file_lines`` table, falling back to the CSV files."""
    if has_table(spark, input_dir, "price_file_lines"):
        return PriceFiles(
            *(
                read_table(spark, input_dir, name)
                for name in ("price_file_lines", "watchlist")
            )
        )
    return _read_price_folder(spark, input_dir)


def _read_price_folder(spark: SparkSession, input_dir: str) -> PriceFiles:
    [price_dir] = _resolve_source_paths(spark, input_dir, PRICE_FOLDER)
    return PriceFiles.read(spark, price_dir, read_table(spark, input_dir, "watchlist"))


def read_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read downloaded price bars. Newer versions of a bar have a higher ``bar_id``."""
    if has_table(spark, input_dir, "price_bars"):
        return read_table(spark, input_dir, "price_bars")
    return (
        _read_price_folder(spark, input_dir)
        .rows()
        .withColumnRenamed("line_id", "bar_id")
    )


def read_feed(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str | None = None,
    multiline: bool = False,
    mixed_headers: bool = False,
) -> DataFrame:
    """Read the raw news feed.

    Without ``quarantine_path``, CSV records may span lines and a malformed record raises an error. With it, malformed
    lines are written there with a ``reason``, and each line is one record unless ``multiline`` is set. All files in a
    directory must have the same header unless ``mixed_headers`` is set.
    """
    if has_table(spark, input_dir, "news_feed"):
        return read_table(spark, input_dir, "news_feed")
    paths = _resolve_source_paths(spark, input_dir, NEWS_FILE)
    return _CsvSource(spark, paths, RAW_NEWS_SCHEMA, "news_id", mixed_headers).read(
        quarantine_path, multiline
    )


def read_phrase_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labeled sentences as undecoded binary lines."""
    if has_table(spark, input_dir, "phrase_lines"):
        return read_table(spark, input_dir, "phrase_lines")
    lines = read_lines(spark, *_resolve_source_paths(spark, input_dir, PHRASE_FILE))
    return lines.selectExpr("line_id AS phrase_id", "binary(line) AS line")


def read_coded_posts(
    spark: SparkSession,
    input_dir: str,
    quarantine_path: str | None = None,
    multiline: bool = False,
    mixed_headers: bool = False,
) -> DataFrame:
    """Read label-encoded posts. CSV input requires both train and validation files; see :func:`read_feed` options."""
    if has_table(spark, input_dir, "coded_posts"):
        return read_table(spark, input_dir, "coded_posts")
    paths = _resolve_source_paths(spark, input_dir, *POST_FILES.values())
    int_label = col("label").try_cast("int")
    posts = _CsvSource(spark, paths, _POST_CSV_SCHEMA, "post_id", mixed_headers).read(
        quarantine_path, multiline
    )
    return posts.withColumn("label", when(int_label == col("label"), int_label))


def _find_scored_json_path(spark: SparkSession, input_dir: str) -> str | None:
    return next(
        (
            path
            for name in SCORED_NEWS_JSON
            if exists(spark, path := f"{input_dir}/{name}")
        ),
        None,
    )


def read_scored_news(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read scored articles from the ``scored_news`` table, falling back to JSON in the scoring stage's format."""
    if not has_table(spark, input_dir, "scored_news") and (
        path := _find_scored_json_path(spark, input_dir)
    ):
        return read_scored_archive(spark, path)
    return read_table(spark, input_dir, "scored_news")


def salvage_scored_json(
    spark: SparkSession, input_dir: str, quarantine_path: str
) -> DataFrame:
    """Recover valid articles from scored JSON and quarantine malformed fragments with their location and ``reason``."""
    path = _find_scored_json_path(spark, input_dir)
    if path is None:
        raise MissingSourceError(
            f"Input not found: {' or '.join(SCORED_NEWS_JSON)} in {input_dir}"
        )
    error_cols = ["file", "brace", "damage", "fragment"]
    articles = read_scored_archive(spark, path, salvage=True)
    return _quarantine_malformed_rows(
        articles, error_cols, quarantine_path, f"part(s) of {path}"
    ).drop(*error_cols)
