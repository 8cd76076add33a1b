"""Queries that collect, load and audit the raw sources."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from marketmood.functions.dates import publication_day, publication_format
from marketmood.operators.cleaning import Lexicon
from marketmood.operators.news import count_monthly_outcomes, with_outcome
from marketmood.operators.watchlist import Watchlist
from marketmood.plans.inputs import DEFAULT_AS_OF
from marketmood.sources.raw_inputs import (
    NEWS_FILE,
    read_feed,
    read_price_files,
    salvage_scored_json,
)
from marketmood.sources.tables import table_path, write_table
from marketmood.stages.collect import CollectionSettings, Collector
from marketmood.stages.convert import convert_news
from marketmood.stages.layout import OutputLayout
from marketmood.workspace import materialize


def _create_collector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    as_of: date = DEFAULT_AS_OF,
) -> Collector:
    return Collector(
        spark, data_dir, OutputLayout.at(spark, output_dir), CollectionSettings(as_of)
    )


def collect_price_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the last five years of bars to one CSV file per watchlist ticker, and return the written rows."""
    return _create_collector(spark, data_dir, output_dir, as_of).collect("prices")


def ingest_news(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write feed articles with a valid date and a watchlist ticker as JSON records, and return the written rows."""
    return _create_collector(spark, data_dir, output_dir).collect("news")


def ingest_mixed_news(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest news like :func:`ingest_news`, from a directory of files with differing schemas."""
    settings = CollectionSettings(DEFAULT_AS_OF, mixed_headers=True)
    return Collector(
        spark, data_dir, OutputLayout.at(spark, output_dir), settings
    ).collect("news")


def salvage_scored_news(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid articles of a corrupt JSON archive to a table and return it; quarantine the rest by reason."""
    layout = OutputLayout.at(spark, output_dir)
    articles = salvage_scored_json(spark, data_dir, layout.damaged_lines("scored_news"))
    return write_table(articles, table_path(layout.salvaged, "scored_news"))


def convert_news_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert the news CSV's watchlist articles to a single JSON array in file order, and return the written rows."""
    output_path = OutputLayout.at(spark, output_dir).news_array
    return convert_news(
        spark,
        f"{data_dir}/{NEWS_FILE}",
        output_path,
        Watchlist.load(spark, data_dir),
        date_formats,
    )


def ingest_phrases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the Latin-1 sentence file's well-formed lines as UTF-8 CSV with a header, and return the written rows."""
    return _create_collector(spark, data_dir, output_dir).collect("phrases")


def ingest_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all posts as one CSV dataset with label codes mapped to names, and return the written rows."""
    return _create_collector(spark, data_dir, output_dir).collect("posts")


def collect_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the full collection stage and report the number of rows read, written and dropped per dataset."""
    return _create_collector(spark, data_dir, output_dir, as_of).collect_all()


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watchlist tickers' price files into one typed table, resolving columns from each file's header."""
    return read_price_files(spark, data_dir).rows()


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status and dropped line counts of each watchlist ticker's price file."""
    return read_price_files(spark, data_dir).audit()


def parse_news_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's publication date and detect its source format."""
    raw_datetime = col("datetime")
    feed = read_feed(spark, data_dir)
    return feed.select(
        "news_id",
        publication_format(raw_datetime).alias("kind"),
        publication_day(raw_datetime).alias("date"),
    )


def news_reject_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Quarantine feed rows rejected before scoring, with the rejection reason, and count outcomes per month."""
    watchlist = Watchlist.load(spark, data_dir)
    lexicon = Lexicon.load(spark, data_dir)
    feed = read_feed(spark, data_dir)
    # Keep all columns for rejected rows only; for accepted rows, the report needs just the arrival time.
    rejected_row = when(col("outcome") != "kept", struct(*feed.columns)).alias(
        "rejected"
    )
    classified_df = with_outcome(feed, watchlist, lexicon, date_formats)
    outcomes = materialize(classified_df.select("received_at", "outcome", rejected_row))
    rejected_df = outcomes.filter("outcome != 'kept'").selectExpr(
        "rejected.*", "outcome AS reason"
    )
    write_table(rejected_df, OutputLayout.at(spark, output_dir).quarantine)
    return count_monthly_outcomes(outcomes)
