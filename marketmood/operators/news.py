"""Parse and filter raw news feed rows into dated articles for watchlist tickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from marketmood.functions.dates import publication_day, utc_month
from marketmood.functions.text import empty_to_null
from marketmood.operators.cleaning import Lexicon
from marketmood.operators.watchlist import Watchlist
from marketmood.schemas import RAW_NEWS_SCHEMA, require_columns

# Maps each article text field to its source column in the feed.
FEED_COLUMNS = {
    "ticker": "related",
    "headline": "headline",
    "text": "summary",
    "url": "url",
    "source": "source",
}


def extract_valid_articles(
    feed: DataFrame,
    watchlist: Watchlist,
    passthrough_cols: Sequence[str] = (),
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert feed rows with a valid publication time and a watchlist ticker into articles.

    An empty watchlist keeps every ticker. Empty strings become null. ``passthrough_cols`` lists extra columns to keep.
    """
    require_columns(
        feed.columns, [*RAW_NEWS_SCHEMA.names, *passthrough_cols], "The news feed"
    )
    filtered_feed = feed if watchlist.is_empty else watchlist.keep(feed, "related")
    fields = [
        empty_to_null(col(source_col)).alias(name)
        for name, source_col in FEED_COLUMNS.items()
    ]
    publication_date = publication_day(col("datetime"), date_formats).alias("date")
    return filtered_feed.select(
        "news_id", publication_date, *fields, *passthrough_cols
    ).filter("date IS NOT NULL")


def with_outcome(
    feed: DataFrame,
    watchlist: Watchlist,
    lexicon: Lexicon,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Add ``outcome``: the first match of ``bad_date``, ``unwatched_ticker`` or ``empty_text``, otherwise ``kept``."""
    has_invalid_date = publication_day(col("datetime"), date_formats).isNull()
    is_watched = col("_listed") | lit(watchlist.is_empty)
    flagged = (
        watchlist.mark(feed, "related", "_listed")
        .withColumn(
            "_reason",
            when(has_invalid_date, "bad_date").when(~is_watched, "unwatched_ticker"),
        )
        .withColumn("_text", when(col("_reason").isNull(), col("summary")))
    )
    outcome_sql = "coalesce(_reason, IF(_text = '', 'empty_text', 'kept')) AS outcome"
    return lexicon.with_processed_text(flagged, "_text", "_text").select(
        *feed.columns, expr(outcome_sql)
    )


def count_monthly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count rows by arrival month and outcome, with each outcome's share of the monthly total."""
    counts = outcomes.groupBy(
        utc_month(col("received_at")).alias("month"), "outcome"
    ).agg(count("*").alias("n"))
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("month"))
    )
