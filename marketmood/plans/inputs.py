"""Loaders for the cleaned inputs shared by the queries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators.bars import clean_bars
from marketmood.operators.cleaning import Lexicon
from marketmood.operators.corpus import build_corpus, decode_posts, parse_phrases
from marketmood.operators.daily_sentiment import aggregate_daily_sentiment
from marketmood.operators.news import extract_valid_articles
from marketmood.operators.watchlist import Watchlist
from marketmood.sources.raw_inputs import (
    MissingSourceError,
    read_coded_posts,
    read_downloads,
    read_feed,
    read_phrase_lines,
    read_scored_news,
)

logger = logging.getLogger(__name__)

# The default as-of date is fixed so that reruns select the same bars.
DEFAULT_AS_OF = date(2025, 1, 6)


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid price bars, deduplicated by ticker and date."""
    return clean_bars(read_downloads(spark, data_dir))


def load_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scored news archive into nine sentiment metrics per ticker and date."""
    return aggregate_daily_sentiment(read_scored_news(spark, data_dir))


def load_articles(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Load feed articles that have a valid date and a ticker on the watchlist."""
    return extract_valid_articles(
        read_feed(spark, data_dir),
        Watchlist.load(spark, data_dir),
        date_formats=date_formats,
    )


def load_corpora(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the labeled corpora with string labels and raw text, skipping missing sources."""
    loaders = {
        "phrases": (read_phrase_lines, parse_phrases),
        "posts": (read_coded_posts, decode_posts),
    }
    corpora = {}
    for name, (read, parse) in loaders.items():
        try:
            corpora[name] = parse(read(spark, data_dir))
        except MissingSourceError as exc:
            logger.warning("Going on without the %s. %s", name, exc)
    return corpora


def load_corpus(
    spark: SparkSession, data_dir: str, lexicon: Lexicon | None = None
) -> DataFrame:
    """Load the cleaned training texts from all available corpora."""
    return build_corpus(
        load_corpora(spark, data_dir), lexicon or Lexicon.load(spark, data_dir)
    )
