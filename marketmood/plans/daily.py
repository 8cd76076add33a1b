"""Queries that aggregate news sentiment and join it to daily price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmood.functions.dates import publication_timestamp
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.bars import clean_bars
from marketmood.operators.coverage import (
    lagged_correlations,
    news_coverage,
    next_returns_by_sentiment,
    unmatched_news_days,
)
from marketmood.operators.daily_sentiment import (
    INTERACTIONS,
    attach_sentiment,
    lagged_sentiment,
    aggregate_daily_sentiment,
    aggregate_by_trading_day,
    with_volume_interactions,
)
from marketmood.operators.event_studies import (
    compute_news_spike_returns,
    with_price_reaction,
)
from marketmood.operators.features import (
    SENTIMENT_LAG_INPUTS,
    join_returns_and_sentiment,
)
from marketmood.operators.indicators import with_indicators
from marketmood.plans.inputs import load_bars, load_daily_sentiment
from marketmood.schemas import COMBINED_SCHEMA, TICKER_DATE_KEY
from marketmood.sources.csv_files import read_output_csv, write_csv
from marketmood.sources.raw_inputs import read_feed, read_price_files, read_scored_news
from marketmood.stages.layout import OutputLayout


def _load_returns_and_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_returns_and_sentiment(
        load_bars(spark, data_dir), load_daily_sentiment(spark, data_dir)
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the scored news archive into nine metrics per ticker and day."""
    return load_daily_sentiment(spark, data_dir)


def daily_sentiment_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, filter, clean, score and aggregate the raw feed in one job, with a single shuffle of daily totals."""
    return aggregate_daily_sentiment(
        NewsScorer.load(spark, data_dir).score_feed(read_feed(spark, data_dir))
    )


def join_bars_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to its daily sentiment, defaulting to neutral on days without news."""
    return attach_sentiment(
        load_bars(spark, data_dir), load_daily_sentiment(spark, data_dir)
    )


def combine_price_files_with_news(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add sentiment and returns to the bars from the price files, write them as CSV and return the written rows."""
    sentiment_df = load_daily_sentiment(spark, data_dir)
    path = OutputLayout.at(spark, output_dir).combined
    write_csv(
        join_returns_and_sentiment(
            clean_bars(read_price_files(spark, data_dir).rows(), version="line_id"),
            sentiment_df,
        ),
        path,
    )
    return read_output_csv(spark, path, COMBINED_SCHEMA)


def sentiment_by_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per bar, rolling weekend and holiday news forward to the next trading day."""
    return aggregate_by_trading_day(
        load_bars(spark, data_dir), read_scored_news(spark, data_dir)
    )


def news_days_without_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news days excluded from the model for having no matching bar, with the reason for each."""
    return unmatched_news_days(
        load_bars(spark, data_dir), read_scored_news(spark, data_dir)
    )


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute news coverage statistics per ticker."""
    return news_coverage(load_bars(spark, data_dir), read_scored_news(spark, data_dir))


def sentiment_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged sentiment, probabilities and news counts for each trading day."""
    return with_indicators(
        _load_returns_and_sentiment(spark, data_dir), lagged_sentiment()
    ).select(*TICKER_DATE_KEY, *SENTIMENT_LAG_INPUTS)


def volume_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction features between the previous trading day's sentiment and news volume."""
    return with_volume_interactions(sentiment_lags(spark, data_dir)).select(
        *TICKER_DATE_KEY, *INTERACTIONS
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's returns with same-day and lagged sentiment."""
    return lagged_correlations(_load_returns_and_sentiment(spark, data_dir))


def returns_by_news_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize next-day returns after days with negative, neutral, positive or no news, across all tickers."""
    return next_returns_by_sentiment(_load_returns_and_sentiment(spark, data_dir))


def article_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed and join each article to the return of the first session that closed after its publication."""
    scored = NewsScorer.load(spark, data_dir).score_feed(
        read_feed(spark, data_dir), carry=["datetime"]
    )
    published_at = publication_timestamp(col("datetime"), col("date")).alias(
        "published_at"
    )
    articles = scored.select("news_id", "ticker", "sentiment_label", published_at)
    return with_price_reaction(articles, load_bars(spark, data_dir))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns within five trading days of news spikes, to show whether prices lead or lag."""
    return compute_news_spike_returns(_load_returns_and_sentiment(spark, data_dir))
