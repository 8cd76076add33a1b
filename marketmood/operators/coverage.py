"""News coverage of trading days and the relationship between sentiment and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    signum,
    sqrt,
    stddev_samp,
    when,
)

from marketmood.functions.labels import decode_label
from marketmood.functions.numbers import correlation
from marketmood.functions.windows import (
    trading_day_number,
    lag_by_ticker,
    lead_by_ticker,
    cumulative_by_ticker,
)
from marketmood.schemas import TICKER_DATE_KEY


def _count_articles_per_day(scored_news: DataFrame) -> DataFrame:
    valid_news = scored_news.filter("ticker IS NOT NULL AND date IS NOT NULL")
    return valid_news.groupBy(*TICKER_DATE_KEY).agg(count("*").alias("articles"))


def unmatched_news_days(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Return news days that have no bar, with a ``reason``: ``unknown_ticker``, ``outside_history`` or ``no_session``."""
    sessions = bars.select(*TICKER_DATE_KEY)
    date_ranges = sessions.groupBy("ticker").agg(
        F.min("date").alias("first_bar"), F.max("date").alias("last_bar")
    )
    reason = (
        when(col("first_bar").isNull(), "unknown_ticker")
        .when(col("date").between(col("first_bar"), col("last_bar")), "no_session")
        .otherwise("outside_history")
    )
    unmatched = _count_articles_per_day(scored_news).join(
        sessions, list(TICKER_DATE_KEY), "left_anti"
    )
    return unmatched.join(date_ranges, "ticker", "left").select(
        *TICKER_DATE_KEY, "articles", reason.alias("reason")
    )


def news_coverage(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Compute, per ticker, the share of bars that have an article with non-null text and the longest gap in bars."""
    daily_counts = bars.select(*TICKER_DATE_KEY).join(
        _count_articles_per_day(scored_news.filter("text IS NOT NULL")),
        list(TICKER_DATE_KEY),
        "left",
    )
    last_bar_with_news = cumulative_by_ticker(
        F.max(when(col("articles").isNotNull(), col("bar")).otherwise(0))
    )
    return (
        daily_counts.withColumn("bar", trading_day_number())
        .withColumn("gap", col("bar") - last_bar_with_news)
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            count("articles").alias("bars_with_news"),
            (count("articles") / count("*")).alias("coverage"),
            coalesce(F.sum("articles"), lit(0)).alias("articles"),
            F.max("gap").cast("long").alias("longest_gap"),
        )
    )


def lagged_correlations(
    combined: DataFrame, lags: Sequence[int] = (0, 1, 3, 5)
) -> DataFrame:
    """Correlate daily returns with lagged sentiment per ticker and lag. Lags are in trading days."""
    lagged_sentiments = array(
        *(lag_by_ticker("avg_sentiment", lag, 0.0) for lag in lags)
    )
    sentiment_by_lag = map_from_arrays(lit(list(lags)), "sentiments")
    return (
        combined.select("ticker", "daily_return", lagged_sentiments.alias("sentiments"))
        .select(
            "ticker",
            "daily_return",
            explode(sentiment_by_lag).alias("lag_rows", "sentiment"),
        )
        .groupBy("ticker", "lag_rows")
        .agg(
            count("*").alias("n"),
            correlation(col("daily_return"), col("sentiment")).alias("r"),
        )
    )


def next_returns_by_sentiment(combined: DataFrame) -> DataFrame:
    """Summarize next-trading-day returns by sentiment sign, with days without news as the baseline."""
    tone = decode_label(signum("avg_sentiment").cast("int") + 1)
    next_returns = combined.select(
        when(col("news_volume") == 0, "no_news").otherwise(tone).alias("tone"),
        lead_by_ticker("daily_return").alias("next_return"),
    )
    return (
        next_returns.filter("next_return IS NOT NULL")
        .groupBy("tone")
        .agg(
            count("*").alias("n"),
            avg("next_return").alias("mean_next_return"),
            (stddev_samp("next_return") / sqrt(count("*"))).alias("standard_error"),
            avg((col("next_return") > 0).cast("double")).alias("up_share"),
        )
    )
