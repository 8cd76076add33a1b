"""Daily sentiment aggregation per ticker and alignment with trading days.

Articles are first aggregated into *totals* (counts and sums), from which the nine *measures* are derived. Totals are
additive across days, loads and micro-batches, and partial aggregation before the shuffle avoids skew on hot tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)

from marketmood.functions.numbers import finite_or_null
from marketmood.functions.windows import lag_by_ticker
from marketmood.operators.indicators import Indicator
from marketmood.schemas import (
    TICKER_DATE_KEY,
    DOUBLE,
    INPUT_TABLE_SCHEMAS,
    LABELS,
    LONG,
    SENTIMENT_METRICS_SCHEMA,
    require_columns,
    build_schema,
)

MEASURE_COLUMNS = tuple(SENTIMENT_METRICS_SCHEMA.names)
TOTAL_COLUMNS = (
    "news_volume",
    *(f"count_{label}" for label in LABELS),
    *(f"prob_{label}_count" for label in LABELS),
    *(f"prob_{label}_sum" for label in LABELS),
)
TOTALS_SCHEMA = build_schema(
    **{name: DOUBLE if name.endswith("_sum") else LONG for name in TOTAL_COLUMNS}
)
SENTIMENT_LAG_ROWS = (1, 3, 5)
# Defaults for days without news: uniform class probabilities and zero for all other measures.
NO_NEWS_DEFAULTS = {
    name: 1 / 3 if name.startswith("prob_") else 0 for name in MEASURE_COLUMNS
}

# Each interaction feature multiplies a lag-1 measure by the lag-1 news volume.
INTERACTIONS = {
    "sentiment_volume_interaction": "avg_sentiment_lag1",
    "positive_volume_interaction": "prob_positive_mean_lag1",
    "negative_volume_interaction": "prob_negative_mean_lag1",
    "spread_volume_interaction": "sentiment_spread_lag1",
}


def article_total_aggs() -> list[Column]:
    """Return aggregate expressions that compute ``TOTAL_COLUMNS`` from scored articles."""
    finite_probs = {
        label: finite_or_null(col(f"sentiment_prob_{label}")) for label in LABELS
    }
    return [
        count("text").alias("news_volume"),
        *(
            count_if(col("sentiment_label") == label).alias(f"count_{label}")
            for label in LABELS
        ),
        *(count(finite_probs[label]).alias(f"prob_{label}_count") for label in LABELS),
        *(F.sum(finite_probs[label]).alias(f"prob_{label}_sum") for label in LABELS),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def measures_from_totals() -> list[Column]:
    """Return expressions that derive the nine measures from the totals. A mean is null if its count is zero."""
    positive = col("count_positive")
    negative = col("count_negative")
    neutral = col("count_neutral")
    derived = {
        f"prob_{label}_mean": try_divide(f"prob_{label}_sum", f"prob_{label}_count")
        for label in LABELS
    }
    derived["avg_sentiment"] = try_divide(
        positive - negative, positive + negative + neutral
    )
    derived["sentiment_spread"] = (
        derived["prob_positive_mean"] - derived["prob_negative_mean"]
    )
    return [derived.get(name, col(name)).alias(name) for name in MEASURE_COLUMNS]


def aggregate_daily_totals(scored_news: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals and any ``extra_aggs`` per ticker and date, excluding articles where either key is null."""
    require_columns(
        scored_news.columns, INPUT_TABLE_SCHEMAS["scored_news"].names, "The scored news"
    )
    return (
        scored_news.filter("ticker IS NOT NULL AND date IS NOT NULL")
        .groupBy(*TICKER_DATE_KEY)
        .agg(*article_total_aggs(), *extra_aggs)
    )


def convert_totals_to_measures(totals: DataFrame) -> DataFrame:
    """Replace the totals with the nine measures, followed by any other non-key columns."""
    passthrough_cols = [
        name
        for name in totals.columns
        if name not in (*TICKER_DATE_KEY, *TOTAL_COLUMNS)
    ]
    return totals.select(*TICKER_DATE_KEY, *measures_from_totals(), *passthrough_cols)


def aggregate_daily_sentiment(scored_news: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the nine measures and any ``extra_aggs`` per ticker and publication date."""
    return convert_totals_to_measures(aggregate_daily_totals(scored_news, *extra_aggs))


def fill_no_news(df: DataFrame) -> DataFrame:
    """Fill null measures with the neutral values in ``NO_NEWS_DEFAULTS``."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in NO_NEWS_DEFAULTS.items()}
    )


def attach_sentiment(bars: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Left join daily measures to bars and fill nulls with neutral defaults. News on days without a bar is ignored."""
    return fill_no_news(
        bars.join(
            daily_sentiment.select(*TICKER_DATE_KEY, *MEASURE_COLUMNS),
            list(TICKER_DATE_KEY),
            "left",
        )
    )


def aggregate_by_trading_day(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Compute the measures per bar, rolling news from days without a bar forward to the ticker's next bar.

    Trading days and news days are unioned into one timeline per ticker to avoid a range join.
    """
    daily_totals = aggregate_daily_totals(scored_news, count("*").alias("articles"))
    sessions = bars.select(*TICKER_DATE_KEY, col("date").alias("session"))
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("date"))
    rolled_forward_count = when(
        col("date") < col("session"), col("articles")
    ).otherwise(0)
    return convert_totals_to_measures(
        daily_totals.unionByName(sessions, allowMissingColumns=True)
        .withColumn("session", F.min("session").over(date_desc_window))
        .filter("articles IS NOT NULL AND session IS NOT NULL")
        .groupBy("ticker", "session")
        .agg(*merge_total_aggs(), F.sum(rolled_forward_count).alias("moved_rows"))
        .withColumnRenamed("session", "date")
    )


def lagged_sentiment(lags: Sequence[int] = SENTIMENT_LAG_ROWS) -> Indicator:
    """Define ``avg_sentiment`` at each lag and the other measures at lag 1; missing history gets neutral defaults."""
    measure_lags = [
        (name, lag)
        for name in MEASURE_COLUMNS
        for lag in (lags if name == "avg_sentiment" else (1,))
    ]
    return Indicator(
        {
            f"{name}_lag{lag}": lag_by_ticker(name, lag, NO_NEWS_DEFAULTS[name])
            for name, lag in measure_lags
        }
    )


def with_volume_interactions(lagged: DataFrame) -> DataFrame:
    """Add the ``INTERACTIONS`` columns. The input must have the columns from :func:`lagged_sentiment`."""
    return lagged.withColumns(
        {
            name: col(lag_col) * col("news_volume_lag1")
            for name, lag_col in INTERACTIONS.items()
        }
    )
