"""Feature table construction and training example generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, lit, max_by, when

from marketmood.functions.windows import (
    trading_day_number,
    lag_by_ticker,
    lead_by_ticker,
    cumulative_by_ticker,
)
from marketmood.operators import indicators
from marketmood.operators.bars import is_valid_bar, with_daily_return
from marketmood.operators.daily_sentiment import (
    INTERACTIONS,
    attach_sentiment,
    lagged_sentiment,
    with_volume_interactions,
)
from marketmood.schemas import (
    COMBINED_SCHEMA,
    TICKER_DATE_KEY,
    DOUBLE,
    LONG,
    require_columns,
    build_schema,
)

# Input features of the return models. The order is fixed.
MODEL_INPUTS = (
    "avg_sentiment_lag1",
    "avg_sentiment_lag3",
    "avg_sentiment_lag5",
    "prob_positive_mean_lag1",
    "prob_negative_mean_lag1",
    "prob_neutral_mean_lag1",
    "sentiment_spread_lag1",
    "count_positive_lag1",
    "count_negative_lag1",
    "count_neutral_lag1",
    "daily_return_lag1",
    "daily_return_lag3_avg",
    "daily_return_lag5_avg",
    "rolling_volatility_5d",
    "news_volume_lag1",
    "open",
    "high",
    "low",
    "volume",
    "sma_10",
    "sma_50",
    "ema_10",
    "ema_50",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "sentiment_volume_interaction",
    "positive_volume_interaction",
    "negative_volume_interaction",
    "spread_volume_interaction",
)
SENTIMENT_LAG_INPUTS = tuple(
    name
    for name in MODEL_INPUTS
    if "_lag" in name and not name.startswith("daily_return")
)
PRICE_INPUTS = tuple(
    name for name in MODEL_INPUTS if name not in (*SENTIMENT_LAG_INPUTS, *INTERACTIONS)
)

FEATURE_TABLE_SCHEMA = build_schema(
    COMBINED_SCHEMA,
    **{
        name: LONG if name.startswith(("count_", "news_volume")) else DOUBLE
        for name in MODEL_INPUTS
        if name not in COMBINED_SCHEMA.names
    },
)

# The longest moving average needs this many rows with a return.
WARM_UP_ROWS = 50


def price_indicators() -> list[indicators.Indicator]:
    """Return the technical indicators used in the feature table."""
    return [
        indicators.volatility(),
        indicators.simple_averages(),
        indicators.exponential_averages(),
        indicators.relative_strength(),
        indicators.macd(),
    ]


def join_returns_and_sentiment(
    bars: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Join bars with daily sentiment and add daily returns, dropping bars without a return."""
    return with_daily_return(attach_sentiment(bars, daily_sentiment)).select(
        *COMBINED_SCHEMA.names
    )


def derive_features(combined: DataFrame) -> DataFrame:
    """Add all lags and indicators to the output of :func:`join_returns_and_sentiment` and drop incomplete rows."""
    all_indicators = (
        lagged_sentiment(),
        indicators.lagged_returns(),
        *price_indicators(),
    )
    return finalize_features(indicators.with_indicators(combined, *all_indicators))


def finalize_features(lagged: DataFrame) -> DataFrame:
    """Add interaction features, select the feature table columns and drop rows missing ``sma_50`` or ``rsi``."""
    return (
        with_volume_interactions(lagged)
        .select(*FEATURE_TABLE_SCHEMA.names)
        .dropna(subset=["sma_50", "rsi"])
    )


def feature_table(bars: DataFrame, daily_sentiment: DataFrame) -> DataFrame:
    """Build the 44-column table of prices, sentiment, lags and indicators as a single lazy plan."""
    return derive_features(join_returns_and_sentiment(bars, daily_sentiment))


def get_feature_keys(bars: DataFrame) -> DataFrame:
    """Return the feature table's (ticker, date) keys without computing the features."""
    is_complete = (trading_day_number() >= WARM_UP_ROWS) & (
        cumulative_by_ticker(F.min("close")) < cumulative_by_ticker(F.max("close"))
    )
    return (
        with_daily_return(bars)
        .withColumn("complete", is_complete)
        .filter("complete")
        .select(*TICKER_DATE_KEY)
    )


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Return the latest row by date for each ticker."""
    return (
        df.withColumn("_next_date", lead_by_ticker("date"))
        .filter("_next_date IS NULL")
        .drop("_next_date")
    )


def build_training_examples(
    features: DataFrame,
    horizon: int = 1,
    inputs: Sequence[str] = MODEL_INPUTS,
    keep_open: bool = False,
) -> DataFrame:
    """Pair each row's inputs with the date and return ``horizon`` rows later, as ``target_date`` and ``target``.

    A horizon of 0 leaks the target into several inputs, so a model can explain returns but not forecast them.
    ``keep_open`` also keeps each ticker's trailing unlabeled rows, where both target columns are null.
    """
    require_columns(
        features.columns,
        [*TICKER_DATE_KEY, *inputs, "daily_return"],
        "The feature table",
    )
    if horizon == 0:
        return features.selectExpr(
            *TICKER_DATE_KEY, *inputs, "date AS target_date", "daily_return AS target"
        )
    targets = lead_by_ticker("date", horizon).alias("target_date"), lead_by_ticker(
        "daily_return", horizon
    ).alias("target")
    examples = features.select(*TICKER_DATE_KEY, *inputs, *targets)
    return examples if keep_open else examples.filter("target_date IS NOT NULL")


def count_dropped_rows(raw_bars: DataFrame) -> DataFrame:
    """Count raw rows per ticker by the first reason they are excluded from the feature table."""
    valid_id = when(is_valid_bar(), col("bar_id"))
    daily_bars = raw_bars.groupBy(*TICKER_DATE_KEY).agg(
        count("*").alias("raw_rows"),
        count(valid_id).alias("usable"),
        max_by("close", valid_id).alias("close"),
    )
    has_return = col("close").isNotNull() & (lag_by_ticker("last_close") != 0)
    status = (
        when(col("close").isNull(), lit(None))
        .when(col("kept_close").isNull(), "no_return")
        .when(cumulative_by_ticker(count("kept_close")) < WARM_UP_ROWS, "warm_up")
        .when(
            cumulative_by_ticker(F.min("kept_close"))
            == cumulative_by_ticker(F.max("kept_close")),
            "no_rsi",
        )
        .otherwise("feature_rows")
    )
    statuses = ("no_return", "warm_up", "no_rsi", "feature_rows")
    return (
        daily_bars.withColumn(
            "last_close", cumulative_by_ticker(last("close", ignorenulls=True))
        )
        .withColumn("kept_close", when(has_return, col("close")))
        .withColumn("fate", status)
        .groupBy("ticker")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum(col("raw_rows") - col("usable")).alias("invalid"),
            (F.sum("usable") - count("close")).alias("superseded"),
            *(count_if(col("fate") == name).alias(name) for name in statuses),
        )
    )
