"""Backtesting of a long/short strategy based on return forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    lag,
    lit,
    product,
    signum,
    when,
)

from marketmood.functions.windows import lag_by_ticker
from marketmood.operators.ordering import number_dates
from marketmood.schemas import TICKER_DATE_KEY

TRADING_COST = 0.001


def long_short_backtest(forecasts: DataFrame, cost: float = TRADING_COST) -> DataFrame:
    """Backtest an equal-weight daily portfolio that goes long or short on the sign of ``predicted``.

    Each row gets its ``weight`` and that day's portfolio metrics. ``cost`` is charged per unit of turnover, and a
    position is closed when its ticker has no row for the day. ``benchmark_equity`` holds all tickers long at no cost.
    The portfolio has one row per day, so the number of dates bounds the broadcasts and the unpartitioned window.
    """
    numbered = number_dates(
        forecasts.select(*TICKER_DATE_KEY, "actual", "predicted")
    ).rows
    with_counts = numbered.join(broadcast(numbered.groupBy("date").count()), "date")
    holdings = with_counts.withColumn("weight", signum("predicted") / col("count"))

    weight = col("weight")
    prev_weight = col("before")
    lagged_weight = when(
        lag_by_ticker("position") == col("position") - 1, lag_by_ticker("weight")
    ).otherwise(0.0)
    daily_totals = (
        holdings.withColumn("before", lagged_weight)
        .groupBy("date")
        .agg(
            F.sum(weight * col("actual")).alias("gross_return"),
            avg("actual").alias("market"),
            F.sum(F.abs(weight)).alias("invested"),
            F.sum(F.abs(weight - prev_weight) - F.abs(prev_weight)).alias(
                "beyond_selling_all"
            ),
        )
    )
    date_window = Window.orderBy("date")
    portfolio = (
        daily_totals.withColumn(
            "turnover",
            lag("invested", 1, 0.0).over(date_window) + col("beyond_selling_all"),
        )
        .withColumn("net_return", col("gross_return") - cost * col("turnover"))
        .withColumn("equity", product(1 + col("net_return")).over(date_window))
        .withColumn(
            "drawdown",
            1 - col("equity") / greatest(F.max("equity").over(date_window), lit(1.0)),
        )
        .withColumn("benchmark_equity", product(1 + col("market")).over(date_window))
    )
    metrics = (
        "gross_return",
        "turnover",
        "net_return",
        "equity",
        "drawdown",
        "benchmark_equity",
    )
    return holdings.join(broadcast(portfolio), "date").select(
        *TICKER_DATE_KEY, "actual", "predicted", "weight", *metrics
    )
