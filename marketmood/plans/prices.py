"""Queries over price bars: returns and technical indicators.

Indicators are computed only over bars that have a return, so each ticker's first bar is excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators import indicators
from marketmood.operators.bars import deduplicate_bar_versions, with_daily_return
from marketmood.operators.features import count_dropped_rows
from marketmood.operators.monitoring import detect_price_faults
from marketmood.plans.inputs import load_bars
from marketmood.schemas import TICKER_DATE_KEY
from marketmood.sources.raw_inputs import read_downloads


def _build_indicator_table(
    spark: SparkSession, data_dir: str, *specs: indicators.Indicator
) -> DataFrame:
    return indicators.with_indicators(daily_returns(spark, data_dir), *specs).drop(
        "previous_close", "daily_return"
    )


def clean_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the latest valid download."""
    return deduplicate_bar_versions(read_downloads(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's close-to-close returns."""
    return with_daily_return(
        load_bars(spark, data_dir).select(*TICKER_DATE_KEY, "close")
    )


def return_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag-1 return and the means of the previous three and five returns."""
    return _build_indicator_table(spark, data_dir, indicators.lagged_returns()).drop(
        "close"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling sample standard deviation of the last five returns."""
    return _build_indicator_table(spark, data_dir, indicators.volatility()).drop(
        "close"
    )


def simple_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-day and 50-day simple moving averages of the close."""
    return _build_indicator_table(spark, data_dir, indicators.simple_averages())


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving averages of the close with spans 10 and 50."""
    return _build_indicator_table(spark, data_dir, indicators.exponential_averages())


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gains and losses and the 14-day relative strength index (RSI)."""
    specs = indicators.gains_and_losses(), indicators.relative_strength()
    return _build_indicator_table(spark, data_dir, *specs).drop("close")


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram."""
    return _build_indicator_table(spark, data_dir, indicators.macd()).drop("close")


def feature_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downloaded rows excluded from the feature table, by ticker and reason."""
    return count_dropped_rows(read_downloads(spark, data_dir))


def price_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges of missing, invalid or stale bars that remain after cleaning and need re-downloading."""
    return detect_price_faults(load_bars(spark, data_dir))
