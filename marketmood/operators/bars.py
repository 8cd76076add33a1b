"""Validation and deduplication of raw price bars, and daily return calculation."""

from __future__ import annotations

import operator
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, try_divide

from marketmood.functions.numbers import is_finite
from marketmood.functions.windows import lag_by_ticker
from marketmood.schemas import (
    OHLCV_COLUMNS,
    BARS_SCHEMA,
    TICKER_DATE_KEY,
    require_columns,
)

LOOKBACK_DAYS = 1825


def is_valid_bar() -> Column:
    """Return a predicate that is true for rows with a date and finite OHLCV values, and false or null otherwise."""
    return reduce(
        operator.and_,
        (is_finite(col(name)) for name in OHLCV_COLUMNS),
        col("date").isNotNull(),
    )


def latest_value_aggs(version: str = "bar_id") -> list[Column]:
    """Return aggregate expressions that select the OHLCV values of the highest version in each group."""
    return [max_by(name, version).alias(name) for name in OHLCV_COLUMNS]


def deduplicate_bar_versions(raw_bars: DataFrame, version: str = "bar_id") -> DataFrame:
    """Keep the valid row with the highest version per ticker and date, counting the valid rows in ``versions``.

    Uses an aggregation rather than a window so that duplicates are combined map-side, before the shuffle.
    """
    require_columns(raw_bars.columns, [*BARS_SCHEMA.names, version], "The price input")
    return (
        raw_bars.filter(is_valid_bar())
        .groupBy(*TICKER_DATE_KEY)
        .agg(
            F.max(version).alias(version),
            *latest_value_aggs(version),
            count("*").alias("versions"),
        )
    )


def clean_bars(raw_bars: DataFrame, version: str = "bar_id") -> DataFrame:
    """Return the latest valid bar per ticker and date. A newer invalid row never supersedes an older valid one."""
    return deduplicate_bar_versions(raw_bars, version).select(*BARS_SCHEMA.names)


def filter_trailing_period(
    bars: DataFrame, as_of: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Keep rows dated within ``days`` days before ``as_of``, excluding ``as_of`` itself."""
    return bars.filter(
        (col("date") >= as_of - timedelta(days=days)) & (col("date") < as_of)
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return``, dropping each ticker's first bar and bars after a zero close."""
    return (
        bars.withColumn("previous_close", lag_by_ticker("close"))
        .filter(col("previous_close") != 0)
        .withColumn("daily_return", try_divide("close", "previous_close") - 1)
    )
