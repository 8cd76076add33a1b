"""Window functions for per-ticker lags and rolling statistics.

Offsets count rows, not calendar days. The input must have one row per ticker and date, which also bounds each
window partition by the number of dates, regardless of the ticker's raw row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import lag, lead, row_number, when


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def trading_day_number() -> Column:
    """Return the one-based row number within the ticker's history."""
    return row_number().over(ticker_window())


def lag_by_ticker(
    column: Column | str, offset: int = 1, default: float | None = None
) -> Column:
    """Return the value ``offset`` trading days earlier, or ``default`` if there is no such row."""
    return lag(column, offset, default).over(ticker_window())


def lead_by_ticker(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` trading days later, or null if there is no such row."""
    return lead(column, offset).over(ticker_window())


def cumulative_by_ticker(agg_expr: Column) -> Column:
    """Compute a cumulative aggregate per ticker, including the current row."""
    return agg_expr.over(
        ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rolling(
    agg_func: Callable[[str], Column], column: str, window_size: int, skip: int = 0
) -> Column:
    """Aggregate over ``window_size`` rows ending ``skip`` rows back. Return null until the window is full."""
    window = ticker_window().rowsBetween(1 - window_size - skip, -skip)
    return when(
        trading_day_number() >= window_size + skip, agg_func(column).over(window)
    )
