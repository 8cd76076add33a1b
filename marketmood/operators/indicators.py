"""Technical indicators per ticker.

Factory functions define the indicators and :func:`with_indicators` computes any number of them together, so they
share one shuffle and the same window passes::

    with_indicators(with_daily_return(bars), simple_averages(), relative_strength(), macd())
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_samp,
    try_divide,
)

from marketmood.functions.windows import lag_by_ticker, rolling
from marketmood.operators.smoothing import DecayedSum, with_decayed_sums

_CHANGE = "_change"
_GAIN = "_gain"
_LOSS = "_loss"


@dataclass(frozen=True)
class Indicator:
    """An indicator definition: named output columns and the decayed sums of price changes they depend on."""

    columns: Mapping[str, Column]
    needs: Sequence[DecayedSum] = ()


def with_indicators(
    df: DataFrame, *indicators: Indicator, resumed_from: str | None = None
) -> DataFrame:
    """Add the indicator columns to a DataFrame with one row per ticker and date.

    To resume from earlier history, set ``resumed_from`` to the column holding the first row's ``smoothing_state``.
    """
    unsmoothed_cols = {}
    smoothed_cols = {}
    output_names = []
    for indicator in indicators:
        (smoothed_cols if indicator.needs else unsmoothed_cols).update(
            indicator.columns
        )
        output_names.extend(indicator.columns)

    result = df.withColumns({**unsmoothed_cols, _CHANGE: _price_change()})
    if smoothed_cols:
        with_moves = result.withColumns(price_moves(col(_CHANGE)))
        result = with_decayed_sums(
            with_moves, get_required_sums(indicators), resumed_from
        ).withColumns(smoothed_cols)
    return result.select(*df.columns, *output_names)


def smoothing_state(indicators: Sequence[Indicator], output_col: str) -> Indicator:
    """Define an array column holding the decayed sums needed to resume exponential smoothing for ``indicators``."""
    sums = get_required_sums(indicators)
    return Indicator(
        {output_col: array(*(decayed_sum.column for decayed_sum in sums))}, sums
    )


def get_required_sums(indicators: Sequence[Indicator]) -> list[DecayedSum]:
    """Return the distinct decayed sums that the indicators depend on, in ``smoothing_state`` order."""
    return list(
        dict.fromkeys(
            decayed_sum for indicator in indicators for decayed_sum in indicator.needs
        )
    )


def price_moves(change: Column) -> dict[str, Column]:
    """Return the change, gain and loss inputs to the decayed sums, keyed by source column name."""
    return {
        _CHANGE: change,
        _GAIN: _positive_part(change),
        _LOSS: _positive_part(-change),
    }


def _price_change() -> Column:
    return _zero_if_null(col("close") - lag_by_ticker("close"))


def _positive_part(value: Column) -> Column:
    return greatest(lit(0.0), value)


def _zero_if_null(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def lagged_returns(periods: Sequence[int] = (3, 5)) -> Indicator:
    """Define the lag-1 return and rolling mean returns, excluding the current row; 0 until enough rows exist."""
    means = {
        f"daily_return_lag{n}_avg": _zero_if_null(
            rolling(avg, "daily_return", n, skip=1)
        )
        for n in periods
    }
    return Indicator(
        {"daily_return_lag1": lag_by_ticker("daily_return", default=0.0), **means}
    )


def volatility(period: int = 5) -> Indicator:
    """Define the rolling sample standard deviation of returns, including the current row; 0 until enough rows exist."""
    return Indicator(
        {
            f"rolling_volatility_{period}d": _zero_if_null(
                rolling(stddev_samp, "daily_return", period)
            )
        }
    )


def simple_averages(periods: Sequence[int] = (10, 50)) -> Indicator:
    """Define simple moving averages (SMA) of the close; null until enough rows exist."""
    return Indicator(
        {f"sma_{period}": rolling(avg, "close", period) for period in periods}
    )


def gains_and_losses() -> Indicator:
    """Split the change in close into a non-negative ``gain`` and ``loss``; both are 0 on the first row."""
    return Indicator(
        {
            "gain": _positive_part(_price_change()),
            "loss": _positive_part(-_price_change()),
        }
    )


def _decayed_changes(span: int) -> DecayedSum:
    return DecayedSum(_CHANGE, 1 - 2 / (span + 1))


def _close_minus_ema(changes: DecayedSum) -> Column:
    # The close minus its EMA equals the decay factor times the decayed sum of price changes. Working with
    # changes seeds the EMA with the first close and keeps it exact while the price is constant.
    return changes.decay * changes.column


def exponential_averages(spans: Sequence[int] = (10, 50)) -> Indicator:
    """Define exponential moving averages (EMA) of the close over the full history, seeded with the first close."""
    changes = {span: _decayed_changes(span) for span in spans}
    averages = {
        f"ema_{span}": col("close") - _close_minus_ema(changes[span]) for span in spans
    }
    return Indicator(averages, list(changes.values()))


def relative_strength(period: int = 14) -> Indicator:
    """Define ``rsi``: smoothed gains as a percentage of smoothed gains plus losses; null until the price changes."""
    gains = DecayedSum(_GAIN, 1 - 1 / period)
    losses = DecayedSum(_LOSS, 1 - 1 / period)
    return Indicator(
        {"rsi": 100 * try_divide(gains.column, gains.column + losses.column)},
        [gains, losses],
    )


def macd(fast_span: int = 12, slow_span: int = 26, signal_span: int = 9) -> Indicator:
    """Define the MACD line (fast EMA minus slow EMA), signal line (EMA of MACD) and histogram (MACD minus signal)."""
    if signal_span in (fast_span, slow_span):
        raise ValueError("The signal span must differ from the fast and the slow span.")
    fast, slow, signal = (
        _decayed_changes(span) for span in (fast_span, slow_span, signal_span)
    )

    def smooth_close_minus_ema(changes: DecayedSum) -> Column:
        # Smoothing twice equals a weighted difference of the two single smoothings, which avoids a second pass.
        weight = (1 - signal.decay) * changes.decay / (changes.decay - signal.decay)
        return weight * (_close_minus_ema(changes) - _close_minus_ema(signal))

    macd_line = _close_minus_ema(slow) - _close_minus_ema(fast)
    signal_line = smooth_close_minus_ema(slow) - smooth_close_minus_ema(fast)
    return Indicator(
        {
            "macd": macd_line,
            "macd_signal": signal_line,
            "macd_hist": macd_line - signal_line,
        },
        [fast, slow, signal],
    )
