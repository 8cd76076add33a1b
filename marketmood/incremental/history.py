"""Persisted price history with state checkpoints for recomputing indicators incrementally.

Exponential moving averages depend on a ticker's full history, so their state is checkpointed to the ``waypoints``
table every few weeks, lagged by the longest moving average's warm-up period. New, late-arriving and corrected bars
are processed from the last preceding checkpoint, so a daily load scans only recent quarters for any history length.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by
from pyspark.sql.types import ArrayType

from marketmood.functions.windows import (
    trading_day_number,
    lag_by_ticker,
    lead_by_ticker,
)
from marketmood.incremental.inputs import BarStore
from marketmood.incremental.table import UpsertTable, min_date_filter
from marketmood.operators.bars import is_valid_bar, with_daily_return
from marketmood.operators.features import WARM_UP_ROWS, price_indicators
from marketmood.operators.indicators import (
    Indicator,
    lagged_returns,
    smoothing_state,
    with_indicators,
)
from marketmood.operators.lookup import join_lookup, estimate_size_bytes
from marketmood.schemas import (
    BARS_SCHEMA,
    DATE,
    TICKER_DATE_SCHEMA,
    TICKER_DATE_KEY,
    DOUBLE,
    LONG,
    build_schema,
)
from marketmood.workspace import materialize

CHECKPOINT_INTERVAL_ROWS = 25
# Maximum number of tickers whose late corrections can require older data without widening the scan for all tickers.
MAX_STRAGGLERS = 500

# A checkpoint covers changes in (previous ``date``, ``date``]. Recomputation starts at ``first_bar``; ``rows_before``
# and ``state`` apply to the row after it. A ticker's first checkpoint has no state; its last is dated ``date.max``.
_CHECKPOINT_SCHEMA = build_schema(
    TICKER_DATE_SCHEMA, first_bar=DATE, rows_before=LONG, state=ArrayType(DOUBLE)
)


class TickerRangeFilter:
    """A filter that keeps the selected tickers' rows on or after their own ``start`` and supports scan pruning."""

    def __init__(self, start_dates_df: DataFrame) -> None:
        self.starts = start_dates_df.toDF("ticker", "start")
        self._bytes = estimate_size_bytes(self.starts)
        self._earliest = self.starts.orderBy("start").take(MAX_STRAGGLERS + 1)

    @classmethod
    def of(cls, *dfs: DataFrame) -> TickerRangeFilter:
        """Build a filter that starts at each ticker's earliest date across the given DataFrames."""
        keys_df = reduce(
            DataFrame.unionByName, (df.select(*TICKER_DATE_KEY) for df in dfs)
        )
        return cls(materialize(keys_df.dropna().groupBy("ticker").agg(F.min("date"))))

    def __call__(self, rows: DataFrame) -> DataFrame:
        if not self._earliest:
            return rows.limit(0)
        min_start = self._earliest[0].start
        common_start = self._earliest[-1].start
        backfill_tickers = [
            ticker for ticker, start in self._earliest if start < common_start
        ]
        pruned_df = rows.filter(
            min_date_filter(rows, common_start)
            | min_date_filter(rows, min_start) & col("ticker").isin(backfill_tickers)
        )
        return self.with_start(pruned_df).filter("date >= start").drop("start")

    def with_start(self, rows: DataFrame) -> DataFrame:
        """Return all rows for the selected tickers, joined with their ``start`` date."""
        return join_lookup(rows, self.starts, "ticker", measured=self._bytes)


class ChangeSet:
    """The ``tickers`` with new input, each with the checkpoint that covers its earliest change.

    Changes only propagate forward in time. ``affected`` selects the rows that may change, and ``needed`` selects
    the input rows required to recompute them.
    """

    def __init__(self, checkpoint_table: UpsertTable, *input_dfs: DataFrame) -> None:
        self.affected = TickerRangeFilter.of(*input_dfs)
        self.outdated_waypoints = materialize(checkpoint_table.read(self.affected))
        earliest_aggs = (
            min_by(name, "date").alias(name)
            for name in _CHECKPOINT_SCHEMA.names
            if name not in TICKER_DATE_KEY
        )
        checkpoints_df = self.affected.starts.join(
            self.outdated_waypoints.groupBy("ticker").agg(*earliest_aggs),
            "ticker",
            "left",
        )
        resume_exprs = (
            "least(first_bar, start) AS first_bar",
            "coalesce(rows_before, 0) AS rows_before",
            "state",
        )
        self.tickers = materialize(checkpoints_df.selectExpr("ticker", *resume_exprs))
        self.needed = TickerRangeFilter(self.tickers.select("ticker", "first_bar"))

    def with_start(self, rows: DataFrame) -> DataFrame:
        """Return the rows for changed tickers, joined with their checkpoint columns."""
        return join_lookup(rows, self.tickers, "ticker")


class PriceHistory:
    """Persisted price bars and their indicator state checkpoints."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._bars = BarStore(spark, f"{path}/bars", by_quarter=True)
        self._waypoints = UpsertTable(
            spark,
            f"{path}/waypoints",
            _CHECKPOINT_SCHEMA,
            TICKER_DATE_KEY,
            by_quarter=True,
        )

    def take_in(
        self, new_bars_df: DataFrame, load: int, *other_dfs: DataFrame
    ) -> tuple[ChangeSet, DataFrame]:
        """Merge new bars and recompute returns and price indicators for rows affected by them or by ``other_dfs``.

        The result includes ``n_rows``, the row number in the ticker's full history. Only affected rows are complete;
        earlier rows provide lookback for lags. Replaying a load returns the same result.
        """
        self._bars.add(new_bars_df, load)
        changes = ChangeSet(
            self._waypoints, new_bars_df.filter(is_valid_bar()), *other_dfs
        )
        bars_df = changes.with_start(
            self._bars.table.read(changes.needed).select(BARS_SCHEMA.names)
        )
        returns_df = with_daily_return(
            bars_df.withColumn("previous_date", lag_by_ticker("date"))
        )

        indicators = [lagged_returns(), *price_indicators()]
        row_number = Indicator({"n_rows": trading_day_number() + col("rows_before")})
        prices_df = with_indicators(
            returns_df,
            *indicators,
            row_number,
            smoothing_state(indicators, "sums"),
            resumed_from="state",
        )
        prices_df = materialize(prices_df.drop("first_bar", "rows_before", "state"))

        resume_state = expr(
            "struct(previous_date AS first_bar, n_rows - 1 AS rows_before, sums AS state)"
        )
        lagged_df = prices_df.select(
            *TICKER_DATE_KEY,
            "n_rows",
            lag_by_ticker(resume_state, WARM_UP_ROWS - 1).alias("start"),
        )
        checkpoints_df = lagged_df.filter(
            f"n_rows % {CHECKPOINT_INTERVAL_ROWS} = 0 AND start IS NOT NULL"
        ).select(*TICKER_DATE_KEY, "start.*")
        active_checkpoints_df = changes.affected(checkpoints_df).unionByName(
            changes.tickers, allowMissingColumns=True
        )
        valid_to = coalesce(lead_by_ticker("date"), lit(date.max))
        self._waypoints.revise(
            changes.outdated_waypoints,
            active_checkpoints_df.withColumn("date", valid_to),
            load,
        )
        return changes, prices_df
