"""Incremental stores for data derived from ticker history: features, latest indicators and forecasts.

Each load is applied in steps: merge the inputs, recompute the affected dates and write the changed rows. Every step
records the load number, so an interrupted run can be resumed by replaying the same load.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketmood.incremental.history import ChangeSet, PriceHistory
from marketmood.incremental.inputs import SentimentStore
from marketmood.incremental.table import UpsertTable
from marketmood.models.returns.model import ReturnModel
from marketmood.operators.daily_sentiment import (
    SENTIMENT_LAG_ROWS,
    convert_totals_to_measures,
    attach_sentiment,
    lagged_sentiment,
)
from marketmood.operators.features import (
    FEATURE_TABLE_SCHEMA,
    finalize_features,
    get_latest_rows,
)
from marketmood.operators.indicators import with_indicators
from marketmood.operators.lookup import join_lookup
from marketmood.schemas import DATE, TICKER_DATE_KEY, DOUBLE, LONG, STRING, build_schema
from marketmood.workspace import materialize


def _recompute_features(
    changes: ChangeSet, prices_df: DataFrame, sentiment_df: DataFrame
) -> DataFrame:
    """Recompute the feature rows affected by the changes."""
    return changes.affected(
        finalize_features(
            with_indicators(
                attach_sentiment(prices_df, sentiment_df), lagged_sentiment()
            )
        )
    )


def _filter_with_lookback(prices_df: DataFrame, start: date) -> DataFrame:
    """Keep rows on or after ``start``, plus the lookback rows needed for their sentiment lags."""
    first_rows_df = (
        prices_df.filter(col("date") >= start)
        .groupBy("ticker")
        .agg(F.min("n_rows").alias("_first"))
    )
    is_required = col("n_rows") >= col("_first") - max(SENTIMENT_LAG_ROWS)
    return (
        join_lookup(prices_df, materialize(first_rows_df), "ticker")
        .filter(is_required)
        .drop("_first")
    )


class FeatureStore:
    """The feature table, stored alongside its source bars and daily sentiment."""

    SCHEMA = build_schema(FEATURE_TABLE_SCHEMA, first_load=LONG)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = PriceHistory(spark, path)
        self._sentiment = SentimentStore(spark, f"{path}/sentiment", by_quarter=True)
        self.table = UpsertTable(
            spark, f"{path}/features", self.SCHEMA, TICKER_DATE_KEY, by_quarter=True
        )

    def refresh(self, new_bars_df: DataFrame, scored_df: DataFrame, load: int) -> None:
        """Ingest new bars and scored articles, then insert, update or delete the affected feature rows."""
        if self.table.has_applied(load):
            return
        self._sentiment.add(scored_df, load)
        changes, prices_df = self._history.take_in(new_bars_df, load, scored_df)
        recomputed_df = _recompute_features(
            changes,
            prices_df,
            convert_totals_to_measures(self._sentiment.table.read(changes.needed)),
        )
        if self.table.is_new:
            # The initial load contains the full history, with no existing rows to diff against.
            self.table.upsert(recomputed_df.withColumn("first_load", lit(load)), load)
            return
        stale_df = materialize(self.table.read(changes.affected))
        updates_df = recomputed_df.join(
            stale_df.select(*TICKER_DATE_KEY, "first_load"),
            list(TICKER_DATE_KEY),
            "left",
        )
        self.table.revise(stale_df, updates_df.fillna({"first_load": load}), load)

    def features(self, new_since: int) -> DataFrame:
        """Return the feature table, with ``is_new`` flagging rows inserted in load ``new_since`` or later."""
        return self.table.read().selectExpr(
            *FEATURE_TABLE_SCHEMA.names, f"first_load >= {new_since} AS is_new"
        )


class IndicatorStore:
    """The latest return and technical indicators per ticker, stored with the underlying bar history."""

    _INDICATORS = "rolling_volatility_5d sma_10 sma_50 ema_10 ema_50 rsi macd macd_signal macd_hist".split()
    SCHEMA = build_schema(
        ticker=STRING,
        date=DATE,
        n_rows=LONG,
        close=DOUBLE,
        daily_return=DOUBLE,
        **dict.fromkeys(_INDICATORS, DOUBLE),
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = PriceHistory(spark, path)
        self.table = UpsertTable(spark, f"{path}/indicators", self.SCHEMA, ["ticker"])

    def refresh(self, new_bars_df: DataFrame, load: int) -> None:
        """Ingest new bars and upsert indicators. Delete a ticker's row if a correction leaves it with no returns."""
        if self.table.has_applied(load):
            return
        changes, prices_df = self._history.take_in(new_bars_df, load)
        self.table.upsert(get_latest_rows(prices_df), load, withdrawn=changes.tickers)


class RollingForecastStore:
    """Forecasts from a fixed model for all feature rows on or after ``start``, updated when bars are corrected."""

    SCHEMA = build_schema(
        ticker=STRING, date=DATE, close=DOUBLE, rsi=DOUBLE, predicted=DOUBLE
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: ReturnModel,
        sentiment_df: DataFrame,
        start: date,
    ) -> None:
        self._history = PriceHistory(spark, path)
        self._model = model
        self._daily = sentiment_df
        self._start = start
        self.table = UpsertTable(
            spark, f"{path}/forecasts", self.SCHEMA, TICKER_DATE_KEY, by_quarter=True
        )

    def refresh(self, new_bars_df: DataFrame, load: int) -> None:
        """Ingest new bars, then insert, update or delete the affected forecasts."""
        if self.table.has_applied(load):
            return
        changes, prices_df = self._history.take_in(new_bars_df, load)
        recent_df = _filter_with_lookback(prices_df, self._start)
        features_df = _recompute_features(
            changes, recent_df, changes.needed(self._daily)
        ).filter(col("date") >= self._start)
        self.table.revise(
            self.table.read(changes.affected), self._model.predict(features_df), load
        )


class LatestForecastStore:
    """Daily production forecasts, with one row per ticker and as-of date."""

    SCHEMA = build_schema(
        ticker=STRING,
        date=DATE,
        close=DOUBLE,
        predicted_return=DOUBLE,
        predicted_close=DOUBLE,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = UpsertTable(spark, path, self.SCHEMA, TICKER_DATE_KEY)

    def add(self, model: ReturnModel, features_df: DataFrame) -> None:
        """Forecast from each ticker's latest feature row and upsert the results by ticker and date."""
        forecasts_df = model.predict(get_latest_rows(features_df), "predicted_return")
        self.table.upsert(
            forecasts_df.selectExpr(
                "*", "close * (1 + predicted_return) AS predicted_close"
            )
        )
