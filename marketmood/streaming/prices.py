"""Streaming jobs over price bars. Late bars and corrections are applied by event date, however late they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketmood.incremental.derived import IndicatorStore, RollingForecastStore
from marketmood.incremental.table import StoredTable
from marketmood.operators.bars import is_valid_bar, latest_value_aggs
from marketmood.operators.daily_sentiment import (
    TOTALS_SCHEMA,
    merge_total_aggs,
    article_total_aggs,
    convert_totals_to_measures,
    fill_no_news,
)
from marketmood.schemas import (
    BARS_SCHEMA,
    TICKER_DATE_KEY,
    INPUT_TABLE_SCHEMAS,
    RAW_BARS_SCHEMA,
    SENTIMENT_METRICS_SCHEMA,
    build_schema,
)
from marketmood.streaming.micro_batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start_foreach_batch,
)


class BarsWithSentiment:
    """Maintains a table of bars joined to their daily sentiment, whichever side arrives first.

    A stream-stream join needs watermarks and cannot update its output. Instead, each micro-batch of both streams is
    aggregated to one small row per ticker and date (the latest bar and the news totals) and merged into the table.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            path,
            build_schema(RAW_BARS_SCHEMA, TOTALS_SCHEMA),
            partial(_aggregate_by_ticker_date, merge_total_aggs()),
        )

    def start(
        self, bars_dir: str, scored_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        bars = read_parquet_stream(
            self.table.spark, bars_dir, RAW_BARS_SCHEMA, trigger
        ).filter(is_valid_bar())
        scored_news = read_parquet_stream(
            self.table.spark, scored_dir, INPUT_TABLE_SCHEMAS["scored_news"], trigger
        )
        combined = bars.unionByName(scored_news, allowMissingColumns=True).dropna(
            subset=list(TICKER_DATE_KEY)
        )
        return start_foreach_batch(self.table, combined, self._append, trigger)

    def read(self) -> DataFrame:
        """Return all ingested bars with their daily sentiment metrics, using neutral values for days without news."""
        bars = convert_totals_to_measures(
            self.table.read().filter("bar_id IS NOT NULL")
        )
        return fill_no_news(bars).select(
            *BARS_SCHEMA.names, *SENTIMENT_METRICS_SCHEMA.names
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            _aggregate_by_ticker_date(article_total_aggs(), batch_df), batch_id
        )


def _aggregate_by_ticker_date(totals: list[Column], rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TICKER_DATE_KEY).agg(
        F.max("bar_id").alias("bar_id"), *latest_value_aggs(), *totals
    )


def start_bar_refresh_stream(
    store: IndicatorStore | RollingForecastStore,
    bars_dir: str,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that refreshes an indicator or forecast store with each micro-batch of bars.

    A correction can change every later value for its ticker, so the store's own bar history serves as the state, and
    the affected tickers are recomputed with the same operators as the batch jobs.
    """
    return start_foreach_batch(
        store.table,
        read_parquet_stream(store.table.spark, bars_dir, RAW_BARS_SCHEMA, trigger),
        store.refresh,
        trigger,
    )
