"""Streaming news jobs. They use no watermark, because late-arriving articles must always be included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from marketmood.functions.dates import utc_day
from marketmood.incremental.table import StoredTable
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.daily_sentiment import (
    TOTALS_SCHEMA,
    merge_total_aggs,
    convert_totals_to_measures,
    aggregate_daily_totals,
)
from marketmood.operators.news import extract_valid_articles
from marketmood.operators.watchlist import Watchlist
from marketmood.schemas import (
    TICKER_DATE_SCHEMA,
    TICKER_DATE_KEY,
    INPUT_TABLE_SCHEMAS,
    INT,
    LONG,
    NEWS,
    RAW_NEWS_SCHEMA,
    SCORED_ARTICLES_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from marketmood.streaming.micro_batches import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_parquet_stream,
    start_foreach_batch,
)
from marketmood.workspace import repartition_across_cores


class NewsIngestion:
    """Appends incoming feed rows as dated articles for watchlist tickers, recording their arrival delay in days."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        watchlist: Watchlist,
        date_formats: Sequence[str] = (),
    ) -> None:
        self.table = StoredTable(spark, path, build_schema(NEWS, days_late=INT))
        self._watchlist = watchlist
        self._date_formats = date_formats

    def start(
        self, feed_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        feed = read_parquet_stream(
            self.table.spark,
            feed_dir,
            build_schema(RAW_NEWS_SCHEMA, received_at=TIMESTAMP),
            trigger,
        )
        return start_foreach_batch(self.table, feed, self._append, trigger)

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        articles = extract_valid_articles(
            batch_df, self._watchlist, ["received_at"], self._date_formats
        )
        self.table.append(
            articles.withColumn(
                "days_late", datediff(utc_day(col("received_at")), "date")
            ),
            batch_id,
        )


class NewsScoring:
    """Cleans and scores incoming feed rows and appends each scored article exactly once."""

    def __init__(self, spark: SparkSession, path: str, scorer: NewsScorer) -> None:
        self.table = StoredTable(spark, path, SCORED_ARTICLES_SCHEMA)
        self._scorer = scorer

    def start(
        self, feed_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_foreach_batch(
            self.table,
            read_parquet_stream(self.table.spark, feed_dir, RAW_NEWS_SCHEMA, trigger),
            self._append,
            trigger,
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        # Repartition because a batch is often one large file, which a single task would otherwise read and score.
        self.table.append(
            self._scorer.score_feed(repartition_across_cores(batch_df, "news_id")),
            batch_id,
        )


class DailySentiment:
    """Maintains the nine sentiment measures per ticker and day by storing and merging per-batch partial aggregates."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark,
            path,
            build_schema(TICKER_DATE_SCHEMA, TOTALS_SCHEMA, late_rows=LONG),
            self._add_up,
        )

    def start(
        self, scored_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        schema = build_schema(INPUT_TABLE_SCHEMAS["scored_news"], scored_at=TIMESTAMP)
        return start_foreach_batch(
            self.table,
            read_parquet_stream(self.table.spark, scored_dir, schema, trigger),
            self._append,
            trigger,
        )

    def read(self) -> DataFrame:
        """Return the current daily measures and the count of each day's articles that were scored on a later day."""
        return convert_totals_to_measures(self.table.read())

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        late_rows = count_if(utc_day(col("scored_at")) > col("date")).alias("late_rows")
        self.table.append(aggregate_daily_totals(batch_df, late_rows), batch_id)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy(*TICKER_DATE_KEY).agg(
            *merge_total_aggs(), F.sum("late_rows").alias("late_rows")
        )
