"""Stores for the inputs of the forecasting stage: bars, daily sentiment and scored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from marketmood.incremental.table import StoredTable
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.bars import latest_value_aggs, deduplicate_bar_versions
from marketmood.operators.daily_sentiment import (
    TOTALS_SCHEMA,
    merge_total_aggs,
    convert_totals_to_measures,
    aggregate_daily_totals,
)
from marketmood.operators.lookup import fits_in_broadcast
from marketmood.schemas import (
    OHLCV_COLUMNS,
    TICKER_DATE_SCHEMA,
    TICKER_DATE_KEY,
    DOUBLE,
    INT,
    LONG,
    SCORED_ARTICLES_SCHEMA,
    SCORES_SCHEMA,
    build_schema,
)
from marketmood.workspace import materialize, repartition_across_cores


class BarStore:
    """The latest valid version of each bar. Late-arriving bars are inserted and corrections replace older values."""

    SCHEMA = build_schema(
        TICKER_DATE_SCHEMA,
        bar_id=LONG,
        **dict.fromkeys(OHLCV_COLUMNS, DOUBLE),
        first_load=INT,
        winning_load=INT,
    )

    def __init__(
        self, spark: SparkSession, path: str, by_quarter: bool = False
    ) -> None:
        self.table = StoredTable(
            spark, path, self.SCHEMA, self._keep_newest, by_quarter
        )

    def add(self, new_bars_df: DataFrame, load: int) -> None:
        """Upsert a batch of bars. A row only replaces a stored row with a lower ``bar_id``."""
        latest_df = deduplicate_bar_versions(new_bars_df).withColumns(
            {"first_load": lit(load), "winning_load": lit(load)}
        )
        self.table.append(latest_df, load)

    @staticmethod
    def _keep_newest(df: DataFrame) -> DataFrame:
        # A redelivered row keeps the load number of its first delivery.
        winning_load = expr(
            "-max(struct(bar_id, -winning_load AS negated)).negated AS winning_load"
        )
        first_load = F.min("first_load").alias("first_load")
        grouped = df.groupBy(*TICKER_DATE_KEY)
        return grouped.agg(
            F.max("bar_id").alias("bar_id"),
            *latest_value_aggs(),
            first_load,
            winning_load,
        )


class SentimentStore:
    """Sentiment per ticker and date, stored as totals rather than means so late-arriving articles merge additively."""

    SCHEMA = build_schema(
        TICKER_DATE_SCHEMA, TOTALS_SCHEMA, first_load=INT, last_load=INT
    )

    def __init__(
        self, spark: SparkSession, path: str, by_quarter: bool = False
    ) -> None:
        self.table = StoredTable(spark, path, self.SCHEMA, self._add_up, by_quarter)

    def add(self, scored_df: DataFrame, load: int) -> None:
        """Merge a batch of scored articles. Idempotent for a given load number."""
        totals_df = aggregate_daily_totals(scored_df).withColumns(
            {"first_load": lit(load), "last_load": lit(load)}
        )
        self.table.append(totals_df, load)

    def daily(self) -> DataFrame:
        """Return the nine sentiment measures per ticker and date, with the first and last contributing load."""
        return convert_totals_to_measures(self.table.read())

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        load_aggs = F.min("first_load").alias("first_load"), F.max("last_load").alias(
            "last_load"
        )
        return df.groupBy(*TICKER_DATE_KEY).agg(*merge_total_aggs(), *load_aggs)


class ScoredArticleStore:
    """An article store that scores each article exactly once.

    Articles that are empty after cleaning are stored with null scores so that later runs do not reprocess them.
    """

    SCHEMA = build_schema(SCORED_ARTICLES_SCHEMA, run_number=INT)

    def __init__(self, spark: SparkSession, path: str, scorer: NewsScorer) -> None:
        self.table = StoredTable(spark, path, self.SCHEMA)
        self._scorer = scorer

    def add_unseen(self, feed_df: DataFrame, run_number: int) -> None:
        """Score and append the feed's articles whose ``news_id`` is not stored yet."""
        if self.table.has_applied(run_number):
            return
        # Anti-join on IDs only, then filter on the new ID range so the scan can skip the text of older articles.
        articles_df = self._scorer.articles(feed_df)
        new_ids_df = materialize(
            articles_df.select("news_id").join(
                self.table.read(), "news_id", "left_anti"
            )
        )
        [(min_id, max_id)] = new_ids_df.agg(
            F.min("news_id"), F.max("news_id")
        ).collect()
        if min_id is None:
            return
        hinted_ids_df = (
            broadcast(new_ids_df)
            if fits_in_broadcast(new_ids_df)
            else new_ids_df.hint("merge")
        )
        # Repartition because new articles tend to cluster in the latest files, which would leave most cores idle.
        candidates_df = repartition_across_cores(
            articles_df.filter(col("news_id").between(min_id, max_id)), "news_id"
        )
        new_articles_df = candidates_df.join(hinted_ids_df, "news_id", "left_semi")

        scored_df = self._scorer.model.score(
            self._scorer.lexicon.with_processed_text(new_articles_df)
        )
        score_columns = {
            name: when(col("processed_text") != "", col(name))
            for name in SCORES_SCHEMA.names
        }
        self.table.append(
            scored_df.withColumns({**score_columns, "run_number": lit(run_number)}),
            run_number,
        )

    def articles(self) -> DataFrame:
        """Return the scored articles, each with the number of the run that inserted it."""
        return self.table.read().filter("processed_text != ''")
