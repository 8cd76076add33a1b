"""A forecast ledger: each forecast is issued once, never revised, and settled when its outcome is known."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date, unix_micros

from marketmood.incremental.derived import FeatureStore
from marketmood.incremental.history import TickerRangeFilter
from marketmood.incremental.inputs import ScoredArticleStore
from marketmood.incremental.table import UpsertTable
from marketmood.models.returns.model import DEFAULT_FOREST_SETTINGS, ReturnModel
from marketmood.models.returns.trees import ForestSettings
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.bars import is_valid_bar
from marketmood.operators.features import get_latest_rows, build_training_examples
from marketmood.schemas import (
    DATE,
    TICKER_DATE_SCHEMA,
    TICKER_DATE_KEY,
    DOUBLE,
    INT,
    build_schema,
)
from marketmood.sources.files import Journal, get_published_version
from marketmood.workspace import materialize

logger = logging.getLogger(__name__)

_FORECAST_SCHEMA = build_schema(
    TICKER_DATE_SCHEMA,
    run_number=INT,
    close=DOUBLE,
    sentiment_spread_lag1=DOUBLE,
    predicted=DOUBLE,
)
_EPOCH = datetime.fromtimestamp(0, timezone.utc)


class ForecastLedger:
    """An incremental job that turns raw news and bars into settled forecasts and persists its state between runs.

    Each run ingests only the data that arrived since the previous run. The first run fits and saves the forest model;
    later runs load it. The cutoff is journaled before a run starts, and every store tracks the runs it has applied.
    Repeating the latest run is therefore idempotent, and an interrupted run is resumed by the next call.
    """

    SCHEMA = build_schema(_FORECAST_SCHEMA, target_date=DATE, actual=DOUBLE)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: NewsScorer,
        forest_settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    ) -> None:
        self._spark = spark
        self._forest = forest_settings
        self._runs = Journal(spark, f"{path}/runs")
        self.model_folder = f"{path}/model"
        self.articles = ScoredArticleStore(spark, f"{path}/articles", scorer)
        self.features = FeatureStore(spark, path)
        self.table = UpsertTable(spark, f"{path}/ledger", self.SCHEMA, TICKER_DATE_KEY)

    def run(
        self, raw_bars: DataFrame, news_feed: DataFrame, cutoff: datetime | None = None
    ) -> DataFrame:
        """Process the bars and news that arrived before ``cutoff`` (all of them by default) and return the ledger.

        Each ticker gets a forecast from its latest feature row, unless one already exists for that date. A forecast's
        ``target_date`` and ``actual`` come from the ticker's next feature row and are updated after corrections.
        """
        if cutoff is not None and cutoff.utcoffset() is None:
            raise ValueError("The cutoff needs a time zone.")
        last_run_number, last_period = self._runs.latest()
        last_cutoff = (
            datetime.fromisoformat(last_period["until"]) if last_period else None
        )
        if cutoff and last_cutoff and cutoff < last_cutoff:
            raise ValueError(f"The ledger has already run up to {last_cutoff}.")
        if last_period:
            self._carry_out(raw_bars, news_feed, last_run_number, last_period)
        cutoff = cutoff or _next_watermark(raw_bars, news_feed)
        if last_cutoff is None or cutoff > last_cutoff:
            period = {"since": last_period.get("until"), "until": cutoff.isoformat()}
            self._runs.publish(last_run_number + 1, period)
            self._carry_out(raw_bars, news_feed, last_run_number + 1, period)
        return self.table.read()

    def _carry_out(
        self, raw_bars: DataFrame, news_feed: DataFrame, run_number: int, period: dict
    ) -> None:
        if self.table.has_applied(run_number):
            return
        new_bars = _filter_by_arrival_time(raw_bars, "fetched_at", **period)
        self.articles.add_unseen(
            _filter_by_arrival_time(news_feed, "received_at", **period), run_number
        )
        self.features.refresh(
            new_bars,
            self.articles.articles().filter(col("run_number") == run_number),
            run_number,
        )
        if model := self._model(may_fit=run_number == 1):
            self._issue_and_settle(
                model, TickerRangeFilter.of(new_bars.filter(is_valid_bar())), run_number
            )
        else:
            logger.warning(
                "The first run had nothing to learn from; save a model under %s.",
                self.model_folder,
            )

    def _model(self, may_fit: bool) -> ReturnModel | None:
        if get_published_version(self._spark, self.model_folder):
            return ReturnModel.load(self._spark, self.model_folder)
        if (
            not may_fit
            or (
                examples := materialize(
                    build_training_examples(self.features.table.read())
                )
            ).isEmpty()
        ):
            return None
        model = ReturnModel.fit(examples, settings=self._forest, standardize=False)
        model.save(self.model_folder)
        return model

    def _issue_and_settle(
        self, model: ReturnModel, changed_ranges: TickerRangeFilter, run_number: int
    ) -> None:
        """Issue new forecasts and update outcomes for the changed tickers.

        Only new bars can change a ticker's latest row or an outcome, and only from their own date onward.
        """
        entries = self.table.read(
            lambda rows: changed_ranges.with_start(rows).drop("start")
        )
        unsettled = materialize(
            changed_ranges.with_start(entries).filter(
                "target_date IS NULL OR target_date >= start"
            )
        )
        recent_features = materialize(
            self.features.table.read(TickerRangeFilter.of(unsettled))
        )
        # Read the full history of tickers with no forecast or with deleted last rows: their latest row can have any date.
        full_ranges = changed_ranges.starts.join(
            recent_features, "ticker", "left_anti"
        ).selectExpr("ticker", f"DATE '{date.min}'")
        features = recent_features.union(
            self.features.table.read(TickerRangeFilter(materialize(full_ranges)))
        )

        to_predict = get_latest_rows(features).join(
            entries, list(TICKER_DATE_KEY), "left_anti"
        )
        issued = (
            model.predict(to_predict)
            .withColumn("run_number", lit(run_number))
            .select(_FORECAST_SCHEMA.names)
        )
        settled = _with_outcomes(
            unsettled.select(_FORECAST_SCHEMA.names), recent_features
        )
        self.table.revise(
            unsettled, settled.unionByName(issued, allowMissingColumns=True), run_number
        )


def _filter_by_arrival_time(
    rows: DataFrame, arrival_col: str, since: str | None, until: str
) -> DataFrame:
    rows = rows.filter(col(arrival_col) < until)
    return rows if since is None else rows.filter(col(arrival_col) >= since)


def _next_watermark(raw_bars: DataFrame, news_feed: DataFrame) -> datetime:
    arrival_times = raw_bars.select("fetched_at").union(news_feed.select("received_at"))
    [(latest_micros,)] = arrival_times.agg(unix_micros(F.max("fetched_at"))).collect()
    return _EPOCH + timedelta(microseconds=(latest_micros or 0) + 1)


def _with_outcomes(forecasts: DataFrame, features: DataFrame) -> DataFrame:
    """Add the date and return of the next feature row, using a union and a per-ticker window to avoid a range join."""
    outcomes = features.selectExpr(
        *TICKER_DATE_KEY,
        "struct(date AS target_date, daily_return AS actual) AS outcome",
    )
    future_window = (
        Window.partitionBy("ticker")
        .orderBy(-unix_date("date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    timeline = forecasts.unionByName(outcomes, allowMissingColumns=True)
    settled = timeline.withColumn(
        "outcome", F.min("outcome").over(future_window)
    ).filter("run_number IS NOT NULL")
    return settled.select(*forecasts.columns, "outcome.*")
