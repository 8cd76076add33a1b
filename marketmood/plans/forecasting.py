"""Queries that tune, train and apply random forest models of returns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from marketmood.incremental.derived import LatestForecastStore
from marketmood.incremental.ledger import ForecastLedger
from marketmood.models.returns.evaluation import (
    run_feature_ablation,
    split_holdout,
    predict_walk_forward,
)
from marketmood.models.returns.model import ReturnModel, rank_importances
from marketmood.models.returns.per_ticker import forecast_each_ticker
from marketmood.models.returns.tuning import tune_forest
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.backtest import long_short_backtest
from marketmood.operators.features import MODEL_INPUTS, build_training_examples
from marketmood.operators.regression_reports import scorecard
from marketmood.operators.splits import number_rows_for_split
from marketmood.plans.features import (
    build_feature_table,
    feature_matrix,
    next_day_examples,
)
from marketmood.plans.inputs import DEFAULT_AS_OF
from marketmood.schemas import TICKER_DATE_KEY
from marketmood.sources.tables import read_table
from marketmood.stages.collect import CollectionSettings
from marketmood.stages.forecast import NEXT_DAY, SAME_DAY, run_forecast_stage
from marketmood.stages.layout import OutputLayout
from marketmood.stages.runner import Run
from marketmood.workspace import small_table, stored

_RELOAD_TOLERANCE = 1e-12


def tune_return_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 16 hyperparameter combinations by MAE over five expanding-window folds and flag the best."""
    return tune_forest(
        number_rows_for_split(feature_matrix(spark, data_dir), "ticker_date")
    ).report(spark)


def train_return_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the forecasting stage for same-day returns and return the holdout predictions."""
    return run_forecast_stage(
        build_feature_table(spark, data_dir),
        OutputLayout.at(spark, output_dir),
        SAME_DAY,
    )


def train_next_day_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the next-day forecasting stage: tune and fit on earlier dates, then evaluate on the holdout period."""
    return run_forecast_stage(
        build_feature_table(spark, data_dir),
        OutputLayout.at(spark, output_dir),
        NEXT_DAY,
    )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run collection, scoring and same-day return modeling, resuming any earlier run in ``output_dir``."""
    run = Run(
        spark,
        data_dir,
        OutputLayout.at(spark, output_dir),
        CollectionSettings(as_of),
        SAME_DAY,
    )
    return run.resume().drop("residual")


def forecast_next_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one random forest on the first 80% of dates and predict next-day returns for the rest."""
    split = split_holdout(next_day_examples(spark, data_dir))
    if split is None:
        return small_table(
            spark,
            [],
            "ticker string, date date, target_date date, actual double, predicted double",
        )
    model = ReturnModel.fit(split.train)
    model.save(OutputLayout.at(spark, output_dir).return_model)
    return model.predict(split.test).selectExpr(
        *TICKER_DATE_KEY, "target_date", "target AS actual", "predicted"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their reduction in squared error in a random forest for same-day returns."""
    split = split_holdout(feature_matrix(spark, data_dir), "ticker_date")
    if split is None:
        return rank_importances(spark, dict.fromkeys(MODEL_INPUTS, 0.0))
    return ReturnModel.fit(split.train, standardize=False).importances()


def return_model_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a return model and compare its holdout predictions before and after a save/load round trip."""
    split = split_holdout(feature_matrix(spark, data_dir), "ticker_date")
    if split is None:
        columns = "actual double, predicted_before double, predicted_after double, agrees boolean"
        return small_table(spark, [], f"ticker string, date date, {columns}")
    model = ReturnModel.fit(split.train)
    model_dir = OutputLayout.at(spark, output_dir).return_model
    model.save(model_dir)
    predictions = ReturnModel.load(spark, model_dir).predict(
        model.predict(split.test, "predicted_before"), "predicted_after"
    )
    agrees_expr = (
        f"abs(predicted_before - predicted_after) <= {_RELOAD_TOLERANCE} AS agrees"
    )
    return predictions.selectExpr(
        *TICKER_DATE_KEY,
        "target AS actual",
        "predicted_before",
        "predicted_after",
        agrees_expr,
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the next-day model on five expanding windows and return its out-of-sample predictions."""
    return predict_walk_forward(next_day_examples(spark, data_dir))


def walk_forward_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with the zero-return and always-up baselines for each walk-forward fold."""
    return scorecard(walk_forward_forecast(spark, data_dir), "fold")


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions, turnover, equity and drawdown for a long-short backtest of the walk-forward forecasts."""
    return long_short_backtest(walk_forward_forecast(spark, data_dir))


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess sentiment by comparing next-day errors for all features, price features only and a mean baseline."""
    return run_feature_ablation(next_day_examples(spark, data_dir))


def forecast_per_ticker_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate next-day random forest for each ticker and predict that ticker's holdout period."""
    return forecast_each_ticker(next_day_examples(spark, data_dir))


def forecast_latest_bar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job: fit on all history, forecast each ticker's next return and merge it into the stored table."""
    layout = OutputLayout.at(spark, output_dir)
    # Add targets before materializing, while the rows are still sorted by ticker.
    features = build_feature_table(spark, data_dir)
    examples = stored(
        build_training_examples(
            features, inputs=(*MODEL_INPUTS, "close"), keep_open=True
        )
    )
    store = LatestForecastStore(spark, layout.forecasts)
    labeled_examples = examples.filter("target_date IS NOT NULL")
    if not labeled_examples.isEmpty():
        model = ReturnModel.fit(labeled_examples, standardize=False)
        model.save(layout.return_model)
        store.add(model, examples.filter("target_date IS NULL"))
    return store.table.read()


def keep_forecast_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime | None = None,
    model_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Update and return the ledger: score new articles, issue forecasts and record actuals for earlier ones."""
    scorer = NewsScorer.load(spark, data_dir, model_dir, date_formats)
    ledger = ForecastLedger(spark, OutputLayout.at(spark, output_dir).ledger, scorer)
    return ledger.run(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "news_feed"),
        cutoff,
    )
