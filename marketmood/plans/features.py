"""Queries that build, split and profile the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators import splits
from marketmood.operators.features import (
    MODEL_INPUTS,
    derive_features,
    get_feature_keys,
    feature_table,
    build_training_examples,
)
from marketmood.operators.monitoring import compute_feature_drift
from marketmood.operators.point_in_time import build_point_in_time_inputs
from marketmood.operators.scaling import Scaler, correlation_matrix
from marketmood.operators.sketches import column_deciles
from marketmood.plans.collection import collect_price_files
from marketmood.plans.inputs import load_bars, load_daily_sentiment
from marketmood.plans.sentiment import score_news
from marketmood.schemas import TICKER_DATE_KEY
from marketmood.sources.tables import read_table
from marketmood.stages.combine import combine_stage_files
from marketmood.stages.layout import OutputLayout
from marketmood.workspace import materialize, run_concurrently

_INPUTS_AND_RETURN = (*MODEL_INPUTS, "daily_return")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 44-column table of prices, sentiment, lags and indicators used by all return models."""
    return feature_table(
        load_bars(spark, data_dir), load_daily_sentiment(spark, data_dir)
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31 model features with the same-day return as the target."""
    return build_training_examples(
        build_feature_table(spark, data_dir), horizon=0
    ).drop("target_date")


def next_day_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31 model features with the next trading day's return as the target."""
    return build_training_examples(build_feature_table(spark, data_dir), horizon=1)


def holdout_split_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feature rows by ticker and date and hold out the last 20%."""
    numbered = splits.number_rows_for_split(
        get_feature_keys(load_bars(spark, data_dir)), "ticker_date"
    )
    return splits.with_holdout(numbered).withColumnRenamed("position", "row_index")


def holdout_split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 20% of trading days, so that the training period strictly precedes the test period."""
    numbered = splits.number_rows_for_split(
        get_feature_keys(load_bars(spark, data_dir)), "date"
    )
    return splits.with_holdout(numbered).selectExpr(
        *TICKER_DATE_KEY, "int(position) AS date_index", "split"
    )


def expanding_folds_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row its role in five expanding-window folds, ordered by ticker and then date."""
    numbered = splits.number_rows_for_split(
        get_feature_keys(load_bars(spark, data_dir)), "ticker_date"
    )
    return splits.assign_folds(numbered).select("fold", *TICKER_DATE_KEY, "role")


def expanding_folds_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges and row counts of five walk-forward folds over the trading calendar."""
    return splits.fold_periods(get_feature_keys(load_bars(spark, data_dir)))


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Z-score the training and holdout features using training set statistics, and save the fitted scaler."""
    numbered = splits.number_rows_for_split(
        build_feature_table(spark, data_dir).select(*TICKER_DATE_KEY, *MODEL_INPUTS),
        "ticker_date",
    )
    split = splits.make_holdout_split(numbered.size)
    scaler = Scaler.fit(split.train(numbered), MODEL_INPUTS)
    scaled = scaler.transform(splits.with_holdout(numbered)).select(
        *TICKER_DATE_KEY, "split", *MODEL_INPUTS
    )
    if split.test_start == 0:
        return scaled.filter("false")
    scaler.save(spark, OutputLayout.at(spark, output_dir).report("scaler"))
    return scaled


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Pearson correlations of the features and the daily return."""
    features_df = materialize(
        build_feature_table(spark, data_dir).select(*_INPUTS_AND_RETURN)
    )
    return correlation_matrix(features_df, _INPUTS_AND_RETURN)


def approx_feature_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of each feature and the return, to detect sparsity or skew before training."""
    return column_deciles(build_feature_table(spark, data_dir), _INPUTS_AND_RETURN)


def features_from_stage_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect the prices and score the news, then build the feature table using only those stages' output files."""
    layout = OutputLayout.at(spark, output_dir)
    run_concurrently(
        spark,
        lambda run_stage: run_stage(spark, data_dir, layout.root),
        (collect_price_files, score_news),
    )
    return derive_features(
        combine_stage_files(spark, layout, read_table(spark, data_dir, "watchlist"))
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features as of the end of each day, to avoid look-ahead bias in backtests."""
    return build_point_in_time_inputs(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "scored_news"),
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training period per holdout month, as a signal for retraining."""
    numbered = splits.number_rows_for_split(feature_matrix(spark, data_dir), "date")
    split = splits.make_holdout_split(numbered.size)
    return compute_feature_drift(
        split.train(numbered), split.test(numbered), MODEL_INPUTS
    )
