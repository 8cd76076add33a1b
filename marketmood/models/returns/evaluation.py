"""Out-of-sample evaluation of the return model. Every function takes the output of ``build_training_examples``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from marketmood.models.returns.model import DEFAULT_FOREST_SETTINGS, ReturnModel
from marketmood.models.returns.trees import ForestSettings
from marketmood.operators.features import MODEL_INPUTS, PRICE_INPUTS
from marketmood.operators.regression_reports import error_measures
from marketmood.operators.splits import (
    FOLDS,
    SplitOrder,
    expanding_folds,
    make_holdout_split,
    number_rows_for_split,
)
from marketmood.schemas import TICKER_DATE_KEY
from marketmood.workspace import run_concurrently, small_table

# Feature sets for measuring the contribution of sentiment. The empty set is a baseline that predicts the mean training target.
ABLATION_VARIANTS = {"all": MODEL_INPUTS, "price_only": PRICE_INPUTS, "mean": ()}


class Holdout(NamedTuple):
    """Materialized training and test rows."""

    train: DataFrame
    test: DataFrame


def split_holdout(examples_df: DataFrame, order: SplitOrder = "date") -> Holdout | None:
    """Hold out the last 20% as a test set. Return None if the training set would be empty."""
    numbered = number_rows_for_split(examples_df, order)
    split = make_holdout_split(numbered.size)
    return (
        Holdout(split.train(numbered), split.test(numbered))
        if split.test_start
        else None
    )


def predict_walk_forward(
    examples_df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Predict each expanding-window fold with a forest fitted on all earlier dates."""
    spark = examples_df.sparkSession
    numbered = number_rows_for_split(examples_df, "date")
    splits = expanding_folds(numbered.size, n_folds)

    def predict_fold(fold: int) -> DataFrame:
        model = ReturnModel.fit(
            splits[fold].train(numbered), settings=settings, standardize=False
        )
        predictions_df = model.predict(splits[fold].test(numbered))
        return predictions_df.selectExpr(
            *TICKER_DATE_KEY, f"{fold} AS fold", "target AS actual", "predicted"
        )

    empty_df = small_table(
        spark, [], "ticker string, date date, fold int, actual double, predicted double"
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, predict_fold, range(len(splits))),
        empty_df,
    )


def run_feature_ablation(
    examples_df: DataFrame,
    variants: Mapping[str, Sequence[str]] = ABLATION_VARIANTS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Compute error metrics for each named feature set on the last 20% of dates."""
    spark = examples_df.sparkSession
    holdout = split_holdout(examples_df)
    schema = "variant string, n_inputs int, n_train long, n_test long, mae double, rmse double, r2 double"
    if holdout is None:
        return small_table(spark, [], schema)
    [(n_train, mean_target)] = holdout.train.agg(count("*"), avg("target")).collect()

    def evaluate_variant(name: str) -> tuple:
        feature_cols = variants[name]
        if feature_cols:
            predictions_df = ReturnModel.fit(
                holdout.train, feature_cols, settings, standardize=False
            ).predict(holdout.test)
        else:
            predictions_df = holdout.test.withColumn("predicted", lit(mean_target))
        [metrics] = (
            predictions_df.withColumnRenamed("target", "actual")
            .agg(*error_measures())
            .collect()
        )
        return name, len(feature_cols), n_train, *metrics

    return small_table(
        spark, run_concurrently(spark, evaluate_variant, variants), schema
    )
