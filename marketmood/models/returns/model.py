"""Return prediction model that combines a scaler over named features with a random forest."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from marketmood.models.returns.binned_forest import BinnedForest
from marketmood.models.returns.forest import Forest, TrainingSet
from marketmood.models.returns.trees import ForestSettings
from marketmood.operators.features import MODEL_INPUTS
from marketmood.operators.scaling import Scaler
from marketmood.schemas import TICKER_DATE_KEY, require_columns
from marketmood.sources.files import new_version, get_published_version
from marketmood.sources.tables import table_path
from marketmood.workspace import small_table

DEFAULT_FOREST_SETTINGS = ForestSettings(trees=100, max_depth=10)


def build_training_set(examples_df: DataFrame, scaler: Scaler) -> TrainingSet:
    """Scale the examples and convert them to a ``TrainingSet`` for fitting forests."""
    key = xxhash64(*TICKER_DATE_KEY).alias("key")
    return TrainingSet.of(
        examples_df.select(key, scaler.vector("float").alias("inputs"), "target")
    )


def rank_importances(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Return each feature's input position, importance and importance rank, breaking ties by name."""
    names = list(importances)
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, names.index(name) + 1, importances[name], rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return small_table(
        spark,
        rows,
        "feature string, input_position int, importance double, importance_rank int",
    )


@dataclass(frozen=True)
class ReturnModel:
    """Predicts returns from unscaled features."""

    spark: SparkSession
    scaler: Scaler
    forest: Forest | BinnedForest

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        feature_cols: Sequence[str] = MODEL_INPUTS,
        settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
        standardize: bool = True,
    ) -> ReturnModel:
        """Fit on all of ``examples_df``. Store or materialize it first, because it is scanned several times."""
        require_columns(
            examples_df.columns,
            [*TICKER_DATE_KEY, *feature_cols, "target"],
            "The training examples",
        )
        scaler = (
            Scaler.fit(examples_df, feature_cols)
            if standardize
            else Scaler.identity(feature_cols)
        )
        training_set = build_training_set(examples_df, scaler)
        forest_cls = Forest if training_set.suits_mllib(settings) else BinnedForest
        return cls(
            examples_df.sparkSession, scaler, forest_cls.fit(training_set, settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ReturnModel:
        """Load a model written by :meth:`save`."""
        version_dir = get_published_version(spark, model_dir)
        if version_dir is None:
            raise FileNotFoundError(
                f"No return model has been saved under {model_dir}."
            )
        forest_cls = (
            BinnedForest if BinnedForest.is_saved(spark, version_dir) else Forest
        )
        return cls(
            spark,
            Scaler.load(spark, table_path(version_dir, "scaler")),
            forest_cls.load(spark, version_dir),
        )

    def save(self, model_dir: str) -> None:
        """Save the forest and the scaler, which records the feature order, atomically replacing any previous model."""
        with new_version(self.spark, model_dir) as version_dir:
            self.forest.save(version_dir)
            self.scaler.save(self.spark, table_path(version_dir, "scaler"))

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the predicted return as ``output_col``."""
        require_columns(df.columns, self.scaler.names, "The rows to predict")
        return self.forest.predict(df, self.scaler.vector("float"), output_col)

    def importances(self) -> DataFrame:
        """Rank features by their share of the forest's total reduction in squared error."""
        return rank_importances(
            self.spark,
            dict(zip(self.scaler.names, self.forest.importances(), strict=True)),
        )
