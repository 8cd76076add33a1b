"""``pyspark.ml`` wrappers for the text cleaner and both models, supporting pipelines, parameter grids and persistence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasSeed,
    HasStandardization,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketmood.models.returns.model import DEFAULT_FOREST_SETTINGS, ReturnModel
from marketmood.models.sentiment.model import SentimentModel
from marketmood.models.sentiment.network import TrainingSettings
from marketmood.models.sentiment.training import train_classifier
from marketmood.operators.cleaning import Lexicon
from marketmood.operators.features import MODEL_INPUTS
from marketmood.schemas import TICKER_DATE_KEY, LABELS
from marketmood.workspace import materialize

# Map MLlib parameter names to TrainingSettings and ForestSettings fields.
_TRAINING_FIELDS = {
    "maxIter": "max_epochs",
    "stepSize": "learning_rate",
    "batchSize": "batch_size",
    "patience": "patience",
    "seed": "seed",
}
_FOREST_FIELDS = {
    "numTrees": "trees",
    "maxDepth": "max_depth",
    "minInstancesPerSplit": "min_split",
    "minInstancesPerNode": "min_leaf",
    "seed": "seed",
}


def _param(name: str, doc: str, converter: Callable = TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PersistableStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept parameters as keyword arguments and persist them."""

    _defaults: dict[str, object] = {}

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(**self._defaults)
        self.setParams(**params)

    def setParams(self, **params: object) -> _PersistableStage:
        """Set parameters by name."""
        return self._set(**params)

    def _as_fields(self, param_to_field: dict[str, str]) -> dict[str, object]:
        return {
            field: self.getOrDefault(name) for name, field in param_to_field.items()
        }


class _FittedStage(_PersistableStage, Model):
    """Base class for stages that wrap a trained model as ``fitted`` and save it in the ``data`` subdirectory."""

    _kind: type[SentimentModel | ReturnModel]

    def __init__(
        self, fitted: SentimentModel | ReturnModel | None = None, **params: object
    ) -> None:
        super().__init__(**params)
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        return _FittedWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedReader(cls)


class _FittedWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the parameters last: loading requires them, so a partial save cannot be loaded.
        self.instance.fitted.save(f"{path}/data")
        super().saveImpl(path)


class _FittedReader(DefaultParamsReader):
    def load(self, path: str) -> _FittedStage:
        stage = super().load(path)
        stage.fitted = stage._kind.load(self.sparkSession, f"{path}/data")
        return stage


class TextCleaner(_PersistableStage, Transformer, HasInputCol, HasOutputCol):
    """Adds a cleaned text column and drops rows whose text is empty after cleaning.

    Saving the stage persists the path to the word lists, not their contents.
    """

    wordLists = _param(
        "wordLists",
        "folder of the stop list and the noun dictionaries",
        TypeConverters.toString,
    )
    _defaults = {"inputCol": "text", "outputCol": "processed_text"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lexicon = Lexicon.load(dataset.sparkSession, self.getOrDefault(self.wordLists))
        cleaned_df = lexicon.with_processed_text(
            dataset, self.getInputCol(), self.getOutputCol()
        )
        return cleaned_df.filter(col(self.getOutputCol()) != "")


class SentimentClassifierModel(_FittedStage, HasInputCol):
    """Adds ``sentiment_label`` and one ``sentiment_prob_`` column per class to cleaned texts."""

    _kind = SentimentModel
    _defaults = {"inputCol": "processed_text"}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.score(dataset, self.getInputCol())


class SentimentClassifier(
    _PersistableStage,
    Estimator,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
):
    """Trains the sentiment network on cleaned texts, holding out 20% for early stopping.

    Rows with empty text or a label outside the three ``LABELS`` are filtered out.
    """

    idCol = _param(
        "idCol",
        "column of distinct integers, which fix the split and the batches",
        TypeConverters.toString,
    )
    batchSize = _param("batchSize", "texts per step")
    patience = _param(
        "patience", "epochs without improvement after which training stops"
    )
    _defaults = {
        **SentimentClassifierModel._defaults,
        "idCol": "text_id",
        **{
            name: getattr(TrainingSettings(), field)
            for name, field in _TRAINING_FIELDS.items()
        },
    }

    def _fit(self, dataset: DataFrame) -> SentimentClassifierModel:
        texts_df = dataset.select(
            self.getOrDefault(self.idCol),
            self.getLabelCol(),
            self.getInputCol(),
            lit("given"),
        )
        corpus_df = texts_df.toDF("text_id", "label", "processed_text", "corpus")
        valid_df = materialize(
            corpus_df.filter(col("label").isin(*LABELS) & (col("processed_text") != ""))
        )
        run = train_classifier(
            valid_df, TrainingSettings(**self._as_fields(_TRAINING_FIELDS))
        )
        return self._copyValues(SentimentClassifierModel(run.model))


class ReturnForestModel(_FittedStage, HasPredictionCol):
    """Adds the predicted return to rows of unscaled features. Use ``fitted.importances()`` for feature importances."""

    _kind = ReturnModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.predict(dataset, self.getPredictionCol())


class ReturnForest(
    _PersistableStage,
    Estimator,
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasStandardization,
    HasSeed,
):
    """Fits a scaler and a random forest to examples with no missing values.

    Bootstrap sampling is deterministic, keyed on ``ticker`` and ``date``.
    """

    numTrees = _param("numTrees", "number of trees")
    maxDepth = _param("maxDepth", "greatest depth of a tree")
    minInstancesPerSplit = _param(
        "minInstancesPerSplit", "fewest rows of a node that may be split"
    )
    minInstancesPerNode = _param("minInstancesPerNode", "fewest rows of a leaf")
    _defaults = {
        "inputCols": list(MODEL_INPUTS),
        "labelCol": "target",
        **{
            name: getattr(DEFAULT_FOREST_SETTINGS, field)
            for name, field in _FOREST_FIELDS.items()
        },
    }

    def _fit(self, dataset: DataFrame) -> ReturnForestModel:
        feature_cols = self.getInputCols()
        settings = replace(DEFAULT_FOREST_SETTINGS, **self._as_fields(_FOREST_FIELDS))
        examples_df = materialize(
            dataset.select(
                *TICKER_DATE_KEY, *feature_cols, col(self.getLabelCol()).alias("target")
            )
        )
        fitted = ReturnModel.fit(
            examples_df, feature_cols, settings, self.getStandardization()
        )
        return self._copyValues(ReturnForestModel(fitted))
