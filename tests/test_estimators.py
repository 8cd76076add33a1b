"""Tests for the models as MLlib pipeline stages. All texts and returns are synthetic."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder

from marketmood.models.estimators import ReturnForest, SentimentClassifier, TextCleaner
from marketmood.models.returns.model import ReturnModel
from marketmood.models.returns.trees import ForestSettings
from marketmood.schemas import LABELS
from tests.helpers import assert_same_rows


def test_text_pipeline_fits_and_predictions_match_after_reload(
    table, odd_dir, tmp_path
):
    rows = [
        (n, LABELS[n % 3], f"The {('SLUMP! ', 'Notice. ', 'surge ')[n % 3] * 30}")
        for n in range(150)
    ]
    edge_case_rows = [
        (150, "neutral", None),
        (151, "neutral", "123 !"),
        (152, None, "surge"),
        (153, "other", "surge"),
    ]
    posts_df = table(rows + edge_case_rows, "id long, tone string, body string")
    cleaner = TextCleaner(inputCol="body", outputCol="words", wordLists=odd_dir)
    classifier = SentimentClassifier(
        inputCol="words", labelCol="tone", idCol="id", maxIter=1, batchSize=4
    )
    model = Pipeline(stages=[cleaner, classifier]).fit(posts_df)
    predictions = model.transform(posts_df).collect()
    assert {row.id for row in predictions} == {*range(150), 152, 153}
    assert all(row.sentiment_label == row.tone for row in predictions if row.id < 150)
    model.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(posts_df), predictions
    )


def test_param_grid_forest_matches_direct_fit_after_reload(table, tmp_path):
    rows = [
        ("A", date(2024, 1, 1) + timedelta(n), n % 8 * 1.0, n % 5 * 1.0, n % 8 / 100)
        for n in range(120)
    ]
    train_df = table(
        rows, "ticker string, date date, cue double, noise double, gain double"
    )
    forest = ReturnForest(
        inputCols=["cue", "noise"], labelCol="gain", predictionCol="guess", numTrees=3
    )
    shallow_model, deep_model = Pipeline(stages=[forest]).fit(
        train_df, ParamGridBuilder().addGrid(forest.maxDepth, [1, 4]).build()
    )
    evaluate_mae = RegressionEvaluator(
        predictionCol="guess", labelCol="gain", metricName="mae"
    ).evaluate
    assert (
        evaluate_mae(deep_model.transform(train_df))
        < 0.001
        < evaluate_mae(shallow_model.transform(train_df))
    )

    direct_model = ReturnModel.fit(
        train_df.withColumnRenamed("gain", "target"),
        ["cue", "noise"],
        ForestSettings(3, 4),
    )
    deep_model.save(str(tmp_path / "model"))
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(train_df),
        direct_model.predict(train_df, "guess"),
    )


def test_unfitted_pipeline_preserves_params_after_reload(spark, tmp_path):
    Pipeline(stages=[ReturnForest(maxDepth=7, standardization=False)]).save(
        str(tmp_path / "plan")
    )
    [forest] = Pipeline.load(str(tmp_path / "plan")).getStages()
    assert [
        forest.getOrDefault(name)
        for name in ("maxDepth", "numTrees", "standardization")
    ] == [7, 100, False]
