"""One forest per ticker, as an alternative to a pooled model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, pmod

from marketmood.models.returns.model import DEFAULT_FOREST_SETTINGS
from marketmood.models.returns.trees import (
    BATCH_ROWS,
    ROOT,
    ForestSettings,
    NodeSamples,
    grow_subtrees,
    build_tree_arrays,
    find_leaves,
)
from marketmood.operators.features import MODEL_INPUTS
from marketmood.operators.splits import make_holdout_split
from marketmood.operators.vectors import as_matrix
from marketmood.schemas import TICKER_DATE_KEY


def _fit_and_predict(
    x_train: np.ndarray,
    y_train: np.ndarray,
    x_test: np.ndarray,
    settings: ForestSettings,
) -> np.ndarray:
    rng = np.random.default_rng(settings.seed)
    prediction_sum = np.zeros(len(x_test))
    trees_per_batch = max(1, BATCH_ROWS // len(y_train))
    # Sort the ticker's rows once per feature; each tree filters that order down to its bootstrap sample.
    sorted_rows = x_train.T.argsort(kind="stable")
    for batch_start in range(0, settings.trees, trees_per_batch):
        probabilities = np.full(len(y_train), 1 / len(y_train))
        bootstrap_counts = rng.multinomial(
            len(y_train),
            probabilities,
            size=min(trees_per_batch, settings.trees - batch_start),
        )
        tree, row = np.nonzero(bootstrap_counts)
        samples = NodeSamples(
            x_train.T.take(row, axis=1),
            y_train[row],
            bootstrap_counts[tree, row],
            tree,
            np.full(len(row), ROOT),
        )
        sample_idx = np.full(bootstrap_counts.shape, -1)
        sample_idx[tree, row] = np.arange(len(row))
        sort_orders = [
            order.compress(order >= 0)
            for order in (sample_idx.take(rows, axis=1).ravel() for rows in sorted_rows)
        ]
        tree_arrays = build_tree_arrays(grow_subtrees(samples, settings, sort_orders))
        prediction_sum = sum(
            tree_arrays.value[find_leaves(tree_arrays, x_test)], prediction_sum
        )
    return np.clip(prediction_sum / settings.trees, y_train.min(), y_train.max())


def forecast_each_ticker(
    examples_df: DataFrame,
    feature_cols: Sequence[str] = MODEL_INPUTS,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Predict the last 20% of each ticker's rows with a forest fitted on that ticker's earlier rows.

    Each ticker has one row per day, so group size is bounded by the number of dates. Tickers are fitted in parallel.
    """
    n_features = len(feature_cols)

    def forecast_ticker(group: pa.Table) -> pa.Table:
        group = group.sort_by("date")
        n_train = make_holdout_split(group.num_rows).test_start
        features = as_matrix(group["inputs"].combine_chunks(), n_features)
        target = group["actual"].to_numpy()
        if n_train == 0:
            test_rows, predictions = group[:0], np.empty(0)
        else:
            test_rows = group[n_train:]
            predictions = _fit_and_predict(
                features[:n_train], target[:n_train], features[n_train:], settings
            )
        passthrough_cols = {
            name: test_rows[name] for name in (*TICKER_DATE_KEY, "actual")
        }
        return pa.table(
            {
                **passthrough_cols,
                "n_train": np.full(len(predictions), n_train),
                "predicted": predictions,
            }
        )

    # Fitting is expensive relative to the data size, so set the partition count instead of leaving it to adaptive query execution.
    spark = examples_df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism * 4,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Casting to float drops the low-order bits of the daily means, which depend on how the articles were partitioned.
    feature_vector = array(*feature_cols).cast("array<float>")
    return (
        examples_df.select(
            *TICKER_DATE_KEY,
            feature_vector.alias("inputs"),
            col("target").alias("actual"),
        )
        .withColumn("task", pmod(F.hash("ticker"), n_partitions))
        .repartitionById(n_partitions, "task")
        .groupBy("task", "ticker")
        .applyInArrow(
            forecast_ticker,
            "ticker string, date date, n_train long, actual double, predicted double",
        )
    )
