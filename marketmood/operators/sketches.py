"""Approximate statistics using mergeable sketches, which keep shuffles small regardless of input size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, hll_sketch_agg, hll_union_agg, lit

from marketmood.operators.cleaning import cleaned_tokens
from marketmood.workspace import materialize

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
DISTINCT_REGISTER_BITS = 15


def quantiles_sql(
    column: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> str:
    """Build a SQL aggregate expression that returns a column's approximate quantiles as an array."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return (
        f"percentile_approx(double({column}), array({probabilities_sql}), {accuracy})"
    )


def column_deciles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the nine deciles of each column in one pass. Returns ``feature``, ``decile``, ``n`` and ``estimate``."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    return (
        df.unpivot([], list(columns), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            expr(quantiles_sql("value", probabilities)).alias("estimates"),
        )
        .selectExpr("feature", "n", "posexplode(estimates) AS (place, estimate)")
        .selectExpr("feature", "place + 1 AS decile", "n", "estimate")
    )


def vocabulary_growth(texts: DataFrame, period_col: str = "month") -> DataFrame:
    """Return each calendar period's exact token count and its approximate per-period and cumulative distinct counts."""
    sketches = (
        texts.select(period_col, explode(cleaned_tokens()).alias("token"))
        .groupBy(period_col)
        .agg(
            F.count("*").alias("n_tokens"),
            hll_sketch_agg("token", DISTINCT_REGISTER_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window is safe because its input is only one sketch per period.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(period_col))
    # A merged sketch is estimated from its registers alone, so merging one with itself makes the estimate
    # independent of token insertion order.
    return sketches.withColumn("so_far", cumulative_sketch).selectExpr(
        period_col,
        "n_tokens",
        f"hll_sketch_estimate(hll_union(sketch, sketch)) AS distinct_in_{period_col}",
        "hll_sketch_estimate(hll_union(so_far, so_far)) AS distinct_so_far",
    )


def frequent_tokens(texts: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return every token with a relative frequency of at least ``1 / inverse_support``, and none below 75% of that.

    Uses lossy counting (Manku and Motwani, 2002) with epsilon set to a quarter of the support threshold. Each batch
    prunes tokens below epsilon, so the long tail is never shuffled and frequencies are undercounted by at most epsilon.
    """
    inverse_epsilon = 4 * inverse_support

    def count_and_prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"].flatten()
            distinct_tokens, counts = tokens.value_counts().flatten()
            is_frequent = counts.to_numpy() * inverse_epsilon >= len(tokens)
            # A sentinel row with a null token holds the batch's exact token count.
            yield pa.record_batch(
                {
                    "token": pa.concat_arrays(
                        [
                            distinct_tokens.filter(is_frequent),
                            pa.nulls(1, distinct_tokens.type),
                        ]
                    ),
                    "n": np.append(counts.filter(is_frequent), len(tokens)),
                }
            )

    batch_counts = texts.select(cleaned_tokens().alias("tokens")).mapInArrow(
        count_and_prune, "token string, n long"
    )
    merged = materialize(
        batch_counts.groupBy("token").agg(F.sum("n").alias("estimated_count"))
    )
    total_tokens = sum(count for _, count in merged.filter("token IS NULL").collect())
    frequent_df = merged.filter(
        f"token IS NOT NULL AND estimated_count * {inverse_epsilon} >= {3 * total_tokens}"
    )
    return frequent_df.withColumn("total_tokens", lit(total_tokens).cast("long"))
