"""Z-score standardization and correlation of numeric columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode, try_divide

from marketmood.operators.vectors import as_matrix
from marketmood.sources.tables import write_table
from marketmood.workspace import small_table

_SCALER_SCHEMA = (
    "input_position int, feature string, mean double, deviation double, varies boolean"
)


class Moments(NamedTuple):
    """Standardization parameters for one column. ``deviation`` is 1 for a constant column."""

    feature: str
    mean: float = 0.0
    deviation: float = 1.0
    varies: bool = True

    @property
    def z_score_sql(self) -> str:
        if (self.mean, self.deviation) == (0, 1):
            return f"double(`{self.feature}`)"
        return f"(`{self.feature}` - double('{self.mean!r}')) / double('{self.deviation!r}')"


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler with a fixed column order. Uses population standard deviation, whereas MLlib uses sample."""

    columns: Sequence[Moments]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> Scaler:
        """Fit the scaler in one pass. Values are grouped by column index, which is cheaper to hash than a name."""
        values = df.select(
            posexplode(array(*(col(name).cast("double") for name in feature_cols)))
        )
        values = values.toDF("place", "value")
        stats_expr = expr(
            "array(avg(value), stddev_pop(value), min(value), max(value))"
        )
        stats_by_index = dict(values.groupBy("place").agg(stats_expr).collect())
        columns = []
        for index, name in enumerate(feature_cols):
            mean, stddev, min_value, max_value = stats_by_index.get(index, [0.0] * 4)
            varies = min_value < max_value and stddev > 0
            columns.append(
                Moments(name, mean, stddev)
                if varies
                else Moments(name, min_value, varies=False)
            )
        return cls(columns)

    @classmethod
    def identity(cls, feature_cols: Sequence[str]) -> Scaler:
        """Create a scaler that fixes the column order without scaling the values."""
        return cls([Moments(name) for name in feature_cols])

    @property
    def names(self) -> list[str]:
        return [column.feature for column in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score."""
        return df.withColumns(
            {column.feature: expr(column.z_score_sql) for column in self.columns}
        )

    def vector(self, element_type: str = "double") -> Column:
        """Return the z-scores as an array of ``element_type``. Casting the array afterwards would box every value."""
        values = (f"{element_type}({column.z_score_sql})" for column in self.columns)
        return expr(f"array({', '.join(values)})")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per column, overwriting any existing scaler at ``path``."""
        rows = [
            (position, *column) for position, column in enumerate(self.columns, start=1)
        ]
        write_table(small_table(spark, rows, _SCALER_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaler:
        """Read a scaler written by :meth:`save`."""
        return cls(
            [
                Moments(*row[1:])
                for row in sorted(
                    spark.read.schema(_SCALER_SCHEMA).parquet(path).collect()
                )
            ]
        )


def correlation_matrix(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, or null if either is constant. Scans ``df`` twice.

    Correlation is the mean product of two columns' z-scores, so each batch contributes one small matrix product.
    """
    scaler = Scaler.fit(df, feature_cols)
    n_features = len(feature_cols)

    def sum_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((n_features, n_features))
        n = 0
        for batch in batches:
            z_scores = as_matrix(batch["z_scores"], n_features)
            gram_matrix += z_scores.T @ z_scores
            n += len(z_scores)
        low, high = np.triu_indices(n_features)
        yield pa.record_batch(
            {
                "low": low,
                "high": high,
                "product": gram_matrix[low, high],
                "n": np.full(len(low), n),
            }
        )

    correlations = (
        df.select(scaler.vector().alias("z_scores"))
        .mapInArrow(sum_cross_products, "low long, high long, product double, n long")
        .groupBy("low", "high")
        .agg(try_divide(F.sum("product"), F.sum("n")).alias("r"))
    )
    pairs = [
        (a.feature, b.feature, min(i, j), max(i, j), a.varies and b.varies)
        for i, a in enumerate(scaler.columns)
        for j, b in enumerate(scaler.columns)
    ]
    pairs_df = small_table(
        df.sparkSession,
        pairs,
        "col_a string, col_b string, low long, high long, defined boolean",
    )
    r_sql = "CASE WHEN NOT defined THEN NULL WHEN low = high THEN 1D ELSE greatest(-1D, least(1D, r)) END AS r"
    return pairs_df.join(correlations, ["low", "high"], "left").selectExpr(
        "col_a", "col_b", r_sql
    )
