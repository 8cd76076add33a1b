"""Tests for the standardized feature vectors passed to the random forest models."""

from marketmood.operators.scaling import Scaler


def test_float_vectors_match_double_vectors_cast_to_float(spark):
    df = spark.range(50).selectExpr(
        "sin(id) AS wave", "id * 123456789012345 AS volume", "7 AS flat"
    )
    for scaler in (Scaler.fit(df, df.columns), Scaler.identity(df.columns)):
        expected = df.select(scaler.vector().cast("array<float>")).collect()
        assert df.select(scaler.vector("float")).collect() == expected
