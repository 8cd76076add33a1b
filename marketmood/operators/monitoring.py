"""Data quality and drift checks that indicate when to re-download data or retrain a model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from marketmood.functions.dates import month_of
from marketmood.functions.windows import lag_by_ticker
from marketmood.operators.ordering import number_dates, number_rows
from marketmood.schemas import TICKER_DATE_KEY
from marketmood.workspace import materialize, small_table

DRIFT_BINS = 10

_PRICE_COLUMNS = ("open", "high", "low", "close")
_EDGE_TOLERANCE = 1e-9
_MIN_BIN_SHARE = 0.0001


def detect_price_faults(bars: DataFrame) -> DataFrame:
    """Return each maximal run of sessions in which a ticker's bar is missing, nonpositive, out of range or frozen.

    A session is a date on which any ticker has a bar. A frozen (stale) bar repeats all four prices of the previous bar.
    """
    numbered_bars = number_dates(bars.select(*TICKER_DATE_KEY, *_PRICE_COLUMNS)).rows
    position = col("position")
    prev_position = lag_by_ticker("position")

    def build_interval(
        fault: str, condition: Column, first: Column = position, last: Column = position
    ) -> Column:
        return when(
            condition,
            struct(lit(fault).alias("fault"), first.alias("first"), last.alias("last")),
        )

    faults = array(
        build_interval(
            "missing", position > prev_position + 1, prev_position + 1, position - 1
        ),
        build_interval("nonpositive", least(*_PRICE_COLUMNS) <= 0),
        build_interval(
            "bad_range",
            expr("least(open, close) < low OR greatest(open, close) > high"),
        ),
        build_interval(
            "frozen", struct(*_PRICE_COLUMNS) == lag_by_ticker(struct(*_PRICE_COLUMNS))
        ),
    )
    intervals = numbered_bars.select("ticker", faults.alias("faults")).select(
        "ticker", inline(array_compact("faults"))
    )
    length = col("last") - col("first") + 1
    run_id = col("last") - F.sum(length).over(
        Window.partitionBy("ticker", "fault").orderBy("first")
    )
    runs = (
        intervals.withColumn("sound_before", run_id)
        .groupBy("ticker", "fault", "sound_before")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    calendar = numbered_bars.select("position", "date").distinct()
    for bound in ("first", "last"):
        runs = runs.join(broadcast(calendar.toDF(bound, f"{bound}_date")), bound)
    return runs.select(
        "ticker", "fault", "first_date", "last_date", length.alias("sessions")
    )


def compute_feature_drift(
    train_df: DataFrame, test_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Compute the population stability index per feature and month of ``test_df``, using exact ``train_df`` deciles.

    Both inputs should be materialized. Broadcast sizes are bounded by the number of features.
    """
    n_train = train_df.count()
    if n_train == 0:
        schema = "feature string, month string, n_train long, n_month long, psi double"
        return small_table(train_df.sparkSession, [], schema)

    values = posexplode(array(*feature_cols).cast("array<double>")).alias(
        "column", "value"
    )
    # Break ties on a hash of the row key so that repeated values do not skew the sort's range partitions.
    ranked = number_rows(
        train_df.select(values, F.hash(*TICKER_DATE_KEY).alias("tie")),
        ["column", "value", "tie"],
    ).rows
    decile_ranks = [
        math.ceil(Fraction(decile * n_train, DRIFT_BINS)) - 1
        for decile in range(1, DRIFT_BINS)
    ]
    rank = col("position") % n_train
    deciles = array(
        *(F.max(when(rank == r, col("value"))) for r in decile_ranks)
    ).alias("edges")
    edges = broadcast(
        materialize(
            ranked.filter(rank.isin(decile_ranks)).groupBy("column").agg(deciles)
        )
    )

    def compute_bin_shares(df: DataFrame, *group_cols: str) -> DataFrame:
        bin_index = size(
            F.filter("edges", lambda edge: col("value") - edge > _EDGE_TOLERANCE)
        )
        bin_shares = (count_if(col("bin") == i) / count("*") for i in range(DRIFT_BINS))
        clipped_shares = array(
            *(greatest(share, lit(_MIN_BIN_SHARE)) for share in bin_shares)
        )
        binned = (
            df.select(*group_cols, values)
            .join(edges, "column")
            .withColumn("bin", bin_index)
        )
        return binned.groupBy("column", *group_cols).agg(count("*"), clipped_shares)

    expected = broadcast(compute_bin_shares(train_df).toDF("column", "n_train", "q"))
    actual = compute_bin_shares(
        test_df.withColumn("month", month_of(col("date"))), "month"
    ).toDF("column", "month", "n_month", "p")
    psi = expr(
        "aggregate(zip_with(p, q, (a, b) -> (a - b) * ln(a / b)), 0D, (total, term) -> total + term) AS psi"
    )
    feature = get(lit(list(feature_cols)), "column").alias("feature")
    return actual.join(expected, "column").select(
        feature, "month", "n_train", "n_month", psi
    )
