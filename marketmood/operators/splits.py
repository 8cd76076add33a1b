"""Holdout splits, expanding-window cross-validation folds and stratified splits."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from marketmood.operators.ordering import (
    NumberedRows,
    number_dates,
    number_rows,
    number_ticker_days,
)
from marketmood.workspace import materialize, small_table

HOLDOUT_FRACTION = Fraction(1, 5)
FOLDS = 5
SEED = 42

SplitOrder = Literal["date", "ticker_date"]


class Split(NamedTuple):
    """A train/test split that tests on positions in ``[test_start, test_end)`` and trains on all earlier ones."""

    test_start: int
    test_end: int

    def train(self, numbered: NumberedRows) -> DataFrame:
        return numbered.rows.filter(f"position < {self.test_start}")

    def test(self, numbered: NumberedRows) -> DataFrame:
        return numbered.rows.filter(
            f"position >= {self.test_start} AND position < {self.test_end}"
        )


def number_rows_for_split(df: DataFrame, order: SplitOrder = "date") -> NumberedRows:
    """Number the rows for splitting.

    With ``date``, training data always precedes test data. With ``ticker_date``, whole tickers are held out, so the
    training and test sets cover the same period.
    """
    if order == "date":
        return number_dates(df)
    if order == "ticker_date":
        return number_ticker_days(df)
    raise ValueError(f"Unknown order {order!r}; use 'date' or 'ticker_date'.")


def make_holdout_split(size: int, test_fraction: Fraction = HOLDOUT_FRACTION) -> Split:
    """Hold out the last ``test_fraction`` of the positions, rounding the test size up."""
    return Split(size - math.ceil(size * test_fraction), size)


def expanding_folds(size: int, n_folds: int = FOLDS) -> list[Split]:
    """Return folds with equal, consecutive test ranges ending at ``size``, or none if there are too few positions."""
    test_size = size // (n_folds + 1)
    if test_size == 0:
        return []
    return [
        Split(start, start + test_size)
        for start in range(size - n_folds * test_size, size, test_size)
    ]


def with_holdout(
    numbered: NumberedRows, test_fraction: Fraction = HOLDOUT_FRACTION
) -> DataFrame:
    """Add a ``split`` column that marks each row as ``train`` or ``test``."""
    test_start = make_holdout_split(numbered.size, test_fraction).test_start
    return numbered.rows.withColumn(
        "split", when(col("position") < test_start, "train").otherwise("test")
    )


def assign_folds(numbered: NumberedRows, n_folds: int = FOLDS) -> DataFrame:
    """Explode each row into one row per ``fold`` that uses it, with a ``role`` of ``train`` or ``test``."""
    position = col("position")
    roles = [
        when(position < split.test_start, "train").when(
            position < split.test_end, "test"
        )
        for split in expanding_folds(numbered.size, n_folds)
    ]
    fold_roles = posexplode(array(*roles).cast("array<string>")).alias("fold", "role")
    return numbered.rows.select("*", fold_roles).filter("role IS NOT NULL")


def fold_periods(df: DataFrame, n_folds: int = FOLDS) -> DataFrame:
    """Return the train and test date ranges and row counts of each expanding fold over the dates in ``df``."""
    fold_dates = assign_folds(
        number_dates(df.groupBy("date").agg(F.count("*").alias("n"))), n_folds
    )
    return fold_dates.groupBy("fold").agg(
        expr("min(date) FILTER (WHERE role = 'train') AS train_start"),
        expr("max(date) FILTER (WHERE role = 'train') AS train_end"),
        expr("min(date) FILTER (WHERE role = 'test') AS test_start"),
        expr("max(date) FILTER (WHERE role = 'test') AS test_end"),
        expr("sum(n) FILTER (WHERE role = 'train') AS n_train"),
        expr("sum(n) FILTER (WHERE role = 'test') AS n_test"),
    )


def validation_quotas(
    label_counts: Mapping[str, int], valid_fraction: Fraction = HOLDOUT_FRACTION
) -> dict[str, int]:
    """Allocate validation rows across labels by the largest remainder method, breaking ties alphabetically."""
    total = sum(label_counts.values())
    n_valid = math.ceil(total * valid_fraction)
    quotas = {label: n_valid * count // total for label, count in label_counts.items()}
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(n_valid * label_counts[label] % total), label),
    )
    for label in by_remainder[: n_valid - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_stratified_split(
    labeled_df: DataFrame,
    key_cols: Sequence[str] = ("corpus", "text_id"),
    valid_fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``valid``) and ``valid_quota``, the exact number of ``valid`` rows for the label.

    Rows are sampled by a seeded hash of ``key_cols``, so the split is independent of input order and partitioning.
    They are ranked by a range sort, which spreads even a dominant label over all tasks. ``label`` must be a non-null,
    low-cardinality class label.
    """
    materialized = materialize(labeled_df)
    label_counts = dict(sorted(materialized.groupBy("label").count().collect()))
    quotas = validation_quotas(label_counts, valid_fraction)
    ranges, offset = [], 0
    for label, count in label_counts.items():
        ranges.append((label, offset, quotas[label]))
        offset += count

    ranked = number_rows(
        materialized, ["label", xxhash64(lit(seed), *key_cols), *key_cols]
    ).rows
    ranges_df = small_table(
        labeled_df.sparkSession, ranges, "label string, _first long, valid_quota long"
    )
    split = when(
        col("position") - col("_first") < col("valid_quota"), "valid"
    ).otherwise("train")
    return ranked.join(broadcast(ranges_df), "label").select(
        *labeled_df.columns, split.alias("split"), "valid_quota"
    )
