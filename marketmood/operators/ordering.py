"""Global row numbering and running aggregates that avoid moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, broadcast, col, count, expr, struct

from marketmood.functions.windows import trading_day_number
from marketmood.operators.lookup import join_lookup
from marketmood.workspace import materialize, small_table

BLOCK_ROWS = 1 << 20


class NumberedRows(NamedTuple):
    """Rows with a ``position`` column that runs from 0 to ``size - 1`` without gaps."""

    rows: DataFrame
    size: int


def number_rows(rows: DataFrame, order: Sequence[Column | str]) -> NumberedRows:
    """Number the rows in the given order, which should have no ties.

    Rows are range-sorted and numbered within each partition; per-partition offsets then make the numbers contiguous.
    """
    sorted_df = rows.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
    )
    materialized = materialize(sorted_df)
    partition_stats = sorted(
        materialized.groupBy("_part").agg(F.min("_id"), count("*")).collect()
    )
    starts = [0, *accumulate(size for _, _, size in partition_stats)]
    offsets = [
        (part_id, start - first_id)
        for (part_id, first_id, _), start in zip(
            partition_stats, starts[:-1], strict=True
        )
    ]
    joined = materialized.join(
        broadcast(small_table(rows.sparkSession, offsets, "_part int, _shift long")),
        "_part",
    )
    return NumberedRows(
        joined.selectExpr(*rows.columns, "_id + _shift AS position"), starts[-1]
    )


def with_running_aggregates(
    rows: DataFrame, order: str, agg_func: Callable[[str], Column], **values: Column
) -> DataFrame:
    """Add the running sum, minimum or maximum of each named value over all preceding rows, or null if there are none.

    The ``order`` column must hold unique zero-based positions. Each block of ``BLOCK_ROWS`` positions is its own window
    partition, prefixed with a summary row for all preceding blocks. Only the summary rows go through a single task.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
            for name in values
        }

    block_df = materialize(rows).withColumns(
        {**values, "_block": expr(f"{order} DIV {BLOCK_ROWS}")}
    )
    block_aggs = block_df.groupBy("_block").agg(
        *(agg_func(name).alias(name) for name in values)
    )
    seeded_df = block_df.unionByName(
        block_aggs.withColumns(aggregate_preceding(Window.orderBy("_block"))),
        allowMissingColumns=True,
    )
    running_df = seeded_df.withColumns(
        aggregate_preceding(
            Window.partitionBy("_block").orderBy(asc_nulls_first(order))
        )
    )
    return running_df.filter(col(order).isNotNull()).drop("_block")


def number_ticker_days(rows: DataFrame) -> NumberedRows:
    """Number rows by ticker and date, as the index within the ticker plus the row count of all preceding tickers.

    Only the tickers are sorted globally. A range sort of the rows would compute them twice and then shuffle them.
    """
    # Wrap the join key in a struct to make it null-safe, so rows with a null ticker are not dropped.
    materialized = materialize(
        rows.withColumn("_day", trading_day_number())
    ).withColumn("_ticker", struct("ticker"))
    ticker_counts = materialize(materialized.groupBy("_ticker").count())
    [(size,)] = ticker_counts.agg(F.sum("count")).collect()
    offsets = with_running_aggregates(
        number_rows(ticker_counts, ["_ticker"]).rows,
        "position",
        F.sum,
        _start=col("count"),
    )
    joined = join_lookup(
        materialized, materialize(offsets.select("_ticker", "_start")), "_ticker"
    )
    return NumberedRows(
        joined.selectExpr(*rows.columns, "coalesce(_start, 0) + _day - 1 AS position"),
        size or 0,
    )


def number_dates(rows: DataFrame) -> NumberedRows:
    """Assign each row a zero-based dense rank by date. The broadcast is bounded by the number of distinct dates."""
    materialized = materialize(rows)
    dates = sorted(date for (date,) in materialized.select("date").distinct().collect())
    calendar = small_table(
        rows.sparkSession, enumerate(dates), "position long, date date"
    )
    return NumberedRows(
        materialized.join(broadcast(calendar), "date").selectExpr(
            *rows.columns, "position"
        ),
        len(dates),
    )
