"""Mergeable summaries of price history segments, and point-in-time prefix scans over them.

A segment acts on each exponential average as an affine map: it scales the previous value by ``decay**rows`` and adds
its own sum. These maps compose, so a history is split into blocks. A late or corrected bar creates a new *version* of
its own block's summary only, and the history before a block is merged from a logarithmic number of summaries.

Whether a segment's first bar has a return depends on the previous bar, so a summary stores that first bar separately:

==============  ==============================================================
``bars``        the number of bars
``opening``     date and close of the first bar
``closing``     the close of the last bar
``rows``        the number of bars after the first that have a return
``first_kept``  the close of the first of those rows
``sums``        the decayed sums of the price moves between those rows
``recent``      the last of those rows, enough for the longest moving average
==============  ==============================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    getbit,
    lag,
    last,
    lit,
    max_by,
    reverse,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    when,
)

from marketmood.operators.features import WARM_UP_ROWS, price_indicators
from marketmood.operators.indicators import get_required_sums, price_moves

BLOCK_VERSION_KEY = ("ticker", "block", "day")


def summarize_block_versions(bars: DataFrame) -> DataFrame:
    """Compute one ``summary`` per ticker, ``block`` and ``day`` from the block's bars as of that day."""
    date_window = Window.partitionBy(*BLOCK_VERSION_KEY).orderBy("date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = date_window.rowsBetween(1, Window.unboundedFollowing)
    returns_df = bars.withColumn(
        "row", _row(col("date"), col("close"), lag("close").over(date_window))
    )
    change = coalesce(
        col("row.close") - last("row.close", ignorenulls=True).over(preceding_window),
        lit(0.0),
    )
    moves = price_moves(col("change"))
    sums = (
        F.sum(moves[spec.source] * F.pow(spec.decay, "age"))
        for spec in get_required_sums(price_indicators())
    )
    summary = _struct(
        bars=count("*"),
        opening=F.min(struct("date", "close")),
        closing=max_by("close", "date"),
        rows=count("row"),
        first_kept=F.min("row")["close"],
        sums=array(*sums),
        recent=sort_array(collect_list("row")),
    )
    changes_df = returns_df.withColumns(
        {"change": change, "age": count("row").over(following_window)}
    )
    return changes_df.groupBy(*BLOCK_VERSION_KEY).agg(summary.alias("summary"))


def with_history_summary(
    queries: DataFrame, block_versions: DataFrame, num_blocks: int
) -> DataFrame:
    """Add ``past``: the merged summary of a ticker's blocks before ``block``, using their latest versions as of ``day``.

    Block indices are in ``[0, num_blocks)``. This is a bottom-up prefix scan over a binary tree whose nodes are also
    versioned. At each level, a version row becomes a version of its parent node, and a query row in a right child
    merges in its left sibling. No level adds rows, and all levels share one shuffle by ticker.
    """
    df = block_versions.unionByName(
        queries.withColumn("is_question", lit(True)), allowMissingColumns=True
    )
    df = df.repartition("ticker")
    is_version = col("is_question").isNull()
    merged_summary = _merge_summaries(col("earlier"), col("later"))
    for level in range((num_blocks - 1).bit_length()):
        as_of_window = Window.partitionBy(
            "ticker", shiftright("block", level + 1)
        ).orderBy("day")
        is_right = getbit("block", lit(level)) == 1
        left, right = (
            last(when(is_version & side, col("summary")), ignorenulls=True).over(
                as_of_window
            )
            for side in (~is_right, is_right)
        )
        later = when(is_version, right).otherwise(col("summary"))
        df = df.withColumns(
            {"earlier": when(is_version | is_right, left), "later": later}
        )
        df = df.withColumn("summary", merged_summary)
    return df.filter("is_question").select(
        *queries.columns, col("summary").alias("past")
    )


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _row(date: Column, close: Column, previous_close: Column) -> Column:
    """Build a struct of date, close and daily return, or null if the previous close is null or zero."""
    return when(
        previous_close != 0,
        _struct(date=date, close=close, daily_return=close / previous_close - 1),
    )


def _merge_summaries(earlier: Column, later: Column) -> Column:
    """Merge the summaries of two consecutive segments. Null represents an empty segment."""
    boundary_bar = _row(
        later["opening"]["date"], later["opening"]["close"], earlier["closing"]
    )
    last_valid_close = try_element_at(earlier["recent"], lit(-1))["close"]
    boundary_moves = price_moves(
        coalesce(boundary_bar["close"] - last_valid_close, lit(0.0))
    )
    next_moves = price_moves(
        coalesce(
            later["first_kept"] - coalesce(boundary_bar["close"], last_valid_close),
            lit(0.0),
        )
    )
    added_rows = later["rows"] + boundary_bar.isNotNull().cast("int")
    sums = (
        earlier["sums"][index] * F.pow(spec.decay, added_rows)
        + (boundary_moves[spec.source] + next_moves[spec.source] / spec.decay)
        * F.pow(spec.decay, later["rows"])
        + later["sums"][index]
        for index, spec in enumerate(get_required_sums(price_indicators()))
    )
    latest_first = reverse(
        concat(earlier["recent"], array_compact(array(boundary_bar)), later["recent"])
    )
    merged = _struct(
        bars=earlier["bars"] + later["bars"],
        opening=earlier["opening"],
        closing=later["closing"],
        rows=earlier["rows"] + added_rows,
        first_kept=coalesce(
            earlier["first_kept"], boundary_bar["close"], later["first_kept"]
        ),
        sums=array(*sums),
        recent=reverse(F.slice(latest_first, 1, WARM_UP_ROWS)),
    )
    return when(earlier.isNull(), later).when(later.isNull(), earlier).otherwise(merged)
