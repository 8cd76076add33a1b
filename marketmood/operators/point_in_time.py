"""Point-in-time model inputs as of the end of each day, excluding later corrections and late-arriving bars or news.

A ticker's history is only revised on days when one of its bars arrives late. Between two such days (a *vintage*) it
is append-only, so the standard indicators are correct for every day in the vintage. They resume from a summary of the
preceding calendar blocks (see :mod:`marketmood.operators.stretches`), so a late bar costs a few dozen rows regardless
of history length. Inputs are first reduced to one row per ticker, date and arrival date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    first,
    floor,
    greatest,
    lead,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    unix_date,
    when,
)

from marketmood.functions.dates import utc_day
from marketmood.functions.windows import lag_by_ticker, cumulative_by_ticker
from marketmood.operators.bars import is_valid_bar, latest_value_aggs
from marketmood.operators.daily_sentiment import (
    MEASURE_COLUMNS,
    NO_NEWS_DEFAULTS,
    SENTIMENT_LAG_ROWS,
    merge_total_aggs,
    article_total_aggs,
    convert_totals_to_measures,
    with_volume_interactions,
)
from marketmood.operators.features import MODEL_INPUTS, price_indicators
from marketmood.operators.indicators import Indicator, lagged_returns, with_indicators
from marketmood.operators.stretches import (
    summarize_block_versions,
    with_history_summary,
)
from marketmood.schemas import OHLCV_COLUMNS, TICKER_DATE_KEY
from marketmood.workspace import materialize

BLOCK_DAYS = 32


def build_point_in_time_inputs(
    raw_bars: DataFrame, scored_articles: DataFrame
) -> DataFrame:
    """Return ticker, date, ``known_bars`` and the model inputs, using only data received by the end of that UTC day.

    Arrival time is ``fetched_at`` for bars and ``scored_at`` for articles. A late-arriving bar gets no output row.
    """
    price_inputs = materialize(_compute_price_inputs(_bars_by_vintage(raw_bars)))
    lags = explode(
        map_from_arrays(lit(list(SENTIMENT_LAG_ROWS)), "lagged_dates")
    ).alias("lag", "news_date")
    arrival_date = utc_day(col("scored_at")).alias("arrived")
    news = scored_articles.groupBy(
        "ticker", col("date").alias("news_date"), arrival_date
    ).agg(*article_total_aggs())
    news_as_of = (
        price_inputs.select(*TICKER_DATE_KEY, lags)
        .join(news, ["ticker", "news_date"])
        .filter("arrived <= date")
    )
    measures = convert_totals_to_measures(
        news_as_of.groupBy(*TICKER_DATE_KEY, "lag").agg(*merge_total_aggs())
    )

    lag_specs = {
        f"{name}_lag{lag}": (name, lag)
        for name in MEASURE_COLUMNS
        for lag in SENTIMENT_LAG_ROWS
    }
    pivot_aggs = (
        F.max(when(col("lag") == lag, col(name))).alias(target)
        for target, (name, lag) in lag_specs.items()
    )
    lagged = price_inputs.join(
        measures.groupBy(*TICKER_DATE_KEY).agg(*pivot_aggs),
        list(TICKER_DATE_KEY),
        "left",
    )
    filled = lagged.fillna(
        {target: NO_NEWS_DEFAULTS[name] for target, (name, _) in lag_specs.items()}
    )
    return with_volume_interactions(filled).select(
        *TICKER_DATE_KEY, "known_bars", *MODEL_INPUTS
    )


def _build_validity_intervals(raw_bars: DataFrame) -> DataFrame:
    """Return one row per bar version, valid from ``known_from`` (inclusive) to ``replaced_on`` (exclusive)."""
    known_from = greatest("date", utc_day(col("fetched_at"))).alias("known_from")
    arrival_window = Window.partitionBy(*TICKER_DATE_KEY).orderBy("known_from")
    return (
        raw_bars.filter(is_valid_bar())
        .groupBy(*TICKER_DATE_KEY, known_from)
        .agg(F.max("bar_id").alias("bar_id"), *latest_value_aggs())
        .withColumn("newest", F.max("bar_id").over(arrival_window))
        .filter("bar_id = newest")
        .withColumn("replaced_on", lead("known_from").over(arrival_window))
    )


def _get_bars_as_of(
    as_of_col: str, versions: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Join each row of ``blocks`` to the block's bar versions that were valid on the date in ``as_of_col``."""
    is_valid = f"known_from <= {as_of_col} AND (replaced_on IS NULL OR replaced_on > {as_of_col})"
    return versions.join(blocks, ["ticker", "block"]).filter(is_valid)


def _bars_by_vintage(raw_bars: DataFrame) -> DataFrame:
    """Return the bars in each vintage's blocks, preceded by warm-up rows. A vintage is keyed by its first ``day``.

    The warm-up rows are the most recent rows with a return (the last one carries the smoothing ``state``) and one row
    for the previous close. ``bars`` is the number of bars that a row represents.
    """
    versions = materialize(
        _build_validity_intervals(raw_bars).withColumn(
            "block", floor(unix_date("date") / BLOCK_DAYS)
        )
    )
    [(min_block, max_block)] = (
        versions.agg(F.min("block"), F.max("block")).fillna(0).collect()
    )
    closed_on = date_from_unix_date(((col("block") + 1) * BLOCK_DAYS).cast("int"))
    versions = versions.withColumns(
        {"closed_on": closed_on, "block": col("block") - min_block}
    )
    change_dates = versions.select(
        "ticker", "block", greatest("known_from", "closed_on").alias("day")
    ).distinct()
    block_versions = summarize_block_versions(
        _get_bars_as_of("day", versions, change_dates)
    )

    late_arrival_date = when(col("known_from") > col("date"), col("known_from"))
    vintages = (
        versions.withColumn(
            "vintage",
            F.max(late_arrival_date).over(
                Window.partitionBy("ticker").orderBy("known_from")
            ),
        )
        .filter("known_from = date")
        .groupBy("ticker", "vintage")
        .agg(
            F.min("date").alias("day"),
            F.max("date").alias("last_day"),
            collect_set("block").alias("blocks"),
        )
    )
    histories = materialize(
        with_history_summary(
            vintages.withColumn("block", array_min("blocks")),
            block_versions,
            max_block - min_block + 1,
        )
    )

    vintage_blocks = histories.select(
        "ticker", "day", "last_day", explode("blocks").alias("block")
    )
    vintage_bars = _get_bars_as_of("last_day", versions, vintage_blocks).selectExpr(
        *TICKER_DATE_KEY, "day", *OHLCV_COLUMNS, "1L AS bars"
    )
    recent_rows = histories.selectExpr(
        "ticker", "day", "past.sums", "posexplode(reverse(past.recent)) AS (age, row)"
    )
    prev_block_end_sql = (
        f"date_from_unix_date(int((block + {min_block}) * {BLOCK_DAYS} - 1)) AS date"
    )
    prev_closes = histories.selectExpr(
        "ticker", "day", prev_block_end_sql, "past.closing AS close", "past.bars"
    )
    warmup_rows = recent_rows.selectExpr(
        "ticker", "day", "row.*", "IF(age = 0, sums, NULL) AS state"
    )
    return vintage_bars.unionByName(prev_closes, allowMissingColumns=True).unionByName(
        warmup_rows, allowMissingColumns=True
    )


def _compute_price_inputs(bars: DataFrame) -> DataFrame:
    """Compute price features, treating each vintage as a separate ticker, and keep only dates within the vintage."""
    is_vintage_bar = col("open").isNotNull()
    daily_return = when(
        is_vintage_bar, try_divide("close", lag_by_ticker("close")) - 1
    ).otherwise(col("daily_return"))
    returns = (
        bars.withColumn("ticker", struct("ticker", "day"))
        .withColumns(
            {
                "known_bars": cumulative_by_ticker(F.sum("bars")),
                "daily_return": daily_return,
            }
        )
        .filter("daily_return IS NOT NULL")
    )
    lagged_dates = Indicator(
        {
            "lagged_dates": array(
                *(lag_by_ticker("date", lag) for lag in SENTIMENT_LAG_ROWS)
            )
        }
    )
    indicators = [lagged_dates, lagged_returns(), *price_indicators()]
    windowed = with_indicators(
        returns, *(indicator for indicator in indicators if not indicator.needs)
    )
    seeded_df = windowed.filter(is_vintage_bar | col("state").isNotNull()).withColumn(
        "state", cumulative_by_ticker(first("state"))
    )
    features = with_indicators(
        seeded_df,
        *(indicator for indicator in indicators if indicator.needs),
        resumed_from="state",
    )
    return (
        features.filter("date >= day")
        .dropna(subset=["sma_50", "rsi"])
        .withColumn("ticker", col("ticker.ticker"))
    )
