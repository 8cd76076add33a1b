"""Event studies of price reactions to individual articles and to spikes in news volume."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    desc,
    expr,
    lit,
    posexplode,
    right,
    signum,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from marketmood.functions.dates import to_local_timestamp
from marketmood.functions.labels import decode_label
from marketmood.functions.windows import lag_by_ticker, rolling, ticker_window
from marketmood.schemas import TICKER_DATE_KEY
from marketmood.workspace import materialize

MARKET_CLOSE = time(16)
MARKET_TIMEZONE = "America/New_York"


def with_price_reaction(
    articles: DataFrame,
    bars: DataFrame,
    market_close: time = MARKET_CLOSE,
    timezone: str = MARKET_TIMEZONE,
) -> DataFrame:
    """Add the ``session_date`` and return of the ticker's first bar that closes strictly after ``published_at``.

    The return, ``reaction``, is null if that bar or the previous one is missing, or if the previous close is zero.
    The lookup runs once per distinct ticker and date, so a ticker with many articles does not skew the window.
    """
    local_ts = to_local_timestamp(col("published_at"), timezone)
    after_close = right(local_ts.cast("string"), lit(8)) >= market_close.isoformat(
        "seconds"
    )
    keyed_articles = materialize(
        articles.withColumn(
            "_day", date_add(local_ts.cast("date"), after_close.cast("int"))
        )
    )

    reaction = (try_divide("close", lag_by_ticker("close")) - 1).alias("reaction")
    session = struct(col("date").alias("session_date"), reaction).alias("_session")
    sessions = bars.select("ticker", col("date").alias("_day"), session)
    lookup_keys = keyed_articles.select(
        "ticker", "_day", lit(True).alias("_asked")
    ).distinct()
    date_desc_window = Window.partitionBy("ticker").orderBy(desc("_day"))
    session_lookup = (
        lookup_keys.unionByName(sessions, allowMissingColumns=True)
        .withColumn("_session", F.min("_session").over(date_desc_window))
        .filter("_asked")
    )
    return keyed_articles.join(session_lookup, ["ticker", "_day"], "left").select(
        *articles.columns, "_session.*"
    )


def compute_news_spike_returns(
    combined: DataFrame,
    max_offset: int = 5,
    baseline_rows: int = 20,
    min_articles: int = 3,
    spike_ratio: int = 3,
) -> DataFrame:
    """Compute mean abnormal and cumulative abnormal returns, and the latter's standard error, per tone and offset.

    Offsets are relative to a news spike: a day with at least ``min_articles`` articles and ``spike_ratio`` times the
    mean news volume of the previous ``baseline_rows`` rows. An abnormal return is the return minus that day's mean
    across all tickers.
    """
    daily = materialize(
        combined.select(
            *TICKER_DATE_KEY, "daily_return", "news_volume", "avg_sentiment"
        )
    )
    # One row per date, so this is small enough to broadcast.
    market_returns = broadcast(
        daily.groupBy("date").agg(avg("daily_return").alias("market"))
    )
    abnormal_returns = collect_list(col("daily_return") - col("market")).over(
        ticker_window().rowsBetween(-max_offset, max_offset)
    )
    volume = col("news_volume")
    baseline_total = rolling(F.sum, "news_volume", baseline_rows, skip=1)
    events = daily.join(market_returns, "date").select(
        decode_label(signum("avg_sentiment").cast("int") + 1).alias("tone"),
        abnormal_returns.alias("path"),
        (
            (volume >= min_articles)
            & (volume * baseline_rows >= spike_ratio * baseline_total)
        ).alias("is_burst"),
    )
    return (
        events.filter(col("is_burst") & (size("path") == 2 * max_offset + 1))
        .select("tone", "path", posexplode("path").alias("step", "abnormal"))
        .withColumn(
            "cumulative",
            expr(
                "aggregate(slice(path, 1, step + 1), 0D, (total, one) -> total + one)"
            ),
        )
        .groupBy("tone", (col("step") - max_offset).alias("offset_rows"))
        .agg(
            count("*").alias("n_events"),
            avg("abnormal").alias("mean_abnormal"),
            avg("cumulative").alias("mean_cumulative"),
            (stddev_samp("cumulative") / sqrt(count("*"))).alias("std_error"),
        )
    )
