"""Tests for backtests, event studies, price data quality checks and point-in-time features, using synthetic data."""

import itertools
import math
import random
from datetime import date, datetime, timezone

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketmood.functions.dates import publication_day, publication_timestamp
from marketmood.operators import point_in_time
from marketmood.operators.backtest import long_short_backtest
from marketmood.operators.event_studies import (
    compute_news_spike_returns,
    with_price_reaction,
)
from marketmood.operators.features import MODEL_INPUTS
from marketmood.operators.monitoring import compute_feature_drift, detect_price_faults
from marketmood.operators.point_in_time import build_point_in_time_inputs
from marketmood.plans import features
from marketmood.plans.features_sql import FEATURE_TABLE_SQL
from marketmood.plans.prices_sql import BARS_SQL
from marketmood.schemas import BARS_SCHEMA
from tests import samples
from tests.helpers import assert_same_rows, assert_scalable_plan
from tests.samples import NAN, day, make_timestamp


def test_backtest(table):
    forecasts = [
        ("A", day(0), 0.1, 0.5),
        ("B", day(0), 0.3, -0.5),
        ("A", day(1), 0.5, 0.5),
        ("A", day(5), 0.2, -0.5),
        ("B", day(5), 0.4, 0.0),
    ]
    result = long_short_backtest(
        table(forecasts, "ticker string, date date, actual double, predicted double"),
        0.1,
    )
    assert_same_rows(
        result.select("actual", "weight"),
        [(0.1, 0.5), (0.3, -0.5), (0.5, 1.0), (0.2, -0.5), (0.4, 0.0)],
    )
    expected = [
        (day(0), -0.1, 1.0, -0.2, 0.8, 0.2, 1.2),
        (day(1), 0.5, 1.0, 0.4, 1.12, 0.0, 1.8),
        (day(5), -0.1, 1.5, -0.25, 0.84, 0.25, 2.34),
    ]
    assert_same_rows(
        result.drop("ticker", "actual", "predicted", "weight").distinct(), expected
    )


def test_news_at_or_after_market_close_maps_to_next_session(table):
    # Daylight saving time began in New York on Sunday, 10 March 2024.
    thursday, friday, monday = (
        date(2024, 3, day_of_month) for day_of_month in (7, 8, 11)
    )
    closes = [("A", thursday, 100.0), ("A", friday, 110.0), ("A", monday, 55.0)]
    bars = table(closes, "ticker string, date date, close double")
    expected = {
        "2024-03-01": (thursday, None),
        "2024-03-07": (friday, 0.1),
        "2024-03-08 20:59:59.9": (friday, 0.1),
        "2024-03-09T05:59:59+09:00": (friday, 0.1),
        "2024-03-08T17:30:00-03:30": (monday, -0.5),
        f"{datetime(2024, 3, 11, 19, 59, 59, tzinfo=timezone.utc).timestamp()}": (
            monday,
            -0.5,
        ),
        "2024-03-11T20:00:00Z": (None, None),
    }
    raw_time = col("written")
    articles = table(
        [("A", text) for text in expected], "ticker string, written string"
    )
    timestamped_df = articles.withColumn(
        "published_at", publication_timestamp(raw_time, publication_day(raw_time))
    )
    result = with_price_reaction(timestamped_df, bars).select(
        "written", "session_date", "reaction"
    )
    assert_same_rows(result, [(text, *session) for text, session in expected.items()])


def test_price_faults_are_grouped_by_consecutive_trading_sessions(table):
    valid_bars = [
        ("B", day(offset), 2.0, 9.0 + offset, 1.0, 2.0, 1.0)
        for offset in (0, 1, 4, 5, 6, 7)
    ]
    faulty_bars = [
        ("A", day(offset), 2.0, 3.0, 1.0, 2.0, float(offset)) for offset in (0, 5, 6)
    ]
    result = detect_price_faults(
        table(
            [*valid_bars, *faulty_bars, ("A", day(7), 2.0, 3.0, 1.0, 0.0, 1.0)],
            BARS_SCHEMA,
        )
    )
    runs = [
        ("missing", 1, 4, 2),
        ("frozen", 5, 6, 2),
        ("nonpositive", 7, 7, 1),
        ("bad_range", 7, 7, 1),
    ]
    assert_same_rows(
        result,
        [
            ("A", fault, day(first), day(last), size)
            for fault, first, last, size in runs
        ],
    )


@pytest.fixture
def late_arrivals(tmp_path):
    """Write two short histories with late-arriving bars and news, corrections, and stale and invalid redeliveries."""
    rng, rows = random.Random(1), []
    for seed, ticker in enumerate("AB"):
        for offset, row in enumerate(
            samples.make_bar_rows(ticker, samples.random_walk(64, seed))
        ):
            rows.append(
                (*row, make_timestamp(offset + {20: 36, 55: 3, 57: -1}.get(offset, 0)))
            )
    for offset, close, arrival in (
        (10, 90.0, 54),
        (53, 0.0, 57),
        (53, 101.0, 60),
        (58, NAN, 59),
        (61, 95.0, 61),
    ):
        rows.append(
            ("A", day(offset), 1.0, 2.0, 0.5, close, 7.0, make_timestamp(arrival))
        )
    stale_bar = (-1, "B", day(50), 1.0, 1.0, 1.0, 1.0, 1.0, make_timestamp(59))
    news = [
        (
            0,
            day(offset),
            rng.choice("AB"),
            None,
            "text",
            None,
            None,
            label,
            0.2,
            0.3,
            rng.random(),
            make_timestamp(arrival),
        )
        for offset in range(48, 64)
        for label, arrival in (
            ("positive", offset),
            ("negative", offset + rng.randrange(5)),
        )
    ]
    bars = [stale_bar, *((bar_id, *row) for bar_id, row in enumerate(rows))]
    return samples.write_tables(
        tmp_path, {"price_bars": bars, "scored_news": news + news[:9]}
    )


def test_point_in_time_features_match_daily_snapshot_rebuilds(spark, late_arrivals):
    expected = []
    with duckdb.connect() as connection:
        for as_of in map(day, range(49, 64)):
            for name, arrival_col in (
                ("price_bars", "fetched_at"),
                ("scored_news", "scored_at"),
            ):
                snapshot_sql = f"SELECT * FROM '{late_arrivals}/{name}.parquet' WHERE {arrival_col} <= '{as_of} 23:59:59+00'"
                connection.execute(f"CREATE OR REPLACE TABLE {name} AS {snapshot_sql}")
            counts_sql = f"SELECT ticker, count(*) AS known_bars FROM ({BARS_SQL}) WHERE date <= '{as_of}' GROUP BY ticker"
            rebuild_sql = f"({FEATURE_TABLE_SQL}) JOIN ({counts_sql}) USING (ticker) WHERE date = '{as_of}'"
            columns = ", ".join(["ticker", "date", "known_bars", *MODEL_INPUTS])
            expected += connection.sql(
                f"SELECT {columns} FROM {rebuild_sql}"
            ).fetchall()
    result = features.point_in_time_features(spark, late_arrivals)
    assert len(expected) == 24
    assert_scalable_plan(result)
    assert_same_rows(result, expected)


def generate_edge_case_downloads(num_days):
    """Generate bars for one ticker with trading halts, runs of zero closes, and frequent late or corrected bars."""
    rng, rows = random.Random(num_days), []
    for offset, close in enumerate(samples.random_walk(num_days)):
        if not 120 <= offset % 400 < 200:
            close = 0.0 if 250 <= offset % 400 < 300 or rng.random() < 0.03 else close
            rows.append(
                (offset, close, offset + rng.choice([0] * 20 + [rng.randrange(200)]))
            )
            rows += [
                (offset, rng.choice([0.0, 90.0, 110.0]), offset + rng.randrange(300))
            ] * (rng.random() < 0.05)
    by_arrival = enumerate(sorted(rows, key=lambda row: row[2]))
    return [
        (bar_id, "A", day(offset), *[close] * 5, make_timestamp(arrival))
        for bar_id, (offset, close, arrival) in by_arrival
    ]


def test_point_in_time_indicators_match_pandas_over_long_history(table):
    downloads = generate_edge_case_downloads(700)
    close_by_date = {}
    expected = []
    for arrival, rows in itertools.groupby(downloads, lambda row: row[-1].date()):
        close_by_date |= {row[2]: row[3] for row in rows}
        closes = pd.Series(close_by_date).sort_index()
        valid_closes = closes[closes.shift().fillna(0) != 0]
        if len(valid_closes) >= 50 and valid_closes.index[-1] == arrival:
            ema_12, ema_26, ema_50 = (
                valid_closes.ewm(span=span, adjust=False).mean()
                for span in (12, 26, 50)
            )
            changes = valid_closes.diff().fillna(0)
            avg_gain, avg_abs_change = (
                series.ewm(alpha=1 / 14, adjust=False).mean()
                for series in (changes.clip(0), changes.abs())
            )
            signal = (ema_12 - ema_26).ewm(span=9, adjust=False).mean()
            indicators = (
                valid_closes.rolling(50).mean(),
                ema_50,
                100 * avg_gain / avg_abs_change,
                signal,
            )
            expected.append(
                (
                    arrival,
                    len(closes),
                    *(float(indicator.iloc[-1]) for indicator in indicators),
                )
            )
    result = build_point_in_time_inputs(
        table(downloads, samples.SCHEMAS["price_bars"]),
        table([], samples.SCHEMAS["scored_news"]),
    )
    assert len(expected) > 300
    assert_same_rows(
        result.select("date", "known_bars", "sma_50", "ema_50", "rsi", "macd_signal"),
        expected,
    )


def test_vintage_row_count_scales_linearly_with_history_length(table):
    histories = (
        table(generate_edge_case_downloads(num_days), samples.SCHEMAS["price_bars"])
        for num_days in (4_000, 8_000)
    )
    short_count, long_count = (
        point_in_time._bars_by_vintage(downloads).count() for downloads in histories
    )
    assert long_count < 2.3 * short_count and long_count < 8 * 8_000


def test_point_in_time_features_are_empty_for_empty_input(spark, empty_dir):
    assert features.point_in_time_features(spark, empty_dir).collect() == []


def test_returns_around_two_news_spikes(table):
    # On day 20, A gains 3%, B gains 6% and C is flat, so the market gains 3%. C's two articles do not count as a spike.
    rows = [
        (
            ticker,
            day(offset),
            gain * (offset == 20),
            article_count * (offset == 20),
            1.0,
        )
        for ticker, gain, article_count in (
            ("A", 0.03, 3),
            ("B", 0.06, 4),
            ("C", 0.0, 2),
        )
        for offset in range(26)
    ]
    combined_df = table(
        rows,
        "ticker string, date date, daily_return double, news_volume long, avg_sentiment double",
    )
    expected = [
        (
            "positive",
            event_day,
            2,
            0.015 * (event_day == 0),
            *[0.015 * (event_day >= 0)] * 2,
        )
        for event_day in range(-5, 6)
    ]
    assert_same_rows(compute_news_spike_returns(combined_df), expected)


def test_drift_is_zero_for_same_distribution_and_large_for_single_bin(table):
    def make_month_df(offset, values):
        return table(
            [("A", day(offset), float(value)) for value in values],
            "ticker string, date date, rsi double",
        )

    expected_psi = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    drift = compute_feature_drift(
        make_month_df(0, range(20)),
        make_month_df(30, range(0, 20, 2)).union(make_month_df(61, [99, 99])),
        ["rsi"],
    )
    assert_same_rows(
        drift,
        [("rsi", "2023-10", 20, 10, 0.0), ("rsi", "2023-11", 20, 2, expected_psi)],
    )


def test_features_from_stage_files_for_single_rising_ticker(spark, tmp_path):
    bars = [
        bar
        for ticker in ("AAA", "UNWATCHED")
        for bar in samples.make_bar_rows(ticker, list(map(float, range(1, 52))))
    ]
    feed = [
        (
            news_id,
            str(day(49)),
            "AAA",
            None,
            "Profits surge",
            None,
            None,
            make_timestamp(49),
        )
        for news_id in (1, 2)
    ]
    tables = {
        "price_bars": [
            (bar_id, *bar, make_timestamp(60)) for bar_id, bar in enumerate(bars)
        ],
        "news_feed": feed,
    }
    result = features.features_from_stage_files(
        spark,
        samples.write_tables(tmp_path, samples.generate_edge_case_tables() | tables),
    )
    columns = (
        "ticker",
        "date",
        "daily_return",
        "sma_10",
        "sma_50",
        "rsi",
        "news_volume",
        "news_volume_lag1",
    )
    assert_same_rows(
        result.select(*columns), [("AAA", day(50), 0.02, 46.5, 26.5, 100.0, 0, 2)]
    )
