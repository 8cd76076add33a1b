"""Tests for returns, technical indicators and the feature table."""

import pandas as pd
import pytest

from marketmood.operators import indicators
from marketmood.operators.bars import clean_bars, with_daily_return
from marketmood.operators.daily_sentiment import aggregate_daily_sentiment
from marketmood.operators.features import (
    FEATURE_TABLE_SCHEMA,
    MODEL_INPUTS,
    PRICE_INPUTS,
    get_feature_keys,
    feature_table,
    price_indicators,
)
from marketmood.plans.features import build_feature_table
from marketmood.schemas import BARS_SCHEMA, INPUT_TABLE_SCHEMAS, MissingColumnsError
from tests.helpers import assert_same_rows, get_physical_plan
from tests.samples import make_bar_rows, day, random_walk

SCORED_NEWS_SCHEMA = INPUT_TABLE_SCHEMAS["scored_news"]


def test_indicators_match_hand_computed_values(table):
    returns = with_daily_return(
        table(
            make_bar_rows("A", [100.0, 110.0, 121.0, 110.0, 110.0, 99.0]), BARS_SCHEMA
        )
    )
    result = indicators.with_indicators(
        returns, indicators.lagged_returns(), *price_indicators()
    )
    columns = "date daily_return daily_return_lag3_avg rolling_volatility_5d ema_10 rsi macd macd_signal".split()
    expected = [
        (day(1), 0.1, 0.0, 0.0, 110.0, None, 0.0, 0.0),
        (day(2), 0.1, 0.0, 0.0, 112.0, 100.0, 0.877493, 0.175499),
        (day(3), -0.090909, 0.0, 0.0, 111.636364, 48.148148, 0.677495, 0.275898),
        (day(4), 0.0, 0.036364, 0.0, 111.338843, 48.148148, 0.51308, 0.323334),
        (day(5), -0.1, 0.00303, 0.097785, 109.095417, 30.067059, -0.499075, 0.158852),
    ]
    assert_same_rows(result.select(columns), expected, tolerance=1e-6)


def test_exponential_smoothing_matches_pandas_across_blocks(table):
    # The flat period is longer than a block, so the RSI there depends only on totals carried over from earlier blocks.
    walk = random_walk(9_000)
    closes = walk[:2_000] + [walk[1_999]] * 4_500 + walk[2_000:]
    specs = (
        indicators.exponential_averages((2, 50, 2_000)),
        indicators.relative_strength(),
        indicators.macd(),
    )
    result = indicators.with_indicators(
        table(make_bar_rows("A", closes), BARS_SCHEMA).repartition(3), *specs
    ).toPandas()

    def compute_ema(series, **ewm_kwargs):
        return series.ewm(adjust=False, **ewm_kwargs).mean()

    close = pd.Series(closes)
    change = close.diff().fillna(0)
    macd_line = compute_ema(close, span=12) - compute_ema(close, span=26)
    expected = {
        **{f"ema_{span}": compute_ema(close, span=span) for span in (2, 50, 2_000)},
        "rsi": 100
        * compute_ema(change.clip(lower=0), alpha=1 / 14)
        / compute_ema(change.abs(), alpha=1 / 14),
        "macd": macd_line,
        "macd_signal": compute_ema(macd_line, span=9),
    }
    for name, values in expected.items():
        assert list(result.sort_values("date")[name]) == pytest.approx(
            list(values), abs=1e-10, nan_ok=True
        ), name


def test_macd_supports_custom_spans(table):
    closes = pd.Series(random_walk(200))
    result = indicators.with_indicators(
        table(make_bar_rows("A", closes), BARS_SCHEMA), indicators.macd(5, 35, 20)
    ).toPandas()
    macd_line = (
        closes.ewm(span=5, adjust=False).mean()
        - closes.ewm(span=35, adjust=False).mean()
    )
    histogram = macd_line - macd_line.ewm(span=20, adjust=False).mean()
    assert list(result.sort_values("date")["macd_hist"]) == pytest.approx(
        list(histogram), abs=1e-10
    )


def test_constant_price_yields_exactly_constant_indicators(table):
    result = indicators.with_indicators(
        with_daily_return(table(make_bar_rows("A", [0.1] * 30), BARS_SCHEMA)),
        *price_indicators(),
    )
    values = result.select(
        "ema_10", "rsi", "macd", "macd_signal", "rolling_volatility_5d"
    ).distinct()
    assert values.collect() == [(0.1, None, 0.0, 0.0, 0.0)]


def test_invalid_spans_are_rejected():
    with pytest.raises(ValueError, match="decay"):
        indicators.exponential_averages([1])
    with pytest.raises(ValueError, match="signal span"):
        indicators.macd(signal_span=12)


def test_feature_table_excludes_warm_up_rows_and_flat_histories(table):
    histories = {f"N{n}": [10.0 + i for i in range(n)] for n in (50, 51, 60)} | {
        "FLAT": [5.0] * 80
    }
    bars = table(
        [
            row
            for ticker, closes in histories.items()
            for row in make_bar_rows(ticker, closes)
        ],
        BARS_SCHEMA,
    )
    features = feature_table(
        bars, aggregate_daily_sentiment(table([], SCORED_NEWS_SCHEMA))
    )
    assert features.dtypes == table([], FEATURE_TABLE_SCHEMA).dtypes
    assert dict(features.groupBy("ticker").count().collect()) == {"N51": 1, "N60": 10}
    assert_same_rows(get_feature_keys(bars), features.select("ticker", "date"))


def test_features_have_no_leakage_from_future_dates_or_other_tickers(table):
    def build_features(closes, other_closes, news):
        bars = table(
            make_bar_rows("A", closes) + make_bar_rows("B", other_closes), BARS_SCHEMA
        )
        return feature_table(
            bars, aggregate_daily_sentiment(table(news, SCORED_NEWS_SCHEMA))
        ).where(f"ticker = 'A' AND date < '{day(70)}'")

    closes = random_walk(90)
    news = [(day(60), "A", "text", "positive", 0.1, 0.2, 0.7)]
    extra_news = [
        (day(70), "A", "text", "negative", 0.7, 0.2, 0.1),
        (day(55), "B", "text", "negative", 0.7, 0.2, 0.1),
    ]
    perturbed_df = build_features(
        closes[:70] + [1.0] * 40, random_walk(70, seed=2), news + extra_news
    )
    assert_same_rows(
        perturbed_df, build_features(closes, random_walk(90, seed=1), news), tolerance=0
    )


def test_daily_sentiment_matches_hand_computed_values(table):
    articles = [
        ("positive", 0.1, 0.2, 0.7),
        ("negative", 0.6, 0.3, 0.1),
        ("positive", 0.2, 0.1, 0.7),
    ]
    daily_df = aggregate_daily_sentiment(
        table(
            [(day(0), "A", "text", *article) for article in articles],
            SCORED_NEWS_SCHEMA,
        )
    )
    assert_same_rows(daily_df, [("A", day(0), 1 / 3, 3, 0.5, 0.3, 0.2, 0.2, 2, 1, 0)])


def test_missing_columns_error_includes_column_names(table):
    with pytest.raises(MissingColumnsError, match="sentiment_label"):
        aggregate_daily_sentiment(table([], SCORED_NEWS_SCHEMA).drop("sentiment_label"))
    with pytest.raises(MissingColumnsError, match="bar_id"):
        clean_bars(table([], BARS_SCHEMA))


def test_price_inputs_exclude_news_features():
    assert PRICE_INPUTS == MODEL_INPUTS[10:14] + MODEL_INPUTS[15:27]


def test_feature_table_plan_has_three_shuffles_and_no_python_udfs(spark, data_dir):
    plan = get_physical_plan(build_feature_table(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 3
    for forbidden in ("Python", "Arrow", "SinglePartition", "headline"):
        assert forbidden not in plan
