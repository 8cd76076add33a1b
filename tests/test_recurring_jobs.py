"""Tests for the forecast ledger and classifier rollout: correctness, idempotency and crash recovery."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from marketmood.incremental import archive
from marketmood.incremental.archive import NewsArchive
from marketmood.incremental.ledger import ForecastLedger
from marketmood.models.returns.model import ReturnModel
from marketmood.models.returns.trees import ForestSettings
from marketmood.models.sentiment.model import SentimentModel
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.daily_sentiment import aggregate_daily_sentiment
from marketmood.plans import forecasting
from marketmood.plans.forecasting_sql import FORECAST_LEDGER_SQL, LEDGER_CUTOFFS
from marketmood.schemas import TICKER_DATE_KEY, SCORES_SCHEMA
from marketmood.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    inject_crash_once,
)
from tests.samples import SCHEMAS, make_bar_rows, day, make_timestamp, random_walk


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def ledger(spark, odd_dir, tmp_path):
    return ForecastLedger(
        spark,
        str(tmp_path),
        NewsScorer.load(spark, odd_dir),
        ForestSettings(trees=3, max_depth=3),
    )


def test_ledger_recovers_from_crash_and_rerun_is_idempotent(
    spark, odd_dir, ledger, tmp_path, monkeypatch
):
    inputs = [read_table(spark, odd_dir, name) for name in ("price_bars", "news_feed")]
    first_cutoff, second_cutoff = map(datetime.fromisoformat, LEDGER_CUTOFFS[:2])
    ledger.run(*inputs, first_cutoff)
    monkeypatch.delattr(ReturnModel, "fit")
    inject_crash_once(monkeypatch, ledger.table, "_commit")
    with pytest.raises(SimulatedCrash):
        ledger.run(*inputs, second_cutoff)
    entries_df = ledger.run(*inputs)
    assert_matches_sql(entries_df.drop("predicted"), FORECAST_LEDGER_SQL, odd_dir)

    last_run_df = entries_df.filter("run_number = 3").select(
        *TICKER_DATE_KEY, "predicted"
    )
    predictions_df = ReturnModel.load(spark, ledger.model_folder).predict(
        ledger.features.table.read()
    )
    assert (
        set(predictions_df.select(last_run_df.columns).collect())
        > set(last_run_df.collect())
        > set()
    )
    articles_df = ledger.articles.table.read()
    assert articles_df.count() == articles_df.select("news_id").distinct().count()

    mtimes_before = get_file_mtimes(tmp_path)
    ledger.run(*inputs)
    assert get_file_mtimes(tmp_path) == mtimes_before
    for cutoff, error_pattern in (
        (second_cutoff, "already run"),
        (datetime(2030, 1, 1), "time zone"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            ledger.run(*inputs, cutoff)


def test_corrections_update_actuals_but_not_forecasts(table, ledger):
    closes = random_walk(62)
    bar_rows = [
        (*bar, make_timestamp(59))
        for ticker in "AB"
        for bar in make_bar_rows(ticker, closes[:60])
    ]
    # A gets a correction for its forecast date and a later bar. B's close of 0 invalidates the following row.
    late_bars = (
        make_bar_rows("A", [50.0] * 60)[59],
        make_bar_rows("A", [75.0] * 62)[61],
        make_bar_rows("B", [0.0] * 59)[58],
    )
    bar_rows += [
        *((*bar, make_timestamp(61)) for bar in late_bars),
        (*make_bar_rows("A", [55.0] * 61)[60], make_timestamp(62)),
    ]
    bars_df = table(
        [(row_id, *row) for row_id, row in enumerate(bar_rows)], SCHEMAS["price_bars"]
    )
    inputs = bars_df, table([], SCHEMAS["news_feed"])

    initial_forecasts = (
        ledger.run(*inputs, make_timestamp(60)).drop("target_date", "actual").collect()
    )
    assert ledger.run(*inputs, make_timestamp(62)).dropna().select(
        "target_date", "actual"
    ).collect() == [(day(61), 0.5)]
    entries_df = ledger.run(*inputs)
    assert_same_rows(
        entries_df.filter("run_number = 1").drop("target_date", "actual"),
        initial_forecasts,
    )
    expected = [("A", day(59), 1, day(60), 0.1), ("A", day(61), 2, None, None)]
    expected += [("B", day(59), 1, None, None), ("B", day(58), 2, None, None)]
    assert_same_rows(
        entries_df.select(*TICKER_DATE_KEY, "run_number", "target_date", "actual"),
        expected,
    )


def test_ledger_is_empty_without_training_rows(spark, empty_dir):
    assert forecasting.keep_forecast_ledger(spark, empty_dir).collect() == []


def test_rescore_replaces_both_tables_atomically_and_is_idempotent(
    spark, odd_dir, lexicon, tmp_path, monkeypatch
):
    original_df = read_table(spark, odd_dir, "scored_news")
    model = SentimentModel.load(spark, odd_dir)
    news_archive = NewsArchive(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        news_archive.rescore(lexicon, model)
    news_archive.store(original_df)

    def assert_archive_matches(expected_df):
        string_cols = [col(name).cast("string") for name in original_df.columns]
        assert_same_rows(
            news_archive.articles().select(string_cols), expected_df.select(string_cols)
        )
        assert_same_rows(news_archive.daily(), aggregate_daily_sentiment(expected_df))

    inject_crash_once(monkeypatch, archive, "write_bytes")
    with pytest.raises(SimulatedCrash):
        news_archive.rescore(lexicon, model)
    assert_archive_matches(original_df)

    report = news_archive.rescore(lexicon, model).collect()
    mtimes_before = get_file_mtimes(tmp_path)
    assert_archive_matches(
        model.score(lexicon.clean(original_df.drop(*SCORES_SCHEMA.names)))
    )
    assert news_archive.articles().columns == original_df.columns
    assert_same_rows(news_archive.rescore(lexicon, model), report)
    assert get_file_mtimes(tmp_path) == mtimes_before

    for row in news_archive.rescore(
        lexicon, replace(model, output=model.output[::-1])
    ).collect():
        assert row.n_after == row.n_before and row.spread_after == pytest.approx(
            -row.spread_before
        )
