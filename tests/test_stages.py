"""Tests for the batch stages and the CLI. All test data is synthetic."""

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from marketmood.__main__ import main
from marketmood.models.returns.trees import ForestSettings
from marketmood.plans import collection, features, forecasting, text
from marketmood.plans.collection_sql import COLLECTED_PRICES_SQL
from marketmood.plans.features_sql import FEATURE_MATRIX_SQL, FEATURE_TABLE_SQL
from marketmood.plans.prices_sql import BARS_SQL
from marketmood.schemas import BARS_SCHEMA
from marketmood.stages.layout import OutputLayout
from tests import samples
from tests.helpers import assert_same_rows, run_sql

SMALL_GRID = (
    ForestSettings(trees=4, max_depth=2),
    ForestSettings(trees=4, max_depth=4),
)


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def list_report_names(output_dir):
    return {path.stem for path in (output_dir / "reports").iterdir()}


def read_reports(spark, output_dir):
    return {
        name: spark.read.parquet(OutputLayout(str(output_dir)).report(name)).toPandas()
        for name in list_report_names(output_dir)
    }


def test_cli_runs_convert_rescore_and_ledger_jobs(spark, empty_dir, tmp_path):
    (tmp_path / "watchlist.csv").write_text("ticker\nAAA\n")
    (tmp_path / "news_feed.csv").write_text(
        "datetime,related,headline,summary,url,source\n2 Jan 2024,AAA,Hi,,,\n"
    )
    output_args = ["--output", str(tmp_path / "out")]
    main(
        [
            "convert",
            "--input",
            str(tmp_path),
            *output_args,
            "--date-format",
            "d MMM yyyy",
        ],
        spark,
    )
    main(["rescore", "--input", empty_dir, *output_args], spark)
    main(
        [
            "ledger",
            "--input",
            empty_dir,
            *output_args,
            "--cutoff",
            "2024-01-02T00:00:00+00:00",
        ],
        spark,
    )
    assert {path.name for path in (tmp_path / "out").glob("[!.]*")} == {
        "news.json",
        "archive",
        "ledger",
    }
    with pytest.raises(SystemExit):
        main(["collect", "--input", empty_dir, *output_args], spark)


def test_collection_skips_missing_sources_and_empty_datasets(spark, tmp_path, caplog):
    tables = samples.generate_edge_case_tables()
    input_dir = samples.write_tables(
        tmp_path / "in",
        {"coded_posts": tables["coded_posts"], "phrase_lines": [(1, b"")]},
    )
    with caplog.at_level(logging.WARNING):
        counts = collection.collect_all_sources(
            spark, input_dir, str(tmp_path / "out")
        ).collect()
    post_count = len(tables["coded_posts"])
    assert_same_rows(
        counts,
        [
            ("prices", 0, 0, 0),
            ("news", 0, 0, 0),
            ("phrases", 1, 0, 1),
            ("posts", post_count, post_count, 0),
        ],
    )
    assert "Skipping prices" in caplog.text and "Skipping news" in caplog.text
    assert [path.name for path in (tmp_path / "out" / "collected").iterdir()] == [
        "posts"
    ]
    assert_same_rows(
        collection.collect_all_sources(spark, input_dir, str(tmp_path / "out")), counts
    )


def test_collection_fails_without_watchlist(spark, tmp_path):
    input_dir = samples.write_tables(
        tmp_path / "in", {"news_feed": samples.generate_edge_case_tables()["news_feed"]}
    )
    with pytest.raises(FileNotFoundError, match="watchlist"):
        collection.collect_all_sources(spark, input_dir, str(tmp_path / "out"))


def test_collected_price_files_round_trip_through_loader(spark, odd_dir, tmp_path):
    collected_df = collection.collect_price_files(spark, odd_dir, str(tmp_path))
    collected_dir = samples.write_tables(
        tmp_path / "collected",
        {"watchlist": samples.generate_edge_case_tables()["watchlist"]},
    )
    assert {"", "aaa ", "é/=%🚀", "007"} <= {
        row.ticker for row in collected_df.collect()
    }
    assert_same_rows(
        collection.load_price_files(spark, collected_dir).select(BARS_SCHEMA.names),
        collected_df,
        tolerance=0,
    )


def test_empty_rerun_overwrites_previous_output(spark, odd_dir, tmp_path):
    assert collection.collect_price_files(spark, odd_dir, str(tmp_path)).count() > 0
    assert (
        collection.collect_price_files(
            spark, odd_dir, str(tmp_path), as_of=date(2000, 1, 1)
        ).count()
        == 0
    )


def test_posts_are_only_written_if_both_files_exist(spark, tmp_path):
    (tmp_path / "posts_train.csv").write_text("text,label\nup,2\n")
    with pytest.raises(FileNotFoundError, match="posts_valid.csv"):
        collection.ingest_posts(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_labeled_corpus_requires_at_least_one_source(spark, tmp_path, caplog):
    tables = samples.generate_edge_case_tables()
    word_lists = {
        name: tables[name] for name in ("stop_words", "noun_lemmas", "irregular_nouns")
    }
    input_dir = samples.write_tables(tmp_path, word_lists)
    with pytest.raises(ValueError, match="no labeled corpus"):
        text.labeled_corpus(spark, input_dir)
    samples.write_tables(tmp_path, {"coded_posts": [(1, "Profits!", 2, "train")]})
    with caplog.at_level(logging.WARNING):
        assert text.labeled_corpus(spark, input_dir).collect() == [
            ("posts", 1, "positive", "profit")
        ]
    assert "without the phrases" in caplog.text


def test_run_all_stages_returns_holdout_split_of_collected_bars(spark, odd_dir):
    features_sql = FEATURE_TABLE_SQL.replace(BARS_SQL, COLLECTED_PRICES_SQL)
    rows = sorted(
        run_sql(f"SELECT ticker, date, daily_return FROM ({features_sql})", odd_dir)[1]
    )
    assert_same_rows(
        forecasting.run_all_stages(spark, odd_dir).drop("predicted"),
        rows[len(rows) * 4 // 5 :],
    )
