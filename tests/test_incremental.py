"""Tests for incremental tables: merges match a full rebuild, replays are idempotent and crashes lose no data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit, raise_error

from marketmood.incremental.derived import FeatureStore, IndicatorStore
from marketmood.incremental.history import PriceHistory, TickerRangeFilter
from marketmood.incremental.inputs import BarStore, ScoredArticleStore, SentimentStore
from marketmood.incremental.table import UpsertTable, StoredTable
from marketmood.models.sentiment.scoring import NewsScorer
from marketmood.operators.bars import clean_bars, with_daily_return
from marketmood.operators.daily_sentiment import aggregate_daily_sentiment
from marketmood.operators.features import feature_table, price_indicators
from marketmood.operators.indicators import with_indicators
from marketmood.schemas import (
    TICKER_DATE_SCHEMA,
    TICKER_DATE_KEY,
    INPUT_TABLE_SCHEMAS,
    LONG,
    RAW_BARS_SCHEMA,
    build_schema,
)
from marketmood.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    get_physical_plan,
    inject_crash_once,
)
from tests.samples import NAN, make_bar_rows, day, random_walk

VALUES_SCHEMA = build_schema(TICKER_DATE_SCHEMA, value=LONG)
SCORED_NEWS_SCHEMA = INPUT_TABLE_SCHEMAS["scored_news"]


@pytest.fixture
def stored(spark, table, tmp_path):
    """Return an upsert table seeded with two rows."""
    upsert_table = UpsertTable(spark, str(tmp_path), VALUES_SCHEMA, TICKER_DATE_KEY)
    assert upsert_table.read().count() == 0
    upsert_table.upsert(
        table([("A", day(0), 1), ("A", day(200), 2)], VALUES_SCHEMA), load=1
    )
    return upsert_table


def count_rows_on_disk(directory):
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def test_upsert_writes_only_incoming_rows(stored, table):
    stored.upsert(
        table([("A", day(0), 3), ("B", day(1), 4)], VALUES_SCHEMA), load=20240501
    )
    stored.upsert(table([("A", day(0), 5)], VALUES_SCHEMA), load=20240501)
    assert_same_rows(
        stored.read(), [("A", day(0), 3), ("B", day(1), 4), ("A", day(200), 2)]
    )
    assert count_rows_on_disk(stored.path) == 4 and stored.obsolete_folders() == []


def test_deleted_row_stays_deleted_after_compaction(stored, table):
    snapshot_df = stored.read()
    stored.upsert(table([("A", day(0), 7)], VALUES_SCHEMA), 2, withdrawn=snapshot_df)
    assert_same_rows(stored.read(), [("A", day(0), 7)])
    for load_id in range(3, 10):
        stored.upsert(table([("B", day(0), load_id)], VALUES_SCHEMA), load_id)
    assert_same_rows(stored.read(), [("A", day(0), 7), ("B", day(0), 9)])
    assert (
        snapshot_df.count() == 2
        and [Path(folder).is_dir() for folder in stored.obsolete_folders()]
        == [True] * 7
    )


def test_compaction_limits_directory_count_and_write_amplification(spark, tmp_path):
    append_table = StoredTable(spark, str(tmp_path), build_schema(id=LONG))
    for load_id in range(200):
        append_table.append(spark.range(load_id, load_id + 1, numPartitions=1), load_id)
    assert_same_rows(append_table.read(), zip(range(200)))
    assert len({Path(file).parent for file in append_table.read().inputFiles()}) == 4
    assert count_rows_on_disk(tmp_path) < 3 * 200


def test_daily_load_with_late_data_writes_only_affected_rows(spark, table, tmp_path):
    histories = [make_bar_rows(f"T{i}", random_walk(201, i)) for i in range(10)]
    initial_bars = [row for history in histories for row in history[:-1]]
    new_bars = [history[-1] for history in histories] + [
        make_bar_rows("T0", [90.0] * 198)[-1]
    ]
    raw_bars_df = table(
        [(bar_id, *row) for bar_id, row in enumerate(initial_bars + new_bars)],
        RAW_BARS_SCHEMA,
    )
    late_news_df = table(
        [(day(60), "T1", "text", "positive", 0.1, 0.2, 0.7)], SCORED_NEWS_SCHEMA
    )
    store = FeatureStore(spark, str(tmp_path))
    table_names = ("bars", "sentiment", "features")
    store.refresh(
        raw_bars_df.filter(col("bar_id") < len(initial_bars)), late_news_df.limit(0), 1
    )
    counts_before = {name: count_rows_on_disk(tmp_path / name) for name in table_names}
    store.refresh(
        raw_bars_df.filter(col("bar_id") >= len(initial_bars)), late_news_df, 2
    )
    # Feature rows: 10 for the new day, 3 more from the corrected bar onward, and the article's date plus 3 lagged rows.
    assert [
        count_rows_on_disk(tmp_path / name) - counts_before[name]
        for name in table_names
    ] == [11, 1, 10 + 3 + 4]


def test_daily_load_reads_only_recent_quarter_partitions(spark, table, tmp_path):
    num_days = 1_500
    bars = [
        row
        for i in range(4)
        for row in make_bar_rows(f"T{i}", random_walk(num_days + 1, i))
    ]
    bars.append(make_bar_rows("LISTED_TODAY", [1.0] * (num_days + 1))[-1])
    raw_bars_df = table(
        [(bar_id, *row) for bar_id, row in enumerate(bars)], RAW_BARS_SCHEMA
    )
    news_df = table(
        [
            (day(offset), "T1", "text", "positive", 0.1, 0.2, 0.7)
            for offset in range(num_days + 1)
        ],
        SCORED_NEWS_SCHEMA,
    )
    store = FeatureStore(spark, str(tmp_path))
    is_today = col("date") == day(num_days)
    store.refresh(raw_bars_df.filter(~is_today), news_df.filter(~is_today), 1)

    # Corrupt the earlier quarters to verify partition pruning: the load fails if it reads any of them.
    lookback_start = day(num_days - 80)
    first_quarter = f"quarter={lookback_start.year}{(lookback_start.month + 2) // 3}"
    old_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("part-*.parquet")
        if path.parent.name < first_quarter
    }
    assert (
        count_rows_on_disk(tmp_path)
        - sum(pq.read_metadata(path).num_rows for path in old_files)
        < count_rows_on_disk(tmp_path) / 10
    )
    for path in old_files:
        path.write_bytes(b"unreadable")
    store.refresh(raw_bars_df.filter(is_today), news_df.filter(is_today), 2)
    for path, content in old_files.items():
        path.write_bytes(content)
    assert_same_rows(
        store.features(2).drop("is_new"),
        feature_table(clean_bars(raw_bars_df), aggregate_daily_sentiment(news_df)),
    )


def test_late_correction_does_not_widen_scan_for_other_tickers(
    spark, table, tmp_path, set_option
):
    set_option("spark.sql.maxMetadataStringLength", 1_000)
    upsert_table = UpsertTable(
        spark, str(tmp_path), VALUES_SCHEMA, TICKER_DATE_KEY, by_quarter=True
    )
    upsert_table.upsert(
        table(
            [
                (ticker, day(offset), 0)
                for ticker in "ABC"
                for offset in range(0, 900, 100)
            ],
            VALUES_SCHEMA,
        )
    )
    filtered_df = upsert_table.read(
        TickerRangeFilter.of(
            table([("A", day(200)), ("B", day(800))], TICKER_DATE_SCHEMA)
        )
    )
    assert_same_rows(filtered_df.groupBy("ticker").count(), [("A", 7), ("B", 1)])
    pushed_filter = f"Or(GreaterThanOrEqual(date,{day(800)}),And(GreaterThanOrEqual(date,{day(200)}),EqualTo(ticker,A)))"
    assert pushed_filter in get_physical_plan(filtered_df)


def test_failed_upsert_leaves_last_committed_version_readable(
    stored, table, monkeypatch
):
    rows_before = stored.read().collect()
    updates_df = table([("A", day(0), 9)], VALUES_SCHEMA)
    with pytest.raises(PySparkException):
        stored.upsert(
            updates_df.withColumn("value", raise_error("lost").cast("long")), 2
        )
    inject_crash_once(monkeypatch, stored, "_commit")
    with pytest.raises(SimulatedCrash):
        stored.upsert(updates_df, 2)
    assert_same_rows(stored.read(), rows_before)
    stored.upsert(updates_df, 2)
    assert_same_rows(stored.read(), [("A", day(0), 9), ("A", day(200), 2)])


def test_accepts_out_of_order_loads(stored, table):
    for load_id in (7, 3, 2, 8, 5):
        stored.upsert(table([], VALUES_SCHEMA), load_id)
    assert [load_id for load_id in range(10) if stored.has_applied(load_id)] == [
        1,
        2,
        3,
        5,
        7,
        8,
    ]
    assert stored.read().count() == 2


def test_upsert_fails_on_concurrent_commit(stored, table, monkeypatch):
    def write_after_concurrent_commit(writer, path):
        monkeypatch.undo()
        stored.upsert(table([("B", day(0), 5)], VALUES_SCHEMA))
        writer.parquet(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_concurrent_commit)
    with pytest.raises(FileExistsError, match="another job"):
        stored.upsert(table([("C", day(0), 6)], VALUES_SCHEMA), 2)
    assert {row.ticker for row in stored.read().collect()} == {"A", "B"}


def test_only_valid_bar_with_higher_id_replaces_stored_bar(spark, table, tmp_path):
    def make_bar(bar_id, offset, close):
        return bar_id, "A", day(offset), 1.0, 1.0, 1.0, close, 1.0

    loads = {
        1: [
            make_bar(5, 0, 10.0),
            make_bar(4, 0, 11.0),
            make_bar(6, 1, 12.0),
            make_bar(7, 2, 13.0),
        ],
        2: [
            make_bar(3, 0, 14.0),
            make_bar(8, 1, 15.0),
            make_bar(9, 2, NAN),
            make_bar(7, 2, 13.0),
            make_bar(1, -400, 16.0),
        ],
    }
    store = BarStore(spark, str(tmp_path))
    for load_id in (1, 2, 1):
        store.add(table(loads[load_id], RAW_BARS_SCHEMA), load_id)
    expected = [(5, 10.0, 1, 1), (8, 15.0, 1, 2), (7, 13.0, 1, 1), (1, 16.0, 2, 2)]
    assert_same_rows(
        store.table.read().select("bar_id", "close", "first_load", "winning_load"),
        expected,
    )


def test_out_of_order_sentiment_merges_match_full_rebuild(spark, odd_dir, tmp_path):
    scored_df = read_table(spark, odd_dir, "scored_news")
    store = SentimentStore(spark, str(tmp_path))
    for load_id in (2, 0, 2, 1):
        store.add(scored_df.filter(col("story_id") % 3 == load_id), load_id)
    assert_same_rows(
        store.daily().drop("first_load", "last_load"),
        aggregate_daily_sentiment(scored_df),
    )


def test_stored_articles_are_not_rescored(spark, odd_dir, tmp_path, monkeypatch):
    feed_df = read_table(spark, odd_dir, "news_feed")
    scorer = NewsScorer.load(spark, odd_dir)
    store = ScoredArticleStore(spark, str(tmp_path), scorer)
    store.add_unseen(feed_df.filter("news_id % 2 = 0"), 1)
    inject_crash_once(monkeypatch, store.table, "_commit")
    with pytest.raises(SimulatedCrash):
        store.add_unseen(feed_df, 2)
    for run_number in (2, 3):
        store.add_unseen(feed_df, run_number)
    assert_same_rows(
        store.articles(), scorer.score_feed(feed_df).selectExpr("*", "1 + news_id % 2")
    )
    assert not store.table.has_applied(3)


def test_refresh_inserts_updates_and_deletes_feature_rows(
    spark, table, tmp_path, monkeypatch
):
    closes_by_ticker = {
        ticker: random_walk(70, seed)
        for seed, ticker in enumerate(["GROWS", "FIXED", "NEWS", "SAME"])
    }
    closes_by_ticker["FLATTENS"] = [5.0] * 55 + [6.0] + [5.0] * 5
    initial_bars = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in make_bar_rows(ticker, closes)
    ]
    new_bars = [
        initial_bars.pop(69),
        initial_bars.pop(10),
        make_bar_rows("FIXED", [90.0] * 61)[60],
        make_bar_rows("FLATTENS", [5.0] * 56)[55],
    ]
    raw_bars_df = table(
        [(bar_id, *row) for bar_id, row in enumerate(initial_bars + new_bars)],
        RAW_BARS_SCHEMA,
    )
    late_news_df = table(
        [
            (day(58), "NEWS", "text", "positive", 0.1, 0.2, 0.7),
            (None, "SAME", *[None] * 5),
        ],
        SCORED_NEWS_SCHEMA,
    )

    store = FeatureStore(spark, str(tmp_path))
    is_initial_load = col("bar_id") < len(initial_bars)
    store.refresh(raw_bars_df.filter(is_initial_load), late_news_df.limit(0), 1)
    existing_keys = set(store.table.read().select(*TICKER_DATE_KEY).collect())
    # Write a sentinel value to detect whether the ticker with no new input is recomputed.
    store.table.upsert(
        store.table.read().filter("ticker = 'SAME'").withColumn("rsi", lit(-1.0))
    )
    inject_crash_once(monkeypatch, store.table, "_commit")
    with pytest.raises(SimulatedCrash):
        store.refresh(raw_bars_df.filter(~is_initial_load), late_news_df, 2)
    for _ in range(2):
        store.refresh(raw_bars_df.filter(~is_initial_load), late_news_df, 2)

    rebuilt_df = feature_table(
        clean_bars(raw_bars_df), aggregate_daily_sentiment(late_news_df)
    )
    expected = rebuilt_df.withColumn(
        "rsi", expr("IF(ticker = 'SAME', -1D, rsi)")
    ).collect()
    assert ("FLATTENS", day(55)) in existing_keys and "FLATTENS" not in {
        row.ticker for row in expected
    }
    assert_same_rows(
        store.features(new_since=2),
        [(*row, row[:2] not in existing_keys) for row in expected],
    )


def test_indicators_are_recomputed_with_bounded_lookback(spark, table, tmp_path):
    closes = random_walk(601)
    loads = [
        make_bar_rows("A", closes)[:600],
        make_bar_rows("A", [0.0] * 401)[400:],
        make_bar_rows("A", closes)[600:],
    ]
    loads += [[("A", day(-400), *[7.0] * 5)], make_bar_rows("A", [9.0] * 4)[3:]]
    history, all_bars, recomputed_counts = PriceHistory(spark, str(tmp_path)), [], []
    for load_id, rows in enumerate(loads):
        new_bars = [(len(all_bars) + i, *row) for i, row in enumerate(rows)]
        all_bars += new_bars
        changes, recomputed_df = history.take_in(
            table(new_bars, RAW_BARS_SCHEMA), load_id
        )
        rebuilt_df = with_indicators(
            with_daily_return(clean_bars(table(all_bars, RAW_BARS_SCHEMA))),
            *price_indicators(),
        )
        assert_same_rows(
            changes.affected(recomputed_df).select(rebuilt_df.columns),
            changes.affected(rebuilt_df),
        )
        recomputed_counts.append(recomputed_df.count())
    assert (
        recomputed_counts[0] == 599
        and recomputed_counts[1] < 200 + 75
        and recomputed_counts[2] <= 75
    )


def test_correction_can_delete_all_indicators_for_a_ticker(spark, table, tmp_path):
    store = IndicatorStore(spark, str(tmp_path))
    bars = make_bar_rows("A", [1.0, 2.0]) + make_bar_rows("B", [1.0, 3.0])
    store.refresh(
        table([(bar_id, *row) for bar_id, row in enumerate(bars)], RAW_BARS_SCHEMA), 1
    )
    store.refresh(table([(9, *make_bar_rows("A", [0.0])[0])], RAW_BARS_SCHEMA), 2)
    assert store.table.read().select("ticker", "n_rows", "daily_return").collect() == [
        ("B", 1, 2.0)
    ]


def test_initial_feature_load_skips_diff_against_empty_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    raw_bars_df, scored_df = (
        read_table(spark, odd_dir, name) for name in ("price_bars", "scored_news")
    )
    store = FeatureStore(spark, str(tmp_path))
    monkeypatch.setattr(store.table, "revise", None)
    store.refresh(raw_bars_df, scored_df, load=7)
    expected = feature_table(
        clean_bars(raw_bars_df), aggregate_daily_sentiment(scored_df)
    ).withColumn("first_load", lit(7))
    assert_same_rows(store.table.read(), expected)
