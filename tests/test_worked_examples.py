"""Tests for reports on a small synthetic dataset with hand-computed expected values."""

import logging
import math

import numpy as np
import pytest

from marketmood.plans import collection, daily, text
from tests import samples
from tests.helpers import assert_same_rows
from tests.samples import NAN, day, make_timestamp

THIRD = 1 / 3
# Predicted class probability for a text with exactly one sentiment word ("good" or "bad"), and for a text with none.
HIGH_CONFIDENCE = math.exp(4) / (math.exp(4) + math.e + 1)
LOW_CONFIDENCE = math.e / (math.e + 2)


def bars():
    """Build price bars where A returns +10%, -10%, 0% and +100% on days 1, 2, 5 and 6, and B has one bar."""
    closes = [
        ("A", 0, 100),
        ("A", 1, 999),
        ("A", 1, 110),
        ("A", 2, 99),
        ("A", 3, NAN),
        ("A", 5, 99),
        ("A", 6, 198),
    ]
    return [
        (
            row_id,
            ticker,
            day(offset),
            1.0,
            1.0,
            1.0,
            float(close),
            1.0,
            make_timestamp(offset),
        )
        for row_id, (ticker, offset, close) in enumerate([*closes, ("B", 0, 5)])
    ]


def scored_news():
    """Build news rows where A has two positive articles on day 1 and a negative one on day 2; the rest match no bar."""
    scores = {"positive": (0.1, 0.2, 0.7), "negative": (0.6, 0.3, 0.1)}
    articles = (
        [("A", 1, "positive")] * 2
        + [("A", offset, "negative") for offset in (2, 3, 9)]
        + [("Z", 1, "positive")]
    )
    return [
        (
            0,
            day(offset),
            ticker,
            None,
            "text",
            None,
            None,
            label,
            *scores[label],
            make_timestamp(offset),
        )
        for ticker, offset, label in articles
    ]


def classifier():
    """Build model tables with logits of 4 per "bad" (negative), a constant 1 (neutral) and 4 per "good" (positive)."""

    def make_one_hot(size, index, scale):
        return (scale * np.eye(size)[index]).tolist()

    words = [("bad", make_one_hot(100, 0, 100)), ("good", make_one_hot(100, 1, 100))]
    words += [(token, [0.0] * 100) for token in ("<PAD>", "<OOV>")]
    units = [(f"h{unit:02}", make_one_hot(100, unit, 1), 0.0) for unit in range(64)]
    units += [
        ("negative", make_one_hot(64, 0, 4), 0.0),
        ("neutral", [0.0] * 64, 1.0),
        ("positive", make_one_hot(64, 1, 4), 0.0),
    ]
    return {"model_words": words, "model_units": units}


FEED = [
    (1, "2023-09-01", "A", "Good", "The good cats", None, None, make_timestamp(0)),
    (2, "2023-09-01", "A", None, "odd " * 100 + "bad", None, None, make_timestamp(0)),
    (3, "2023-09-01", "A", "bad", "the 123", None, None, make_timestamp(0)),
    (4, "soon", "Z", "bad", None, None, None, make_timestamp(0)),
    (5, "2023-09-01", "a", "bad", "bad", None, None, make_timestamp(30)),
]
POSTS = [
    ("good", 2),
    ("Good cats!", 2),
    ("good", 1),
    ("cat " * 101, 1),
    ("a cat", 2),
    ("bad", 7),
    ("the", 0),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "price_bars": bars(),
        "scored_news": scored_news(),
        "news_feed": FEED,
        "coded_posts": [
            (post_id, *post, "train") for post_id, post in enumerate(POSTS)
        ],
        "watchlist": [("A",)],
        "stop_words": [("the",), ("a",)],
        "noun_lemmas": [("cat",)],
        "irregular_nouns": [],
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("worked"), tables | classifier()
    )


def test_rejected_feed_rows_are_counted_and_quarantined_unchanged(
    spark, table, folder, tmp_path
):
    report_df = collection.news_reject_report(spark, folder, str(tmp_path))
    september_rows = [
        ("2023-09", "kept", 2, 0.5),
        ("2023-09", "empty_text", 1, 0.25),
        ("2023-09", "bad_date", 1, 0.25),
    ]
    assert_same_rows(
        report_df, [*september_rows, ("2023-10", "unwatched_ticker", 1, 1.0)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").orderBy("news_id")
    assert_same_rows(
        quarantine_df.drop("reason"), table(FEED[2:], samples.SCHEMAS["news_feed"])
    )
    assert [row.reason for row in quarantine_df.collect()] == [
        "empty_text",
        "bad_date",
        "unwatched_ticker",
    ]


def test_text_cleaning_tolerates_missing_word_lists(spark, tmp_path, caplog):
    input_dir = samples.write_tables(tmp_path, {"news_feed": [FEED[0], *FEED[2:4]]})
    with caplog.at_level(logging.WARNING):
        assert_same_rows(text.clean_news_text(spark, input_dir), [(1, "good cats")])
    assert "stop_words is missing" in caplog.text
    expected = [(1, 3, 1, "good cats"), (3, 1, 1, ""), (4, 0, 0, "")]
    assert_same_rows(text.clean_without_word_lists(spark, input_dir), expected)
