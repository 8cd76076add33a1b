"""Sentiment scoring pipeline that turns raw feed rows into scored articles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketmood.functions.labels import most_probable_label
from marketmood.models.sentiment.model import SentimentModel
from marketmood.operators.cleaning import Lexicon
from marketmood.operators.news import extract_valid_articles
from marketmood.operators.watchlist import Watchlist

NO_LABEL = "none"


@dataclass(frozen=True)
class NewsScorer:
    """Scores news with a watchlist, lexicon and classifier that are loaded once and reused across batches.

    ``date_formats`` lists Spark datetime patterns to accept for publication times, besides epoch seconds and ISO.
    """

    watchlist: Watchlist
    lexicon: Lexicon
    model: SentimentModel
    date_formats: Sequence[str] = ()

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        date_formats: Sequence[str] = (),
    ) -> NewsScorer:
        """Load the watchlist and lexicon from ``data_dir`` and the model from ``model_dir`` (default ``data_dir``)."""
        model = SentimentModel.load(spark, model_dir or data_dir)
        return cls(
            Watchlist.load(spark, data_dir),
            Lexicon.load(spark, data_dir),
            model,
            date_formats,
        )

    def articles(self, feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return articles with a valid date and a watchlist ticker, passing through the columns in ``carry``."""
        return extract_valid_articles(feed, self.watchlist, carry, self.date_formats)

    def score_feed(self, feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Parse, clean and score the feed, dropping rows with an invalid date, a non-watchlist ticker or no tokens."""
        return self.model.score(self.lexicon.clean(self.articles(feed, carry)))

    def with_label(
        self, articles: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the predicted label for a raw text column, or ``none`` if the text is empty after cleaning."""
        cleaned = self.lexicon.with_processed_text(articles, input_col, "_cleaned")
        scored = self.model.with_probabilities(cleaned, "_cleaned", output_col)
        label = when(col("_cleaned") == "", NO_LABEL).otherwise(
            most_probable_label(col(output_col))
        )
        return scored.withColumn(output_col, label).drop("_cleaned")
