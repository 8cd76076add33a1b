"""Versioned archive of scored news and daily sentiment, replaced atomically when rescored with a new classifier."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from marketmood.models.sentiment.model import SentimentModel
from marketmood.operators.cleaning import Lexicon
from marketmood.operators.daily_sentiment import aggregate_daily_sentiment
from marketmood.schemas import (
    TICKER_DATE_KEY,
    INPUT_TABLE_SCHEMAS,
    SCORES_SCHEMA,
    require_columns,
)
from marketmood.sources.files import (
    exists,
    new_version,
    get_published_version,
    write_bytes,
)
from marketmood.sources.tables import table_path, write_table


class NewsArchive:
    """Scored articles and their nine daily sentiment measures, stored under ``path``.

    Both tables share a version directory that is published only when complete. Readers never see a mix of old and
    new scores, and an interrupted write leaves the archive unchanged. Old versions are left for a retention job.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    @property
    def is_stored(self) -> bool:
        return get_published_version(self._spark, self._path) is not None

    def articles(self) -> DataFrame:
        """Return the archived articles with all their original columns."""
        return self._read(self._version(), "articles").drop("_relabeled")

    def daily(self) -> DataFrame:
        """Return the nine sentiment measures per ticker and date."""
        return self._read(self._version(), "daily").drop("n", "n_relabeled")

    def store(self, scored_df: DataFrame) -> None:
        """Replace the archive with already scored articles."""
        require_columns(
            scored_df.columns,
            INPUT_TABLE_SCHEMAS["scored_news"].names,
            "The scored news",
        )
        with new_version(self._spark, self._path) as version:
            _write_tables(scored_df.withColumn("_relabeled", lit(False)), version)

    def rescore(self, lexicon: Lexicon, model: SentimentModel) -> DataFrame:
        """Rescore all articles and report changes in row counts, labels and sentiment per ticker and date.

        Articles whose text is empty after cleaning are dropped. If the stored scores came from the same lexicon and
        model weights, skip scoring and writing and return the existing change report.
        """
        current_version = self._version()
        marker = f"scored-by-{_scoring_fingerprint(lexicon, model)}"
        if not exists(self._spark, f"{current_version}/{marker}"):
            articles_df = self._read(current_version, "articles")
            unscored_df = articles_df.withColumn(
                "_old_label", col("sentiment_label")
            ).drop(*SCORES_SCHEMA.names)
            is_relabeled = ~col("sentiment_label").eqNullSafe(col("_old_label"))
            rescored_df = (
                model.score(lexicon.clean(unscored_df))
                .withColumn("_relabeled", is_relabeled)
                .select(articles_df.columns)
            )
            with new_version(self._spark, self._path) as next_version:
                changes_df = _diff_daily_tables(
                    self._read(current_version, "daily"),
                    _write_tables(rescored_df, next_version),
                )
                write_table(changes_df, table_path(next_version, "changes"))
                write_bytes(self._spark, f"{next_version}/{marker}", b"")
        return self._read(self._version(), "changes")

    def _version(self) -> str:
        version = get_published_version(self._spark, self._path)
        if version is None:
            raise FileNotFoundError(
                f"No news archive has been stored under {self._path}."
            )
        return version

    def _read(self, version: str, name: str) -> DataFrame:
        return self._spark.read.parquet(table_path(version, name))


def _write_tables(articles_df: DataFrame, version: str) -> DataFrame:
    """Write the articles and daily tables, aggregating from the written articles to avoid scoring them twice."""
    written_df = write_table(articles_df, table_path(version, "articles"))
    daily_df = aggregate_daily_sentiment(
        written_df, count("*").alias("n"), count_if("_relabeled").alias("n_relabeled")
    )
    return write_table(daily_df, table_path(version, "daily"))


def _diff_daily_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    joined_df = before.alias("old").join(
        after.alias("new"), list(TICKER_DATE_KEY), "left"
    )
    return joined_df.selectExpr(
        *TICKER_DATE_KEY,
        "old.n AS n_before",
        "coalesce(new.n, 0) AS n_after",
        "coalesce(new.n_relabeled, 0) AS n_relabeled",
        "old.avg_sentiment AS avg_sentiment_before",
        "new.avg_sentiment AS avg_sentiment_after",
        "old.sentiment_spread AS spread_before",
        "new.sentiment_spread AS spread_after",
    )


def _scoring_fingerprint(lexicon: Lexicon, model: SentimentModel) -> str:
    """Hash the lexicon and model weights. Table checksums are computed on the executors and ignore row order."""
    tables = (
        lexicon.stop_words,
        lexicon.noun_lemmas,
        lexicon.irregular_nouns,
        model.words,
    )
    checksums = [
        table.select(F.sum(xxhash64("*").cast("decimal(38)"))).first()[0]
        for table in tables
    ]
    return hashlib.sha256(
        repr(checksums).encode() + model.hidden.tobytes() + model.output.tobytes()
    ).hexdigest()
