"""Schema definitions for the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

TICKER_DATE_KEY = ("ticker", "date")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

# The sentiment classes, in the order of their numeric codes.
LABELS = ("negative", "neutral", "positive")
PROBABILITY_COLUMNS = tuple(f"sentiment_prob_{label}" for label in LABELS)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``columns``."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks required columns {missing}; it has {columns}."
        )


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TICKER_DATE_SCHEMA = build_schema(ticker=STRING, date=DATE)
BARS_SCHEMA = build_schema(TICKER_DATE_SCHEMA, **dict.fromkeys(OHLCV_COLUMNS, DOUBLE))
ARTICLE_SCHEMA = build_schema(
    date=DATE, ticker=STRING, headline=STRING, text=STRING, url=STRING, source=STRING
)
SCORES_SCHEMA = build_schema(
    sentiment_label=STRING, **dict.fromkeys(PROBABILITY_COLUMNS, DOUBLE)
)
NEWS = build_schema(build_schema(news_id=LONG), ARTICLE_SCHEMA)
SCORED_ARTICLES_SCHEMA = build_schema(
    NEWS, build_schema(processed_text=STRING), SCORES_SCHEMA
)
ARCHIVED_ARTICLES_SCHEMA = build_schema(
    build_schema(story_id=LONG), ARTICLE_SCHEMA, SCORES_SCHEMA
)
PHRASES_SCHEMA = build_schema(phrase_id=LONG, label=STRING, text=STRING)
POSTS_SCHEMA = build_schema(post_id=LONG, text=STRING, label=STRING)
SENTIMENT_METRICS_SCHEMA = build_schema(
    avg_sentiment=DOUBLE,
    news_volume=LONG,
    prob_positive_mean=DOUBLE,
    prob_negative_mean=DOUBLE,
    prob_neutral_mean=DOUBLE,
    sentiment_spread=DOUBLE,
    count_positive=LONG,
    count_negative=LONG,
    count_neutral=LONG,
)
COMBINED_SCHEMA = build_schema(
    BARS_SCHEMA, SENTIMENT_METRICS_SCHEMA, daily_return=DOUBLE
)

RAW_NEWS_SCHEMA = build_schema(
    news_id=LONG,
    datetime=STRING,
    related=STRING,
    headline=STRING,
    summary=STRING,
    url=STRING,
    source=STRING,
)
RAW_POSTS_SCHEMA = build_schema(post_id=LONG, text=STRING, label=INT)
RAW_BARS_SCHEMA = build_schema(build_schema(bar_id=LONG), BARS_SCHEMA)

# Required columns for each input table. Extra columns are allowed.
INPUT_TABLE_SCHEMAS = {
    "news_feed": RAW_NEWS_SCHEMA,
    "scored_news": build_schema(
        build_schema(date=DATE, ticker=STRING, text=STRING), SCORES_SCHEMA
    ),
    "price_bars": RAW_BARS_SCHEMA,
    "price_file_lines": build_schema(line_id=LONG, file_name=STRING, line=STRING),
    "phrase_lines": build_schema(phrase_id=LONG, line=BinaryType()),
    "coded_posts": RAW_POSTS_SCHEMA,
    "watchlist": build_schema(ticker=STRING),
    "stop_words": build_schema(word=STRING),
    "noun_lemmas": build_schema(lemma=STRING),
    "irregular_nouns": build_schema(token=STRING, lemma=STRING),
    "model_words": build_schema(token=STRING, embedding=ArrayType(FloatType())),
    "model_units": build_schema(
        unit=STRING, weights=ArrayType(FloatType()), bias=FloatType()
    ),
}
