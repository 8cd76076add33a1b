"""Convert a large news CSV to a JSON array for tools that expect a single file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmood.operators.news import extract_valid_articles
from marketmood.operators.watchlist import Watchlist
from marketmood.schemas import ARTICLE_SCHEMA, LONG, RAW_NEWS_SCHEMA, build_schema
from marketmood.sources.csv_files import read_csv
from marketmood.sources.files import exists
from marketmood.sources.json_files import read_json_records, write_json_array_file
from marketmood.workspace import small_table

_FEED_CSV_SCHEMA = RAW_NEWS_SCHEMA[1:]


def convert_news(
    spark: SparkSession,
    source: str,
    target: str,
    watchlist: Watchlist,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Write a CSV's dated articles for watchlist tickers to a JSON array in source order, and read it back.

    Each returned article has its 1-based ``position`` in the array. Both files are read in parallel, and neither has
    to fit in memory. A malformed CSV raises an error and leaves an existing ``target`` unchanged. If there are no
    articles, an existing ``target`` is overwritten with an empty array, but no new file is created.
    """
    feed = read_csv(spark, source, _FEED_CSV_SCHEMA, position="news_id")
    articles = extract_valid_articles(feed, watchlist, date_formats=date_formats)
    write_json_array_file(
        articles, target, order="news_id", even_if_empty=exists(spark, target)
    )
    if not exists(spark, target):
        return small_table(
            spark, [], build_schema(build_schema(position=LONG), ARTICLE_SCHEMA)
        )
    return read_json_records(
        spark,
        target,
        ARTICLE_SCHEMA,
        required=ARTICLE_SCHEMA.names,
        position="position",
    )
