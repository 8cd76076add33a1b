"""Compare every query that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

import pytest

from marketmood.plans import (
    collection,
    collection_sql,
    daily,
    daily_sql,
    features,
    features_sql,
    prices,
    prices_sql,
    text,
    text_sql,
)
from tests.helpers import assert_matches_sql, assert_scalable_plan

QUERIES = {
    collection.collect_price_files: collection_sql.COLLECTED_PRICES_SQL,
    collection.ingest_news: collection_sql.ARTICLES_SQL,
    collection.ingest_phrases: collection_sql.PHRASES_SQL,
    collection.ingest_posts: collection_sql.POSTS_SQL,
    collection.collect_all_sources: collection_sql.COLLECTION_COUNTS_SQL,
    collection.load_price_files: collection_sql.PRICE_FILE_ROWS_SQL,
    collection.price_file_audit: collection_sql.PRICE_FILE_AUDIT_SQL,
    collection.parse_news_dates: collection_sql.NEWS_DATES_SQL,
    collection.news_reject_report: collection_sql.NEWS_OUTCOMES_SQL,
    prices.clean_price_bars: prices_sql.CLEAN_PRICE_BARS_SQL,
    prices.daily_returns: prices_sql.DAILY_RETURNS_SQL,
    prices.return_lags: prices_sql.RETURN_LAGS_SQL,
    prices.rolling_volatility: prices_sql.ROLLING_VOLATILITY_SQL,
    prices.simple_moving_averages: prices_sql.SIMPLE_MOVING_AVERAGES_SQL,
    prices.exponential_moving_averages: prices_sql.EXPONENTIAL_MOVING_AVERAGES_SQL,
    prices.relative_strength_index: prices_sql.RELATIVE_STRENGTH_INDEX_SQL,
    prices.macd_lines: prices_sql.MACD_LINES_SQL,
    prices.feature_row_attrition: prices_sql.FEATURE_ROW_ATTRITION_SQL,
    text.normalize_post_text: text_sql.NORMALIZED_POSTS_SQL,
    text.tokenize_news: text_sql.NEWS_TOKENS_SQL,
    text.lemma_table: text_sql.LEMMA_TABLE_SQL,
    text.clean_news_text: text_sql.CLEAN_NEWS_TEXT_SQL,
    text.labeled_corpus: text_sql.LABELED_CORPUS_SQL,
    text.label_distribution: text_sql.LABEL_DISTRIBUTION_SQL,
    text.fit_vocabulary: text_sql.VOCABULARY_SQL,
    text.corpus_cardinality: text_sql.CORPUS_CARDINALITY_SQL,
    text.encode_news_sequences: text_sql.NEWS_SEQUENCES_SQL,
    text.vocabulary_coverage: text_sql.VOCABULARY_COVERAGE_SQL,
    daily.daily_sentiment: daily_sql.DAILY_SENTIMENT_SQL,
    daily.daily_sentiment_from_feed: daily_sql.DAILY_SENTIMENT_FROM_FEED_SQL,
    daily.join_bars_sentiment: daily_sql.BARS_WITH_SENTIMENT_SQL,
    daily.combine_price_files_with_news: daily_sql.COMBINED_PRICE_FILES_SQL,
    daily.sentiment_by_trading_day: daily_sql.SENTIMENT_BY_TRADING_DAY_SQL,
    daily.news_days_without_bar: daily_sql.NEWS_DAYS_WITHOUT_BAR_SQL,
    daily.sentiment_coverage: daily_sql.SENTIMENT_COVERAGE_SQL,
    daily.sentiment_lags: daily_sql.SENTIMENT_LAGS_SQL,
    daily.volume_interactions: daily_sql.VOLUME_INTERACTIONS_SQL,
    daily.sentiment_return_correlation: daily_sql.SENTIMENT_RETURN_CORRELATION_SQL,
    daily.returns_by_news_tone: daily_sql.RETURNS_BY_NEWS_TONE_SQL,
    features.build_feature_table: features_sql.FEATURE_TABLE_SQL,
    features.feature_matrix: features_sql.FEATURE_MATRIX_SQL,
    features.next_day_examples: features_sql.NEXT_DAY_EXAMPLES_SQL,
    features.holdout_split_by_row: features_sql.HOLDOUT_BY_ROW_SQL,
    features.holdout_split_by_date: features_sql.HOLDOUT_BY_DATE_SQL,
    features.expanding_folds_by_row: features_sql.FOLDS_BY_ROW_SQL,
    features.expanding_folds_by_date: features_sql.FOLDS_BY_DATE_SQL,
    features.standardize_features: features_sql.STANDARDIZED_FEATURES_SQL,
    features.feature_correlation_matrix: features_sql.CORRELATION_MATRIX_SQL,
    features.features_from_stage_files: features_sql.STAGE_FILE_FEATURES_SQL,
    features.point_in_time_features: features_sql.INPUTS_AS_KNOWN_SQL,
    features.feature_drift_report: features_sql.FEATURE_DRIFT_SQL,
    daily.article_price_reaction: daily_sql.ARTICLE_REACTIONS_SQL,
    daily.news_event_study: daily_sql.EVENT_STUDY_SQL,
    prices.price_history_faults: prices_sql.PRICE_FAULTS_SQL,
}


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    folder = request.getfixturevalue(tables)
    result = query(spark, folder)
    assert_scalable_plan(result)
    assert_matches_sql(result, QUERIES[query], folder)
