"""Queries for text cleaning and vocabulary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmood.functions.dates import utc_month
from marketmood.functions.text import normalize_text
from marketmood.operators import sketches, vocabulary
from marketmood.operators.cleaning import Lexicon, with_content_tokens
from marketmood.operators.corpus import build_corpus, label_counts
from marketmood.operators.splits import with_stratified_split
from marketmood.plans.inputs import load_corpora, load_corpus
from marketmood.sources.csv_files import write_csv
from marketmood.sources.raw_inputs import read_coded_posts, read_feed
from marketmood.sources.tables import read_table, write_table
from marketmood.stages.collect import read_collected
from marketmood.stages.layout import OutputLayout


def _load_cleaned_news_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = read_feed(spark, data_dir).select(
        utc_month(col("received_at")).alias("month"), "summary"
    )
    return Lexicon.load(spark, data_dir).clean(summaries, "summary")


def normalize_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case the posts and strip links, mentions, hashtags, punctuation and digits."""
    return read_coded_posts(spark, data_dir).select(
        "post_id", normalize_text(col("text")).alias("normalized")
    )


def tokenize_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each summary, preserving token order, and remove and count its stop words."""
    tokenized = with_content_tokens(
        read_feed(spark, data_dir), read_table(spark, data_dir, "stop_words"), "summary"
    )
    return tokenized.select("news_id", "tokens", "removed")


def lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct news token with its noun lemma and count."""
    return Lexicon.load(spark, data_dir).lemma_counts(
        read_feed(spark, data_dir), "summary"
    )


def clean_news_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean article summaries, dropping those that are empty after cleaning."""
    cleaned = Lexicon.load(spark, data_dir).clean(read_feed(spark, data_dir), "summary")
    return cleaned.select("news_id", "processed_text")


def clean_without_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean summaries using the fallback for missing word lists: built-in stop words and no lemmatization."""
    tokenized = with_content_tokens(
        read_feed(spark, data_dir), Lexicon.load(spark).stop_words, "summary"
    )
    return tokenized.selectExpr(
        "news_id",
        "size(tokens) + removed AS n_tokens",
        "removed",
        "array_join(tokens, ' ') AS processed_text",
    )


def labeled_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the available corpora as labeled CSV, then union and clean those files to build the training table."""
    layout = OutputLayout.at(spark, output_dir)
    corpora = load_corpora(spark, data_dir)
    for name, df in corpora.items():
        write_csv(df, layout.collected(name))
    return build_corpus(
        {name: read_collected(spark, layout, name) for name in corpora},
        Lexicon.load(spark, data_dir),
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned training texts per label and include each label's numeric code."""
    return label_counts(load_corpus(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split of the training texts, stratified by label."""
    return with_stratified_split(load_corpus(spark, data_dir).drop("processed_text"))


def fit_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all training words by frequency, assign consecutive IDs and save the vocabulary."""
    vocab = vocabulary.rank_words_by_frequency(load_corpus(spark, data_dir))
    return write_table(vocab, OutputLayout.at(spark, output_dir).report("vocabulary"))


def corpus_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the texts, tokens, distinct words and classes in the corpus."""
    return vocabulary.corpus_sizes(load_corpus(spark, data_dir))


def encode_news_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode cleaned articles as fixed-length sequences of token IDs from the training vocabulary."""
    lexicon = Lexicon.load(spark, data_dir)
    vocab = vocabulary.rank_words_by_frequency(load_corpus(spark, data_dir, lexicon))
    cleaned = lexicon.clean(read_feed(spark, data_dir), "summary").select(
        "news_id", "processed_text"
    )
    return vocabulary.encode_sequences(cleaned, vocab).drop("processed_text")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly out-of-vocabulary and truncation counts to show when the saved classifier needs retraining."""
    model_vocab = read_table(spark, data_dir, "model_words")
    return vocabulary.token_coverage_by_group(
        _load_cleaned_news_by_month(spark, data_dir), "month", model_vocab
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct news words, for sizing an embedding table."""
    return sketches.vocabulary_growth(_load_cleaned_news_by_month(spark, data_dir))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news words that make up at least 0.1% of all tokens, with approximate counts."""
    return sketches.frequent_tokens(clean_news_text(spark, data_dir))
