"""Token ids, fixed-length sequences and exact vocabulary statistics over cleaned texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count,
    count_if,
    desc,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from marketmood.operators.cleaning import cleaned_tokens
from marketmood.operators.lookup import TokenMap
from marketmood.operators.ordering import number_rows
from marketmood.workspace import small_table

# Classifier input length in tokens. Two tokens are reserved for padding and out-of-vocabulary (OOV) words.
SEQUENCE_LENGTH = 100
PADDING, PADDING_ID = "<PAD>", 0
UNKNOWN, UNKNOWN_ID = "<OOV>", 1
FIRST_WORD_ID = 2


def truncated_tokens(
    column: str = "processed_text", length: int = SEQUENCE_LENGTH
) -> Column:
    """Return the tokens of a cleaned text, truncated to the classifier's input length."""
    return F.slice(cleaned_tokens(column), 1, length)


def rank_words_by_frequency(
    texts: DataFrame,
    order_cols: Sequence[str] = ("corpus", "text_id"),
    max_words: int | None = None,
) -> DataFrame:
    """Assign each word a dense ``token_id`` by descending count ``n``, breaking ties by first occurrence.

    If ``max_words`` is set, only that many of the most frequent words are kept.
    """
    occurrences = texts.select(
        *order_cols, posexplode(cleaned_tokens()).alias("offset", "token")
    )
    word_counts = occurrences.groupBy("token").agg(
        count("*").alias("n"), F.min(struct(*order_cols, "offset")).alias("first_seen")
    )
    ranked = number_rows(word_counts, [desc("n"), "first_seen"]).rows
    if max_words is not None:
        ranked = ranked.filter(col("position") < max_words)
    oov_df = small_table(
        texts.sparkSession,
        [(UNKNOWN, UNKNOWN_ID, 0)],
        "token string, token_id int, n long",
    )
    return oov_df.unionByName(
        ranked.selectExpr("token", f"int(position + {FIRST_WORD_ID}) AS token_id", "n")
    )


def encode_sequences(
    texts: DataFrame, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``token_ids``, truncated or right-padded to ``length``, and ``n_tokens``, the count before truncation."""
    token_to_id = TokenMap(vocabulary.withColumnRenamed("token_id", "value"))
    encoded = token_to_id.apply(
        texts, truncated_tokens(length=length), "token_ids", default=UNKNOWN_ID
    )
    padding = array_repeat(lit(PADDING_ID), length - size("token_ids"))
    return encoded.withColumns(
        {"token_ids": concat("token_ids", padding), "n_tokens": size(cleaned_tokens())}
    )


def corpus_sizes(corpus: DataFrame) -> DataFrame:
    """Return one row of corpus statistics used to size the classifier, computed in a single pass."""
    occurrences = corpus.select(
        "label", posexplode(cleaned_tokens()).alias("offset", "token")
    )
    word_counts = occurrences.groupBy("token", "label").agg(
        count("*").alias("tokens"),
        count_if(col("offset") == 0).alias("texts"),
        count_if(col("offset") == SEQUENCE_LENGTH).alias("long_texts"),
    )
    return word_counts.selectExpr(
        "coalesce(sum(texts), 0) AS n_texts",
        "coalesce(sum(tokens), 0) AS n_tokens",
        f"count(DISTINCT token) + {FIRST_WORD_ID} AS vocab_size",
        "count(DISTINCT label) AS n_classes",
        "coalesce(sum(long_texts), 0) AS long_texts",
    )


def token_coverage_by_group(
    texts: DataFrame, group_col: str, vocabulary: DataFrame
) -> DataFrame:
    """Count, per group, the truncated texts and the out-of-vocabulary tokens in the classifier's input."""
    with_lengths = texts.select(
        group_col, "processed_text", size(cleaned_tokens()).alias("n_tokens")
    )
    with_oov_tokens = TokenMap.removing(vocabulary.select("token")).apply(
        with_lengths, truncated_tokens(), "unknown"
    )
    return (
        with_oov_tokens.groupBy(group_col)
        .agg(
            count("*").alias("articles"),
            count_if(col("n_tokens") > SEQUENCE_LENGTH).alias("truncated"),
            F.sum(least("n_tokens", lit(SEQUENCE_LENGTH))).alias("seen_tokens"),
            F.sum(size("unknown")).alias("unknown_tokens"),
        )
        .withColumn("unknown_share", col("unknown_tokens") / col("seen_tokens"))
    )
