"""Queries that run the corpus operators with production settings over a directory of tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text). Tokenizer
files come from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from marketmood.llm.conversation_repair import repair_conversations, summarize_repairs
from marketmood.llm.decontamination import flag_contaminated
from marketmood.llm.html_text import extract_main_text
from marketmood.llm.language_model import score_documents
from marketmood.llm.near_dedup import group_near_duplicates
from marketmood.llm.neighbours import nearest_neighbours
from marketmood.llm.packing import tokenize_into_pieces, pack_pieces
from marketmood.llm.quality import QualityClassifier
from marketmood.llm.spelling_variants import group_spellings, extract_word_occurrences
from marketmood.llm.substring_dedup import remove_duplicate_substrings
from marketmood.llm.token_counts import (
    count_tokens,
    read_vocabulary,
    add_single_char_pieces,
)
from marketmood.llm.token_files import read_token_files, write_token_files
from marketmood.llm.url_filter import apply_url_rules
from marketmood.sources.tables import has_table, table_path
from marketmood.workspace import make_unique_path, small_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
STORED_END_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fit_quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit the classifier on heuristic labels. Abuse also uses the ``toxic`` flags in ``labels``, if available."""
    spark, labels = documents.sparkSession, None
    if has_table(spark, data_dir, "labels"):
        labels = read_corpus_table(spark, data_dir, "labels").select(
            "doc_id", (col("toxic") == 1).alias("abuse")
        )
    return QualityClassifier.fit(documents, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, keep flag, and junk and abuse probabilities."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_quality_classifier(documents, data_dir).score(documents).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on an 80% split."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_corpus_table(spark, data_dir, "documents"), held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicate 35-grams, and hash the remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(single_spaced, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(with_checksums, SEQUENCE_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    rules = small_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = add_single_char_pieces(
        read_vocabulary(resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir))
    )
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, vocabulary).drop("text")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's validation errors and the minimum-cost edits that make it a valid dialogue."""
    return summarize_repairs(
        repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants in the documents to their much more frequent canonical form, ignoring short words."""
    return group_spellings(
        extract_word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to seekable token files, then read back each one's location, length and checksum."""
    token_dir = output_dir or make_unique_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path,
        token_dir,
        STORED_END_ID,
    )
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
