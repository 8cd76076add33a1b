"""Five-stage pipeline from raw documents to packed training sequences, with Parquet output between stages.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns. This module is part of the ``marketmood.llm`` workflow, whose operators define how
null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from marketmood.llm import queries
from marketmood.llm.decontamination import drop_contaminated
from marketmood.llm.near_dedup import drop_near_duplicates
from marketmood.llm.packing import tokenize_into_pieces, pack_pieces
from marketmood.llm.substring_dedup import remove_duplicate_substrings
from marketmood.workspace import make_unique_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: low-quality, abusive, null or containing no words."""
    return queries.fit_quality_classifier(docs, sf_dir).select(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID per cluster. Null IDs are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word spans and drop documents that have all their words removed.

    ``n_chars`` is recomputed for modified texts. Other documents, including null and empty ones, are unchanged.
    """
    metadata = struct("*").dropFields("text").alias("document")
    cleaned_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", metadata)
    ).filter("n_removed = 0 OR n_removed < n_words")
    updated_columns = {
        "text": col("text"),
        "n_chars": when(col("n_removed") > 0, length("text")).otherwise(
            col("document.n_chars")
        ),
    }
    return cleaned_df.select(
        [
            updated_columns.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs and sequence position. Null text is treated as empty."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed pieces.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new directory in the shared
    workspace. Existing stage output raises an error instead of being overwritten.
    """
    output_dir = output_dir or make_unique_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
