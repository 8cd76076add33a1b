"""Parsing and preparation of the labeled training corpora for the sentiment classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    lit,
    regexp_extract,
    replace,
    trim,
)

from marketmood.functions.labels import decode_label
from marketmood.functions.text import empty_to_null, strip_whitespace
from marketmood.operators.cleaning import Lexicon
from marketmood.schemas import LABELS, RAW_POSTS_SCHEMA
from marketmood.workspace import prevent_filter_pushdown

# The column that identifies a text within each corpus.
CORPUS_ID_COLUMNS = {"phrases": "phrase_id", "posts": "post_id"}

# A CSV field is an optional quoted part followed by unquoted text. Spark's CSV reader cannot be used here: it
# cannot drop lines with too many fields while keeping those with too few, and it accepts an unclosed quote.
_CSV_FIELD_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})?\z"


def parse_phrases(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Parse binary ``label[,text]`` lines, skipping those that are blank or have extra fields or an unclosed quote."""
    line = col("line")
    label, text = (
        concat(
            replace(
                regexp_extract(line, _CSV_LINE_PATTERN, quoted_group),
                lit('""'),
                lit('"'),
            ),
            regexp_extract(line, _CSV_LINE_PATTERN, unquoted_group),
        )
        for quoted_group, unquoted_group in ((1, 2), (3, 4))
    )
    records = (
        lines.select("phrase_id", decode("line", encoding).alias("line"))
        .filter((trim(line) != "") & line.rlike(_CSV_LINE_PATTERN))
        .select("phrase_id", strip_whitespace(label).alias("label"), text.alias("text"))
    )
    return prevent_filter_pushdown(records).withColumns(
        {name: empty_to_null(col(name)) for name in ("label", "text")}
    )


def decode_posts(*parts: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Union the post DataFrames and map label codes to names. ``labels`` is indexed by the zero-based code."""
    posts = reduce(
        DataFrame.unionByName, (part.select(*RAW_POSTS_SCHEMA.names) for part in parts)
    )
    return posts.withColumns(
        {
            "text": empty_to_null(col("text")),
            "label": decode_label(col("label"), labels),
        }
    )


def build_corpus(corpora: Mapping[str, DataFrame], lexicon: Lexicon) -> DataFrame:
    """Union and clean the named corpora, dropping rows with an unknown label or no remaining tokens."""
    if not corpora:
        raise ValueError("There is no labeled corpus to learn from.")
    corpus_dfs = (
        df.withColumnRenamed(CORPUS_ID_COLUMNS.get(name, "text_id"), "text_id")
        .withColumn("corpus", lit(name))
        .select("corpus", "text_id", "label", "text")
        for name, df in corpora.items()
    )
    labeled = reduce(DataFrame.unionByName, corpus_dfs).filter(
        col("label").isin(*LABELS)
    )
    return lexicon.clean(labeled).drop("text")


def label_counts(corpus: DataFrame) -> DataFrame:
    """Return each label's zero-based alphabetical code, row count, share of rows and one-based frequency rank."""
    # There are only a few labels, so collect their counts into one array and rank each label against it.
    counts = corpus.groupBy("label").agg(count("*").alias("n"))
    collected_counts = counts.selectExpr(
        "collect_list(struct(label, n)) AS labels", "sum(n) AS total"
    )
    return collected_counts.selectExpr("*", "inline(labels)").selectExpr(
        "label",
        "size(filter(labels, other -> other.label < label)) AS label_code",
        "n",
        "n / total AS share",
        "size(filter(labels, other -> other.n > n OR (other.n = n AND other.label <= label))) AS frequency_rank",
    )
