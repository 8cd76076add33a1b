"""Text preprocessing: normalization, tokenization, stop word removal and noun lemmatization."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, size, split

from marketmood.functions.text import normalize_text, tokenize
from marketmood.operators.lookup import TokenMap
from marketmood.schemas import INPUT_TABLE_SCHEMAS
from marketmood.sources.tables import read_table
from marketmood.workspace import small_table

logger = logging.getLogger(__name__)

_WORD_LISTS = ("stop_words", "noun_lemmas", "irregular_nouns")

# (plural suffix, singular suffix) pairs for regular English nouns.
PLURAL_SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def raw_tokens(input_col: str) -> Column:
    """Normalize and tokenize a text column, without stop word removal or lemmatization."""
    return tokenize(normalize_text(col(input_col)))


def cleaned_tokens(input_col: str = "processed_text") -> Column:
    """Split a cleaned text column into tokens."""
    return split(input_col, " ")


def with_content_tokens(
    df: DataFrame, stop_words: DataFrame, input_col: str = "text"
) -> DataFrame:
    """Add unlemmatized ``tokens`` with stop words filtered out, and the stop word count as ``removed``."""
    tokenized = df.withColumn("_all_tokens", raw_tokens(input_col))
    filtered = TokenMap.removing(stop_words.select("word")).apply(
        tokenized, col("_all_tokens"), "tokens"
    )
    return filtered.withColumn("removed", size("_all_tokens") - size("tokens")).drop(
        "_all_tokens"
    )


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Word lists for stop word removal and lemmatization.

    A token's candidates are itself and either its listed irregular base forms or, if it has none, the results of
    applying one plural suffix rule. Its lemma is the shortest candidate in ``noun_lemmas``, defaulting to the token.
    """

    stop_words: DataFrame
    noun_lemmas: DataFrame
    irregular_nouns: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str | None = None) -> Lexicon:
        """Load the three word lists from the tables of the same names, logging a warning for each missing one.

        Stop words default to Spark's English list. Without ``noun_lemmas``, no tokens are lemmatized.
        """
        word_lists = {}
        for name in _WORD_LISTS if data_dir else ():
            with suppress(FileNotFoundError):
                word_lists[name] = read_table(spark, data_dir, name)
        for name in (name for name in _WORD_LISTS if name not in word_lists):
            logger.warning(
                "The word list %s is missing; going on with the default.", name
            )
            default_words = (
                StopWordsRemover.loadDefaultStopWords("english")
                if name == "stop_words"
                else []
            )
            word_lists[name] = small_table(
                spark, zip(default_words), INPUT_TABLE_SCHEMAS[name]
            )
        return cls(**word_lists)

    def inflections(self) -> DataFrame:
        """Build a ``token`` to ``lemma`` lookup table for tokens that differ from their lemma.

        The suffix rules are applied in reverse to generate each lemma's inflected forms, so the result is bounded
        by the dictionary size and requires no scan of the texts.
        """
        plurals_sql = ", ".join(
            f"IF(endswith(lemma, '{singular}'), left(lemma, length(lemma) - {len(singular)}) || '{plural}', NULL)"
            for plural, singular in PLURAL_SUFFIX_RULES
        )
        base_forms = self.noun_lemmas.selectExpr("lemma AS token", "lemma")
        irregular_forms = self.irregular_nouns.join(
            self.noun_lemmas, "lemma", "left_semi"
        ).select("token", "lemma")
        regular_forms = (
            self.noun_lemmas.selectExpr(
                f"explode(array({plurals_sql})) AS token", "lemma"
            )
            .filter("token IS NOT NULL")
            .join(self.irregular_nouns, "token", "left_anti")
        )
        candidates = base_forms.unionByName(irregular_forms).unionByName(regular_forms)
        shortest_lemma = expr("min(struct(length(lemma), lemma)).lemma AS lemma")
        return candidates.groupBy("token").agg(shortest_lemma).filter("token != lemma")

    @cached_property
    def _rewrites(self) -> TokenMap:
        removals = self.stop_words.selectExpr(
            "word AS token", "CAST(NULL AS STRING) AS value"
        ).distinct()
        replacements = (
            self.inflections()
            .withColumnRenamed("lemma", "value")
            .join(removals, "token", "left_anti")
        )
        return TokenMap(replacements.unionByName(removals))

    def with_processed_text(
        self, df: DataFrame, input_col: str = "text", output_col: str = "processed_text"
    ) -> DataFrame:
        """Add the cleaned text as ``output_col``, using an empty string if no tokens remain."""
        return self._rewrites.apply_joined(df, raw_tokens(input_col), output_col)

    def clean(self, df: DataFrame, input_col: str = "text") -> DataFrame:
        """Add ``processed_text`` and drop rows where it is empty."""
        return self.with_processed_text(df, input_col).filter("processed_text != ''")

    def lemma_counts(self, df: DataFrame, input_col: str = "text") -> DataFrame:
        """Return each distinct ``token`` with its ``lemma`` and occurrence count ``n``, excluding stop words."""
        counts = (
            df.select(explode(raw_tokens(input_col)).alias("token"))
            .groupBy("token")
            .count()
        )
        return (
            counts.join(
                self.stop_words.selectExpr("word AS token"), "token", "left_anti"
            )
            .join(self.inflections(), "token", "left")
            .select(
                "token",
                coalesce("lemma", "token").alias("lemma"),
                col("count").alias("n"),
            )
        )
