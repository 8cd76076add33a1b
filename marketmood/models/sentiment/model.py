"""A trained sentiment classifier: scoring, saving and loading."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    nvl2,
    octet_length,
    sort_array,
    substring_index,
)

from marketmood.functions.labels import most_probable_label, probability_columns
from marketmood.models.sentiment.network import (
    classify,
    index_words,
    mean_embedding,
    to_padded_ids,
)
from marketmood.operators.lookup import (
    HOT_KEYS,
    get_broadcast_threshold,
    fits_in_broadcast,
)
from marketmood.operators.vectors import as_lists, as_matrix
from marketmood.operators.vocabulary import (
    PADDING,
    SEQUENCE_LENGTH,
    UNKNOWN,
    UNKNOWN_ID,
    truncated_tokens,
)
from marketmood.schemas import LABELS
from marketmood.sources.files import new_version, get_published_version
from marketmood.sources.tables import read_table, table_path
from marketmood.workspace import materialize, small_table, stored

# Approximate memory overhead of a hash map entry, excluding its contents.
_TOKEN_BYTES = 100


def split_dense_layers(
    units: Mapping[str, Sequence[float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Split named units into the hidden layer (sorted by name) and the output layer (in label order)."""
    missing_labels = [label for label in LABELS if label not in units]
    if missing_labels:
        raise ValueError(f"The classifier has no output unit for {missing_labels}.")
    hidden = [units[name] for name in sorted(units) if name not in LABELS]
    return np.array(hidden, np.float64), np.array(
        [units[label] for label in LABELS], np.float64
    )


def hidden_unit_names(count: int) -> list[str]:
    """Return zero-padded names (``h00``, ``h01``, ...) that sort in unit order."""
    digits = max(2, len(str(count - 1)))
    return [f"h{unit:0{digits}}" for unit in range(count)]


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """Word embeddings and dense layers of a trained classifier.

    The vocabulary grows with the corpus, so it stays in a DataFrame (``token``, ``embedding``). The layers are small arrays.
    """

    words: DataFrame
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SentimentModel:
        """Load the version published by :meth:`save`, falling back to ``model_words`` and ``model_units`` in ``model_dir``."""
        model_dir = get_published_version(spark, model_dir) or model_dir
        units = read_table(spark, model_dir, "model_units").collect()
        layers = split_dense_layers(
            {row.unit: [*row.weights, row.bias] for row in units}
        )
        return cls(
            read_table(spark, model_dir, "model_words").select("token", "embedding"),
            *layers,
        )

    def save(self, model_dir: str) -> None:
        """Save the vocabulary, weights and labels, atomically replacing any previous model."""
        spark = self.words.sparkSession
        named_weights = zip(
            [*hidden_unit_names(len(self.hidden)), *LABELS],
            [*self.hidden, *self.output],
            strict=True,
        )
        units = [
            (name, row[:-1].tolist(), float(row[-1])) for name, row in named_weights
        ]
        tables = {
            "model_words": self.words,
            "model_units": small_table(
                spark, units, "unit string, weights array<float>, bias float"
            ),
            "model_labels": small_table(
                spark, enumerate(LABELS), "label_code int, label string"
            ),
        }
        with new_version(spark, model_dir) as version_dir:
            for name, df in tables.items():
                df.write.parquet(table_path(version_dir, name))

    def score(self, df: DataFrame, input_col: str = "processed_text") -> DataFrame:
        """Add ``sentiment_label`` and one ``sentiment_prob_`` column per class to cleaned texts."""
        probabilities = col("_probabilities")
        return self.with_probabilities(df, input_col, "_probabilities").select(
            *df.columns,
            most_probable_label(probabilities).alias("sentiment_label"),
            *probability_columns(probabilities),
        )

    def with_probabilities(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add an array column of class probabilities. Avoids a shuffle unless the vocabulary is too large to broadcast."""
        if self._shared_words is None:
            return self._probabilities_by_join(df, input_col, output_col)
        return df.withColumn(
            output_col, self._probabilities(self._shared_words, input_col)
        )

    @property
    def _width(self) -> int:
        return self.hidden.shape[1] - 1

    @cached_property
    def _shared_words(self) -> Broadcast | None:
        return self._share(self.words) if fits_in_broadcast(self.words) else None

    def _share(self, vocab_df: DataFrame) -> Broadcast:
        vocab = vocab_df.select("token", "embedding").toArrow()
        embeddings = as_matrix(vocab["embedding"].combine_chunks(), self._width)
        return vocab_df.sparkSession.sparkContext.broadcast(
            index_words(vocab["token"].to_pylist(), embeddings)
        )

    def _probabilities(
        self, broadcast_vocab: Broadcast, input_col: str, *rare_embedding_cols: Column
    ) -> Column:
        """Build the class probability column.

        The optional ``rare_embedding_cols`` hold the embeddings of each text's known tokens missing from ``broadcast_vocab``.
        """
        hidden = self.hidden
        output = self.output
        embedding_dim = self._width

        @arrow_udf("array<double>")
        def class_probabilities(
            texts: pa.Array, *rare_embeddings: pa.Array
        ) -> pa.Array:
            word_ids, embeddings = broadcast_vocab.value
            pooled = mean_embedding(
                embeddings, to_padded_ids(pc.split_pattern(texts, " "), word_ids)
            )
            for embedding_lists in rare_embeddings:
                # Rare tokens were pooled as UNKNOWN, so correct the mean with their actual embeddings.
                correction = as_matrix(
                    embedding_lists.flatten(), embedding_dim
                ) - embeddings[UNKNOWN_ID].astype(np.float64)
                np.add.at(
                    pooled,
                    pc.list_parent_indices(embedding_lists).to_numpy(),
                    correction / SEQUENCE_LENGTH,
                )
            return as_lists(classify(pooled, hidden, output))

        # Spark passes a single string to the UDF much faster than an array of tokens.
        return class_probabilities(
            substring_index(input_col, " ", SEQUENCE_LENGTH), *rare_embedding_cols
        )

    def _probabilities_by_join(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add class probabilities, broadcasting the most frequent tokens in ``df`` so only rare embeddings are shuffled."""
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        tokens_df = indexed_df.select(
            "_row", explode(truncated_tokens(input_col)).alias("token")
        )
        token_counts_df = stored(
            tokens_df.groupBy("token")
            .count()
            .join(self.words.hint("merge"), "token", "left")
        )
        is_common = col("count") > self._highest_rare_count(token_counts_df)
        is_known = col("embedding").isNotNull()
        is_reserved = col("token").isin(PADDING, UNKNOWN)
        common_vocab_df = token_counts_df.filter(
            is_common & is_known & ~is_reserved
        ).drop("count")
        broadcast_vocab = self._share(
            common_vocab_df.unionByName(self.words.filter(is_reserved))
        )
        rare_vocab_df = token_counts_df.filter(~is_common & is_known & ~is_reserved)
        if rare_vocab_df.isEmpty():
            return indexed_df.withColumn(
                output_col, self._probabilities(broadcast_vocab, input_col)
            ).drop("_row")

        rare_tokens_df = tokens_df.join(
            broadcast(token_counts_df.filter(is_common).select("token")),
            "token",
            "left_anti",
        )
        embedding_list = sort_array(collect_list("embedding")).alias("_rare")
        rare_embeddings_df = (
            rare_tokens_df.join(rare_vocab_df.hint("merge"), "token")
            .groupBy("_row")
            .agg(embedding_list)
        )
        joined_df = indexed_df.join(rare_embeddings_df.hint("merge"), "_row", "left")
        return joined_df.withColumn(
            output_col, self._probabilities(broadcast_vocab, input_col, col("_rare"))
        ).drop("_row", "_rare")

    def _highest_rare_count(self, token_counts_df: DataFrame) -> int:
        """Return the frequency threshold above which tokens are broadcast.

        Tokens with a higher ``count`` either fit the broadcast budget or are among the few hot keys that could skew a join.
        """
        remaining_bytes = get_broadcast_threshold(token_counts_df.sparkSession)
        total_tokens = 0
        entry_bytes = (
            _TOKEN_BYTES
            + octet_length("token")
            + nvl2("embedding", lit(8 * self._width), lit(0))
        )
        for count, n_tokens, n_bytes in sorted(
            token_counts_df.groupBy("count")
            .agg(F.count("*"), F.sum(entry_bytes))
            .collect(),
            reverse=True,
        ):
            remaining_bytes = remaining_bytes - n_bytes
            total_tokens = total_tokens + n_tokens
            if remaining_bytes < 0 and total_tokens > HOT_KEYS:
                return count
        return 0
