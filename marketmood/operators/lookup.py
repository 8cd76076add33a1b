"""Lookup joins and token mapping against tables of unknown size.

A lookup table's size is estimated before it is broadcast. If it exceeds ``spark.marketmood.broadcastBytes``, the
join falls back to an equivalent skew join that broadcasts the hot keys and shuffles the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from marketmood.schemas import quote_identifier, build_schema
from marketmood.workspace import prevent_filter_pushdown, materialize

BROADCAST_BYTES_KEY = "spark.marketmood.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Number of most frequent keys treated as hot. Any other key accounts for less than 1/10,000 of the rows.
HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 100
_SLOT_BYTES = 8
_MAX_LITERAL_TOKENS = 2_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the library's maximum size for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size as a hash map. Returns 0 only for an empty table."""
    sizes = (
        _variable_length_bytes(table[quote_identifier(field.name)], field.dataType)
        for field in table.schema
    )
    [(total_bytes,)] = table.select(
        F.sum(sum(sizes, lit(_ROW_OVERHEAD_BYTES).cast("long")))
    ).collect()
    return total_bytes or 0


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed-width slot."""
    if isinstance(kind, (StringType, BinaryType)):
        size = octet_length(value)
    elif isinstance(kind, StructType):
        size = sum(
            (
                _SLOT_BYTES + _variable_length_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    elif isinstance(kind, MapType):
        size = _variable_length_bytes(
            map_entries(value),
            ArrayType(build_schema(key=kind.keyType, value=kind.valueType)),
        )
    elif isinstance(kind, ArrayType):
        size = _SLOT_BYTES * array_size(value).cast("long")
        if not isinstance(kind.elementType, NumericType):
            size = aggregate(
                value,
                size,
                lambda acc, x: acc + _variable_length_bytes(x, kind.elementType),
            )
    else:
        return lit(0)
    return coalesce(size, lit(0))


def fits_in_broadcast(table: DataFrame, measured: int | None = None) -> bool:
    """Check whether a table is within the broadcast threshold. Pass ``measured`` (bytes) to reuse a size estimate."""
    return (
        estimate_size_bytes(table) if measured is None else measured
    ) <= get_broadcast_threshold(table.sparkSession)


def join_lookup(
    fact_df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    measured: int | None = None,
) -> DataFrame:
    """Inner, left, semi or anti join a possibly skewed ``fact_df`` to a ``table`` of any size with unique keys."""
    if fits_in_broadcast(table, measured):
        return fact_df.join(broadcast(table), key, how)
    return _skew_join(fact_df, table, key, how)


def _skew_join(fact_df: DataFrame, table: DataFrame, key: str, how: str) -> DataFrame:
    top_key_counts = (
        fact_df.groupBy(col(key).alias("_hot"))
        .count()
        .orderBy(desc("count"))
        .limit(HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_key_counts.select("_hot")))
    is_hot = col(key).eqNullSafe(col("_hot"))
    hot_entries = broadcast(table.join(hot_keys, is_hot, "left_semi"))
    broadcast_joined = fact_df.join(hot_keys, is_hot, "left_semi").join(
        hot_entries, key, how
    )
    shuffle_joined = fact_df.join(hot_keys, is_hot, "left_anti").join(
        table.hint("merge"), key, how
    )
    return broadcast_joined.unionByName(shuffle_joined)


def join_each_token(
    rows: DataFrame, tokens: Column, table: DataFrame, value: Column, target: str
) -> DataFrame:
    """Left-join each token of an array to ``table`` and collect the non-null ``value``s, in order, into ``target``."""
    indexed = materialize(
        rows.select(
            "*", tokens.alias("_tokens"), monotonically_increasing_id().alias("_row")
        )
    )
    exploded = indexed.select("_row", posexplode("_tokens").alias("_position", "token"))
    indexed_value = when(value.isNotNull(), struct("_position", value.alias("value")))
    values_by_row = (
        _skew_join(exploded, table, "token", "left")
        .groupBy("_row")
        .agg(sort_array(collect_list(indexed_value))["value"].alias("_values"))
    )
    joined = indexed.join(values_by_row.hint("merge"), "_row", "left")
    return joined.withColumn(target, coalesce("_values", array())).drop(
        "_row", "_tokens", "_values"
    )


def flatten_tokens(token_lists: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Dictionary-encode a batch of token lists. Returns the distinct tokens, dictionary indices and list offsets."""
    tokens = token_lists.flatten().dictionary_encode()
    offsets = np.concatenate(
        [[0], np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())]
    )
    return tokens.dictionary.to_pylist(), tokens.indices.to_numpy(), offsets


def _map_token_batch(
    token_lists: pa.Array, entries: pa.Table, default: int | str | None
) -> pa.Array:
    """Apply a :class:`TokenMap` to a batch. Only the batch's distinct tokens are hashed; the entries are scanned."""
    tokens = token_lists.flatten().dictionary_encode()
    match_indices = pc.index_in(entries["token"], tokens.dictionary)
    matched = entries["value"].filter(match_indices.is_valid())
    fallbacks = (
        tokens.dictionary
        if default is None
        else pa.repeat(default, len(tokens.dictionary))
    )
    value_indices = np.arange(len(fallbacks))
    value_indices[match_indices.drop_null().to_numpy()] = len(fallbacks) + np.arange(
        len(matched)
    )
    values = pa.concat_arrays([fallbacks.cast(matched.type), *matched.chunks]).take(
        value_indices
    )

    token_indices = tokens.indices.to_numpy()
    valid_positions = np.flatnonzero(
        values.is_valid().to_numpy(zero_copy_only=False)[token_indices]
    )
    offsets = np.searchsorted(
        valid_positions,
        np.r_[0, np.cumsum(token_lists.value_lengths().fill_null(0).to_numpy())],
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(token_indices[valid_positions])
    )


class TokenMap:
    """Maps arrays of tokens through a lookup table of unique ``token``s and their ``value``s.

    A null value removes the token. Spark's map literals are searched linearly and exploding the arrays shuffles
    every text, so a table within the threshold is broadcast and applied one Arrow batch at a time. It stays in Arrow
    format because every Python worker holds a copy and a dict would be ten times as large. A small table that only
    removes tokens, such as a stop word list, becomes a set literal and needs no Python UDF.
    """

    def __init__(self, entries: DataFrame) -> None:
        self._entries = materialize(entries.select("token", "value"))
        self._shared = self._only_removed = None
        if fits_in_broadcast(self._entries):
            arrow_table = self._entries.toArrow().combine_chunks()
            if len(arrow_table) <= _MAX_LITERAL_TOKENS and arrow_table[
                "value"
            ].null_count == len(arrow_table):
                self._only_removed = arrow_table["token"].drop_null().to_pylist()
            self._shared = entries.sparkSession.sparkContext.broadcast(arrow_table)

    @classmethod
    def removing(cls, words: DataFrame) -> TokenMap:
        """Create a map that removes the tokens in a single-column DataFrame."""
        return cls(
            words.toDF("token")
            .distinct()
            .selectExpr("token", "CAST(NULL AS STRING) AS value")
        )

    def apply(
        self,
        rows: DataFrame,
        tokens: Column,
        target: str,
        default: int | str | None = None,
    ) -> DataFrame:
        """Map ``tokens`` into ``target``. Unmatched tokens become ``default``, or are unchanged if it is None."""
        if self._only_removed is not None and default is None:
            filtered_tokens = F.filter(
                coalesce(tokens, array()), lambda token: ~token.isin(self._only_removed)
            )
            return prevent_filter_pushdown(rows.withColumn(target, filtered_tokens))
        if self._shared is None:
            fallback = col("token") if default is None else lit(default)
            value = when(col("_listed"), col("value")).otherwise(fallback)
            return join_each_token(
                rows,
                tokens,
                self._entries.withColumn("_listed", lit(True)),
                value,
                target,
            )

        entries_bc = self._shared

        @arrow_udf(ArrayType(self._entries.schema["value"].dataType))
        def map_tokens(token_lists: pa.Array) -> pa.Array:
            return _map_token_batch(token_lists, entries_bc.value, default)

        # Mark the UDF nondeterministic; otherwise a downstream filter is pushed below it and tokenizes each text twice.
        return rows.withColumn(target, map_tokens.asNondeterministic()(tokens))

    def apply_joined(self, rows: DataFrame, tokens: Column, target: str) -> DataFrame:
        """Like :meth:`apply`, but produce a space-delimited string. No token may be empty or contain a space.

        Each text is passed to and from Python as one string, which Spark serializes much faster than an array.
        """
        entries_bc = self._shared
        if entries_bc is None or self._only_removed is not None:
            return self.apply(rows, tokens, target).withColumn(
                target, array_join(target, " ")
            )

        @arrow_udf("string")
        def map_tokens(texts: pa.Array) -> pa.Array:
            token_lists = pc.split_pattern(
                pc.if_else(pc.equal(texts, ""), None, texts), " "
            )
            return pc.binary_join(
                _map_token_batch(token_lists, entries_bc.value, None),
                pa.scalar(" ", entries_bc.value["value"].type),
            )

        return rows.withColumn(
            target, map_tokens.asNondeterministic()(array_join(tokens, " "))
        )
