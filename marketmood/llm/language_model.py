"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimate of each order. The
weights depend on a *bucket*, defined by the length of the longest context seen in training and the log2 bin of its
count. They are fitted by expectation-maximization (EM) on leave-one-out counts: each training document is predicted
from all the others. Counts cover the whole corpus without pruning and are never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
)

from marketmood.llm.count_exchange import (
    GroupedHashes,
    pack,
    pack_keys,
    compute_global_counts,
    unpack,
    unpack_all,
    unpack_keys,
)
from marketmood.llm.frames import (
    map_text_batches,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    stored,
)
from marketmood.llm.words import GOLDEN_RATIO_64, WordSpans, mix64

MAX_ORDER = 5

_START, _END = mix64(np.array([1, 2], np.uint64))
_BUCKETS_PER_ORDER = 64
# For weight fitting, each event's estimates are divided by their maximum and quantized to this many 0.5 log2 steps.
_QUANTIZATION_LEVELS = 40
_MAX_EM_STEPS = 500
_EM_TOLERANCE = 1e-6


class _CorpusStats(NamedTuple):
    """Model order, training token count and vocabulary size."""

    order: int
    tokens: int
    vocabulary: int


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    block_bytes: int = 4 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Tokens are the ASCII-lowercased words plus one end token. Each input row produces one row with ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under add-half unigrams), ``score`` (log10 probability under the model) and ``perplexity``.

    Null text is treated as empty and has only the end token. Null or duplicate ids pass through, duplicate rows are
    counted each time, and other columns are ignored. With no training text, every token maps to the unknown token and
    both scores are 0. N-grams are identified by 64-bit hashes. ``block_bytes`` and ``fan_out`` only affect performance.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    id_type = documents.select("doc_id").dtypes[0][1]
    texts = documents.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    schema = f"doc_id array<{id_type}>, held_out array<boolean>, lengths array<long>, words binary, tokens binary"
    blocks = map_text_batches(texts, _encode_block, schema, block_bytes)
    blocks = stored(blocks.withColumn("block", monotonically_increasing_id()))

    n_blocks, joined = blocks.count(), blocks
    for length in range(1, order + 1):
        local_counts = _map_blocks(
            blocks,
            partial(_count_ngrams, length),
            "block long, keys binary, counts binary",
        )
        totals = stored(compute_global_counts(local_counts, n_blocks, fan_out))
        joined = joined.join(
            totals.select("block", col("totals").alias(f"totals_{length}")).hint(
                "merge"
            ),
            "block",
        )
        if length == 1:
            corpus = _compute_corpus_stats(order, blocks, totals)
    joined = stored(joined)

    score_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    score_fn = partial(_score_block, corpus, _fit_bucket_weights(joined, corpus))
    scored = _map_blocks(
        joined, score_fn, f"doc_id {id_type}, held_out boolean, {score_schema}"
    )
    return scored.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Encode a batch of documents as one row, wrapping each document's words in start and end tokens."""
    words = WordSpans.of(pc.ascii_lower(batch["text"]))
    lengths = words.counts + 2
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(offsets[-1], _END)
    tokens[offsets[:-1]] = _START
    tokens[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes()
    vocab = GroupedHashes(tokens)
    doc_columns = {
        "doc_id": batch["doc_id"],
        "held_out": batch["held_out"],
        "lengths": lengths,
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(batch)], values)
        for name, values in doc_columns.items()
    }
    return pa.record_batch(
        {
            **list_columns,
            "words": [pack_keys(vocab.keys)],
            "tokens": [pack(vocab.places)],
        }
    )


class _DocumentBlock:
    """A block of documents decoded from a single row."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.row = row
        self.lengths = row["lengths"].values.to_numpy()
        self.firsts = lengths_to_offsets(self.lengths)[:-1]
        self.in_training = np.repeat(
            ~row["held_out"].values.to_numpy(zero_copy_only=False), self.lengths
        )
        self._tokens = unpack_keys(row["words"].as_py())[unpack(row["tokens"].as_py())]

    def predicted(self) -> np.ndarray:
        """Return the positions of all tokens except start tokens."""
        return concat_ranges(self.firsts + 1, self.lengths - 1)

    def grams(self, length: int) -> GroupedHashes:
        """Hash the n-gram ending at each position. N-grams never cross document boundaries."""
        keys = self._tokens
        for _ in range(length - 1):
            keys = mix64(np.roll(keys, 1) * GOLDEN_RATIO_64 + self._tokens)
            keys[self.firsts] = _START
        return GroupedHashes(keys)

    def counts(self, length: int, deleted: bool = False) -> np.ndarray:
        """Return the training count of each position's n-gram, excluding its own document if ``deleted``."""
        ngrams = self.grams(length)
        counts = unpack_all(self.row[f"totals_{length}"].as_py())[ngrams.places]
        if deleted:
            doc_indices = np.repeat(
                np.arange(len(self.lengths), dtype=np.int32), self.lengths
            )
            doc_counts = np.diff(
                run_starts(ngrams.places[ngrams.order], doc_indices[ngrams.order]),
                append=len(counts),
            )
            counts[ngrams.order] -= np.repeat(doc_counts, doc_counts)
        return counts


def _map_blocks(
    blocks: DataFrame, block_fn: Callable[[_DocumentBlock], dict], schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(block_fn(_DocumentBlock(row)))

    return blocks.mapInArrow(process_partition, schema)


def _count_ngrams(length: int, block: _DocumentBlock) -> dict:
    ngrams = block.grams(length)
    counts = np.bincount(ngrams.places[block.in_training], minlength=len(ngrams.keys))
    return {
        "block": [block.row["block"].as_py()],
        "keys": [pack_keys(ngrams.keys)],
        "counts": [pack(counts)],
    }


def _compute_corpus_stats(
    order: int, blocks: DataFrame, unigram_totals: DataFrame
) -> _CorpusStats:
    documents = blocks.select(inline(arrays_zip("held_out", "lengths")))
    [(n_tokens,)] = (
        documents.filter("NOT held_out").agg(F.sum(col("lengths") - 1)).collect()
    )
    [(vocab_size_with_start,)] = unigram_totals.agg(F.sum("distinct")).collect()
    return (
        _CorpusStats(order, n_tokens, vocab_size_with_start - 1)
        if n_tokens
        else _CorpusStats(order, 0, 0)
    )


def _estimate_probabilities(
    counts: Iterable[np.ndarray],
    positions: np.ndarray,
    n_tokens: np.ndarray | int,
    corpus: _CorpusStats,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's bucket and its estimates by order, starting with uniform. Unseen contexts yield 0."""
    estimates = np.full((corpus.order + 1, len(positions)), 1 / (corpus.vocabulary + 1))
    buckets = np.zeros(len(positions), np.int64)
    context_counts = n_tokens
    for length, ngram_counts in enumerate(counts, 1):
        estimates[length] = ngram_counts[positions] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            length * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
            buckets,
        )
        context_counts = ngram_counts[positions - 1]
    return buckets, estimates


def _count_held_out_events(corpus: _CorpusStats, block: _DocumentBlock) -> dict:
    """Count training tokens by bucket and quantized leave-one-out estimates, encoded as the digits of ``cell``."""
    positions = block.predicted()
    positions = positions[block.in_training[positions]]
    n_other_tokens = (
        corpus.tokens - np.repeat(block.lengths - 1, block.lengths)[positions]
    )
    counts = (
        block.counts(length, deleted=True) for length in range(1, corpus.order + 1)
    )
    event_keys, estimates = _estimate_probabilities(
        counts, positions, n_other_tokens, corpus
    )
    max_estimate = estimates.max(axis=0)
    for estimate in estimates:
        ratio = np.maximum(
            estimate / max_estimate, 2 ** (-(_QUANTIZATION_LEVELS - 1) / 2)
        )
        event_keys = event_keys * _QUANTIZATION_LEVELS + np.rint(
            -2 * np.log2(ratio)
        ).astype(np.int64)
    event_keys, frequencies = np.unique(event_keys, return_counts=True)
    buckets, cells = np.divmod(event_keys, _QUANTIZATION_LEVELS ** len(estimates))
    return {"bucket": buckets, "cell": cells, "events": frequencies}


def fit_mixture_weights(estimates: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Fit mixture weights with EM. ``estimates`` has one row per component and one column per event.

    Each component gets a pseudocount of 1, so no weight reaches 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_MAX_EM_STEPS):
        expected_counts = 1 + weights * (
            estimates @ (frequencies / (weights @ estimates))
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fit_bucket_weights(blocks: DataFrame, corpus: _CorpusStats) -> np.ndarray:
    """Fit interpolation weights per bucket. Quantization bounds the rows per bucket regardless of corpus size."""

    def fit_bucket(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        bucket = cells["bucket"][0].as_py()
        levels = np.array(
            np.unravel_index(
                cells["cell"].to_numpy(), [_QUANTIZATION_LEVELS] * (corpus.order + 1)
            )
        )
        estimates = 2 ** (-levels[: bucket // _BUCKETS_PER_ORDER + 1] / 2)
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture_weights(estimates, cells["events"].to_numpy())],
            }
        )

    events = _map_blocks(
        blocks,
        partial(_count_held_out_events, corpus),
        "bucket long, cell long, events long",
    )
    cells = events.groupBy("bucket", "cell").agg(F.sum("events").alias("events"))
    fitted = dict(
        cells.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )

    # Empty buckets fall back to the nearest fitted bucket of the same order, or to uniform weights if there is none.
    weights = np.zeros(((corpus.order + 1) * _BUCKETS_PER_ORDER, corpus.order + 1))
    for bucket, row in enumerate(weights):
        length = bucket // _BUCKETS_PER_ORDER
        candidates = [
            (abs(other - bucket), other)
            for other in fitted
            if other // _BUCKETS_PER_ORDER == length
        ]
        row[: length + 1] = (
            fitted[min(candidates)[1]] if candidates else 1 / (length + 1)
        )
    return weights


def _score_block(
    corpus: _CorpusStats, weights: np.ndarray, block: _DocumentBlock
) -> dict:
    positions = block.predicted()
    n_tokens = block.lengths - 1
    counts = [block.counts(length) for length in range(1, corpus.order + 1)]
    buckets, estimates = _estimate_probabilities(
        counts, positions, corpus.tokens, corpus
    )
    interpolated_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, estimates, strict=True)
    )
    unigram_counts = counts[0][positions]
    unigram_probs = (unigram_counts + 0.5) / (
        corpus.tokens + 0.5 * (corpus.vocabulary + 1)
    )
    doc_starts = lengths_to_offsets(n_tokens)[:-1]
    return {
        "doc_id": block.row["doc_id"].values,
        "held_out": block.row["held_out"].values,
        "n_tokens": n_tokens,
        "n_known": np.add.reduceat(unigram_counts > 0, doc_starts, dtype=np.int64),
        "train_tokens": np.full(len(n_tokens), corpus.tokens),
        "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
        "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
    }
