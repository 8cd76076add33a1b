"""Near-duplicate document detection with MinHash LSH and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham 2014) flips one bit for each MinHash sample. Shared samples cancel when two
sketches are XORed, so the remaining bits estimate the number of differences, most precisely when there are few.
Documents with identical shingle sets are deduplicated first. LSH banding then generates candidates, the sketches
filter them, and only the remaining clusters are joined to their texts to verify exact Jaccard similarity. Large
clusters of similar but non-matching documents are split by exact prefix filtering to avoid all-pairs comparison.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, first, greatest, least, lit

from marketmood.llm.frames import (
    map_text_batches,
    lengths_to_offsets,
    stored,
    text_slices,
)
from marketmood.llm.linking import PairPredicate, connect_within_groups
from marketmood.llm.prefix_filter import find_candidate_links
from marketmood.llm.words import GOLDEN_RATIO_64, WordSpans, mix64, window_hashes

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
)
_SKETCH_DEVIATIONS = 5


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, LSH misses 2 in 100,000 pairs exactly at the threshold, and 1 in 10 million at 80 percent
    similarity; a lower ``percent`` needs narrower bands. The three block sizes limit how much one task compares at a
    time and do not affect recall.
    """

    shingle_words: int = 5
    percent: int = 75
    samples: int = 256
    bands: int = 40
    band_width: int = 5
    sketch_bits: int = 1024
    block_sketches: int = 1024
    block_texts: int = 128
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.bands * self.band_width > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "The bands must fit into the samples, and sketch_bits must be a multiple of 64."
            )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair: five standard deviations below the threshold."""
        similarity = self.percent / 100
        bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - similarity)
        sketch_variance = (
            bits / 4 * math.expm1(4 * expected_flips / bits) - expected_flips
        ) / (2 * self.samples) ** 2
        return similarity - _SKETCH_DEVIATIONS * math.sqrt(
            similarity * (1 - similarity) / self.samples + sketch_variance
        )


def group_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept``.

    Each document is represented by its distinct word shingles, with A-Z lower-cased; a text shorter than a shingle
    yields one shingle. Groups are the connected components of pairs with Jaccard similarity of at least ``percent``.

    Null texts and texts without words have no shingles and never match. Rows with a null ``doc_id`` are dropped.
    Rows with the same ``doc_id`` are one document, which can match on any of its texts and reports the largest
    shingle count. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    signatures = stored(
        map_text_batches(
            texts, partial(_compute_signatures, settings), _SIGNATURE_SCHEMA
        )
    )
    signature_aggs = (
        first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    unique_sets = stored(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *signature_aggs)
    )

    size = col("n_shingles").alias("size")
    load = lit(1 / settings.block_sketches).alias("load")
    buckets = unique_sets.select(explode("bands").alias("group"), "doc_id", size, load)
    buckets = stored(
        buckets.join(
            stored(
                buckets.groupBy("group").count().filter("count > 1").select("group")
            ),
            "group",
        )
    )
    clusters = connect_within_groups(
        buckets,
        unique_sets.select("doc_id", "sketch"),
        partial(_make_sketch_predicate, settings),
    )

    candidate_docs = stored(
        clusters.join(unique_sets.drop("bands"), "doc_id").join(texts, "doc_id")
    )
    load = greatest(
        lit(1 / settings.block_texts),
        least(lit(1), col("n_shingles") / settings.block_shingles),
    )
    members = candidate_docs.select(
        col("parent").alias("group"), "doc_id", size, load.alias("load")
    )
    candidate_docs = candidate_docs.select("doc_id", "sketch", "text")
    prefix_filter = partial(_apply_prefix_filter, settings, candidate_docs)
    verified_links = connect_within_groups(
        members,
        candidate_docs,
        partial(_make_jaccard_predicate, settings),
        prefix_filter,
    )

    components = unique_sets.join(verified_links, "doc_id", "left").select(
        "digest", coalesce("parent", "doc_id").alias("smallest")
    )
    return (
        signatures.join(components, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("smallest", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row per group found by ``group_near_duplicates``, choosing the smallest ``doc_id``."""
    canonical_ids = (
        group_near_duplicates(documents, settings).filter("kept").select("doc_id")
    )
    return documents.join(
        canonical_ids, documents["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordSpans.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist(), strict=False):
        if count < width:
            sets.append(window_hashes(hashes[start : start + count], width)[:1])
        else:
            sorted_hashes = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return sets


def minhash_samples(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute ``n_permutations`` MinHash values per set, each hashed together with its permutation index."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    offsets = lengths_to_offsets(sizes[sizes > 0])[:-1]
    seeds = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    minima = np.zeros((len(sets), n_permutations), np.uint64)
    minima[sizes > 0] = np.transpose(
        [
            np.minimum.reduceat(values * multiplier, offsets)
            for multiplier in seeds.astype(np.uint32) | 1
        ]
    )
    return mix64(minima ^ seeds)


def odd_sketches(samples: np.ndarray, bits: int) -> np.ndarray:
    """Build an odd sketch for each row of samples: a bitmap of the parity of the sample count at each position."""
    parities = np.zeros((len(samples), bits), bool)
    rows = np.arange(len(samples))
    for positions in (samples % bits).astype(np.intp).T:
        parities[rows, positions] ^= True
    return np.packbits(parities, axis=1).view(np.uint64)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, n_samples: int
) -> np.ndarray:
    """Estimate Jaccard similarity from pairs of odd sketches."""
    bits = 64 * left.shape[-1]
    parity_bias = np.maximum(
        1 - 2 * np.bitwise_count(left ^ right).sum(axis=-1) / bits, 1 / bits
    )
    return np.maximum(1 + bits * np.log(parity_bias) / (4 * n_samples), 0)


def _compute_signatures(
    settings: NearDedupSettings, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], settings.shingle_words)
    samples = minhash_samples(sets, settings.samples)
    bands = samples[:, : settings.bands * settings.band_width].reshape(
        len(sets), settings.bands, -1
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "bands": _to_list_array(bands.sum(axis=2)),
            "sketch": _to_list_array(odd_sketches(samples, settings.sketch_bits)),
        }
    )


def _apply_prefix_filter(
    settings: NearDedupSettings, candidate_docs: DataFrame, members: DataFrame
) -> DataFrame:
    def with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], settings.shingle_words)
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, sets))),
            np.concatenate(sets).view(np.int64),
        )
        return batch.drop_columns("text").append_column("shingles", shingles)

    texts = members.join(candidate_docs, "doc_id").select(
        "group", "doc_id", "label", "text"
    )
    sets = map_text_batches(
        texts,
        with_shingles,
        "group long, doc_id long, label long, shingles array<long>",
    )
    return find_candidate_links(stored(sets), settings.percent)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.view(np.int64).ravel()
    )


def _make_sketch_predicate(
    settings: NearDedupSettings, batch: pa.RecordBatch
) -> PairPredicate:
    sketches = (
        batch["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(batch), -1)
    )
    min_similarity = settings.least_estimate
    return (
        lambda left, right: estimate_similarity(
            sketches[left], sketches[right], settings.samples
        )
        >= min_similarity
    )


def _make_jaccard_predicate(
    settings: NearDedupSettings, batch: pa.RecordBatch
) -> PairPredicate:
    texts = batch["text"]
    sketch_predicate = _make_sketch_predicate(settings, batch)
    sets = [
        shingles
        for chunk in text_slices(texts)
        for shingles in shingle_sets(texts[chunk], settings.shingle_words)
    ]

    def meets_threshold(left_set: np.ndarray, right_set: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            right_set.take(right_set.searchsorted(left_set), mode="clip") == left_set
        )
        return 100 * overlap >= settings.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = sketch_predicate(left, right)
        pairs = zip(left[is_match].tolist(), right[is_match].tolist(), strict=True)
        is_match[is_match] = [meets_threshold(sets[i], sets[j]) for i, j in pairs]
        return is_match

    return verify_pairs
