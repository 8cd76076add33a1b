"""Group rare spelling variants under a much more frequent word at edit distance 1.

Neighbours are the word pairs accepted by composing the minimised vocabulary acceptor, a one-edit transducer and the
acceptor again. No task needs the full acceptor, because both words share the prefix before the edit and the suffix
after it. The work is therefore partitioned by initial state: the state reached by a prefix among words with the same
suffix and length, with the edit somewhere in between. Each word is initially assigned to partitions for an edit in its
first and second half. Oversized partitions are bisected again, down to a single character if necessary.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    struct,
    substr,
    translate,
    when,
    xxhash64,
)

from marketmood.llm.acceptor import Acceptor
from marketmood.llm.frames import (
    broadcast_if_small,
    map_group_batches,
    run_starts,
    stored,
)
from marketmood.operators.lookup import TokenMap

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 7
PARTITION_WORDS = 100_000

_PARTITION_KEY = ["partition_hash", "partition_check"]
_BATCH_WORDS = 30_000
_MATCH_SCHEMA = "word string, n long, n_near long, form string, form_n long"


def extract_word_occurrences(
    documents: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lower-cased.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}+"), 0)
    word = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", word
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    ratio: int = 10,
    partition_words: int = PARTITION_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the occurrence count, and ``n_near`` counts qualifying words that differ by one inserted, deleted or
    substituted code point. The most frequent neighbour (ties broken by ascending code-point order) becomes ``form`` if
    its count ``form_n`` is at least ``ratio * n``; otherwise both are null. ``root`` is the end of the ``form`` chain,
    which may be the word itself. Null words and other columns are ignored. Empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could lead in a circle."
        )
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = stored(counts.filter(col("n") >= min_count))

    # The common suffix is the same chain of states for every word, so it can be truncated to its first character.
    infix = expr(
        "substr(word, low + 1, length(word) - low - greatest(size - high - 1, 0)) AS unshared"
    )
    entries = _partition_vocabulary(vocabulary, partition_words).select(
        *_PARTITION_KEY,
        "word",
        "n",
        infix,
        expr("high - low AS width"),
        expr("length(word) = size AS is_full"),
    )
    match_batch = partial(_match_variants, ratio)
    matches = map_group_batches(
        entries.repartition(*_PARTITION_KEY),
        _PARTITION_KEY,
        match_batch,
        _MATCH_SCHEMA,
        _BATCH_WORDS,
    )

    best = F.min(
        when(col("form").isNotNull(), struct(-col("form_n"), "form", "form_n"))
    ).alias("best")
    words = matches.unionByName(
        vocabulary.withColumn("n_near", lit(0)), allowMissingColumns=True
    )
    best_matches = words.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best)
    with_roots = _resolve_roots(
        stored(best_matches.select("word", "n", "n_near", "best.form", "best.form_n"))
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def normalize_spellings(
    documents: DataFrame,
    groups: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Replace each variant in ``text`` with its ``root`` from :func:`group_spellings`, leaving other text unchanged.

    Lower-case, capitalised and upper-case variants are replaced in matching case; other mixed-case words are skipped.
    Null and empty texts, duplicate rows and all other columns are preserved. Empty input returns no rows. A correctly
    spelled rare word can still be classed as a variant, so filter ``groups`` against a dictionary first if available.
    """
    word = col("word")
    token = col("token")
    root = col("root")
    ascii_upper = partial(
        translate, matching=string.ascii_lowercase, replace=string.ascii_uppercase
    )
    case_variants = explode(
        array_distinct(array(word, _capitalize(word, ascii_upper), ascii_upper(word)))
    )
    replacement = when(token == F.upper(token), F.upper(root)).when(
        token == _capitalize(token), _capitalize(root)
    )
    entries = groups.filter(word != root).select(root, case_variants.alias("token"))
    corrections = TokenMap(entries.withColumn("value", replacement.otherwise(root)))

    token_pattern = f"(?s){letter_pattern}{{{min_length},}}+|(?:(?!{letter_pattern}{{{min_length}}}).)++"
    rows = documents.select(struct("*").alias("row"))
    corrected = corrections.apply(
        rows, regexp_extract_all("row.text", lit(token_pattern), 0), "parts"
    )
    text = when(col("row.text").isNotNull(), array_join("parts", ""))
    return corrected.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _capitalize(word: Column, upper: Callable[[Column], Column] = F.upper) -> Column:
    return concat(upper(F.left(word, lit(1))), substr(word, lit(2)))


def _partition_vocabulary(vocabulary: DataFrame, max_words: int) -> DataFrame:
    """Assign each word to its partitions, bisecting any that exceed ``max_words``.

    A partition covers the pairs that diverge between ``low`` and ``high`` and whose longer word has length ``size``.
    """
    sizes = explode(array(length("word"), length("word") + 1))
    entries = vocabulary.withColumn("size", sizes).selectExpr(
        "*", "0 AS low", "size AS high"
    )
    finalized = []
    while True:
        entries = _bisect_partitions(entries)
        counts = entries.filter("high - low > 1").groupBy(*_PARTITION_KEY).count()
        skewed_keys = stored(counts.filter(col("count") > max_words).drop("count"))
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        skewed_keys = broadcast_if_small(skewed_keys)
        finalized.append(entries.join(skewed_keys, _PARTITION_KEY, "left_anti"))
        entries = stored(entries.join(skewed_keys, _PARTITION_KEY, "left_semi"))


def _bisect_partitions(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(low + high, 1)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    key_cols = "size", F.left("word", "low"), F.right("word", col("size") - col("high"))
    keys = {
        name: hash_fn(*key_cols)
        for name, hash_fn in zip(_PARTITION_KEY, (xxhash64, F.hash), strict=True)
    }
    return halves.filter("low < high").withColumns(keys)


def _match_variants(ratio: int, entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's one-edit neighbour count and best match, given a batch of complete partitions."""
    starts = run_starts(*(entries[key].to_numpy() for key in _PARTITION_KEY))
    sizes = np.diff(starts, append=len(entries))
    entries = entries.append_column("list", pa.array(np.repeat(starts, sizes))).filter(
        np.repeat(sizes > 1, sizes)
    )
    entries = entries.sort_by([("list", "ascending"), ("unshared", "ascending")])
    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)

    n_near = np.zeros(len(entries), np.int64)
    best_ranks = ranks.copy()
    if len(entries):
        acceptor = Acceptor(entries["unshared"], entries["list"].to_numpy())
        is_full_length = entries["is_full"].to_numpy(zero_copy_only=False)
        in_range = (
            acceptor.prefixes.lengths
            < entries["width"].to_numpy()[acceptor.prefixes.first_words]
        )
        for left, right in acceptor.one_edit_pairs(in_range):
            # Skip pairs of two shorter words; they are matched in the partitions for their own length.
            pairs = np.stack([left, right])[:, is_full_length[left]]
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(best_ranks, pairs.ravel(), ranks[pairs[::-1].ravel()])

    words = entries["word"]
    counts = entries["n"].to_numpy()
    best_idx = frequency_order[best_ranks]
    form_idx = pa.array(best_idx, mask=counts[best_idx] < ratio * counts)
    match_cols = {
        "n_near": n_near,
        "form": words.take(form_idx),
        "form_n": entries["n"].take(form_idx),
    }
    return pa.record_batch({"word": words, "n": counts, **match_cols}).filter(
        n_near > 0
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve each ``form`` chain to its root. Counts grow geometrically along a chain, so chains are short."""
    edges = words.filter("form IS NOT NULL").selectExpr("word AS form", "form AS root")
    roots = stored(edges.join(words.select("form").distinct(), "form", "left_semi"))
    parents = roots.toDF("root", "further")
    while (
        not (with_parents := stored(roots.join(parents, "root", "left")))
        .filter("further IS NOT NULL")
        .isEmpty()
    ):
        roots = with_parents.selectExpr("form", "coalesce(further, root) AS root")
    # Coalesce the join key to avoid skew: most words have a null form and would all be shuffled to one task.
    joined = words.withColumn("start", coalesce("form", "word")).join(
        roots.toDF("start", "root"), "start", "left"
    )
    return joined.withColumn("root", coalesce("root", "start"))
