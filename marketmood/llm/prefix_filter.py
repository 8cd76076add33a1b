"""Candidate pruning for set similarity joins with exact size, prefix and positional filters (Xiao et al. 2008).

With a group's shingles sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting
at their first shared shingle. Each position therefore gives an upper bound on the size of a matching set. For the
smaller set of a matching pair, that bound must be at least its own size. Pages that share a template but too little
other content fail this check on every template shingle, so they never become candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import dense_rank, desc, explode, expr, size, xxhash64

from marketmood.llm.frames import stored
from marketmood.operators.lookup import join_lookup


def find_candidate_links(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges from ``doc_id`` to a smaller ``parent`` that connect all pairs that may reach ``percent`` similarity.

    ``sets`` is a materialized table of ``group``, ``doc_id``, ``label`` and distinct ``shingles``. Only pairs in the
    same group with different labels need to be connected. All sets that pass the filters on a shingle are linked to
    the smallest one, which avoids enumerating pairs.
    """
    hashed_sets = sets.select(
        "*",
        xxhash64("shingles").alias("content"),
        size("shingles").cast("long").alias("size"),
    )
    postings = hashed_sets.withColumn("shingles", explode("shingles")).withColumn(
        "key", xxhash64("group", "shingles")
    )
    postings = postings.select("key", "doc_id", "content", "label", "size")
    shared_key_counts = stored(postings.groupBy("key").count().filter("count > 1"))

    frequency_window = Window.partitionBy("doc_id", "content").orderBy(
        desc("count"), "key"
    )
    prefixes = stored(
        join_lookup(postings, shared_key_counts, "key")
        .withColumn("left", dense_rank().over(frequency_window).cast("long"))
        .filter(f"100 * left >= {percent} * size")
        .selectExpr(
            "key",
            "doc_id",
            "label",
            "size",
            f"left * {100 + percent} DIV {percent} - size AS largest_partner",
        )
    )
    hub_expr = expr(
        "min(IF(largest_partner >= size, struct(size, doc_id), NULL)) AS hub"
    )
    hubs = prefixes.groupBy("key").agg(
        hub_expr, expr("min(label) < max(label) AS is_mixed")
    )
    hub_pairs = join_lookup(
        prefixes, stored(hubs.filter("is_mixed AND hub IS NOT NULL")), "key"
    )
    candidates = hub_pairs.filter(
        "largest_partner >= hub.size AND doc_id != hub.doc_id"
    )
    return candidates.selectExpr(
        "greatest(doc_id, hub.doc_id) AS doc_id", "least(doc_id, hub.doc_id) AS parent"
    ).distinct()
