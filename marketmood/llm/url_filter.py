"""Match URLs against allow and block rules, indexed by a sorted array of 64-bit digests.

Executors hash the rules with xxHash and write one sorted Arrow file per digest range. Each executor downloads the
files to local disk once and its workers memory-map them, so large rule lists stay off the heap. Each URL is expanded
into a few candidate rule strings, whose digests are looked up by vectorised binary search. Every hit is verified
against the stored string, so hash collisions cannot affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from marketmood.llm.frames import (
    columns_except,
    run_starts,
    stored,
    struct_of,
    write_binary_files,
)
from marketmood.workspace import prevent_filter_pushdown, make_unique_path

RULES_PER_FILE = 1_000_000

_ARROW_MAGIC = b"ARROW1"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    digest: Callable[[Column], Column] = xxhash64,
    file_rules: int = RULES_PER_FILE,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest match takes precedence, with ties broken by host length.
    Conflicting verdicts for a rule resolve to block. If nothing matches, ``rule`` is null and the verdict is ``default``.

    Host matching is ASCII case-insensitive. A null URL, or one without ``://``, has an empty host and path. Rules
    without a host or verdict are ignored, and a null rule path matches every path. The new columns replace any with the
    same names. Empty input returns an empty DataFrame. Each task sorts and writes about ``file_rules`` rules.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    deduplicated_rules_df = stored(
        rules_df.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(concat(host, path).alias("token"))
        .agg(
            F.max("verdict").alias("verdict"),
            F.max(size(split(host, r"\."))).alias("labels"),
            F.max(F.length(path)).alias("path_length"),
        )
    )
    [(rule_count, max_labels, path_lengths)] = deduplicated_rules_df.agg(
        F.count("*"), F.max("labels"), collect_set("path_length")
    ).collect()
    hashed_rules_df = deduplicated_rules_df.select(
        digest(col("token")).alias("digest"), "token", "verdict"
    )
    file_names = (
        _distribute_rule_files(hashed_rules_df, math.ceil(rule_count / file_rules))
        if rule_count
        else []
    )

    url = coalesce("url", lit(""))
    page_struct = struct(
        *columns_except(pages_df, ("host", "path", "rule", "verdict"))
    ).alias("page")
    url_parts = _ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias(
        "host"
    ), regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path")
    parsed_df = prevent_filter_pushdown(pages_df.select(page_struct, *url_parts))
    candidates = _candidate_rules(max_labels or 1, path_lengths or [0])
    lookup_udf = arrow_udf(
        lambda candidate_lists: _find_first_matching_rule(file_names, candidate_lists),
        "token string, verdict string",
    )
    hashed_candidates = transform(
        candidates,
        lambda rule: struct(digest(rule).alias("digest"), rule.alias("token")),
    )
    lookup_results_df = prevent_filter_pushdown(
        parsed_df.withColumn("keyed", hashed_candidates)
    ).withColumn("found", lookup_udf.asNondeterministic()("keyed"))
    verdict = coalesce("found.verdict", lit(default)).alias("verdict")
    return lookup_results_df.select(
        "page.*", "host", "path", col("found.token").alias("rule"), verdict
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _candidate_rules(max_labels: int, path_lengths: list[int]) -> Column:
    """Build a URL's candidate rule strings in priority order, limited to the rules' host depth and path lengths."""
    label_counts = sequence(lit(1), least(lit(max_labels), size(split("host", r"\."))))
    host_suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefix_lengths = F.filter(
        lit(sorted(path_lengths)), lambda length: length <= F.length("path")
    )

    def build_candidate(host: Column, length: Column) -> Column:
        rule = concat(host, left("path", length)).alias("rule")
        return struct(
            (F.length(host) + length).alias("size"),
            F.length(host).alias("host_size"),
            rule,
        )

    candidates = flatten(
        transform(
            host_suffixes,
            lambda host: transform(
                prefix_lengths, lambda length: build_candidate(host, length)
            ),
        )
    )
    return sort_array(candidates, asc=False)["rule"]


def _distribute_rule_files(rules_df: DataFrame, num_partitions: int) -> list[str]:
    """Write the sorted rules to shared storage, distribute the files to the executors, and return the file names."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, batches[0].schema) as writer:
                writer.write(pa.concat_batches(batches))
            yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

    spark = rules_df.sparkSession
    sorted_df = rules_df.repartitionByRange(
        num_partitions, "digest"
    ).sortWithinPartitions("digest")
    output_dir = make_unique_path(spark, "url-rules")
    write_binary_files(
        sorted_df.mapInArrow(serialize_partition, "content binary"),
        output_dir,
        _ARROW_MAGIC,
    )
    file_uris = spark.read.format("binaryFile").load(output_dir).inputFiles()
    for uri in file_uris:
        spark.sparkContext.addFile(uri)
    return [uri.rpartition("/")[2] for uri in file_uris]


def _find_first_matching_rule(file_names: list[str], candidates: pa.Array) -> pa.Array:
    """Return the first matching rule and its verdict for each list of candidates."""
    digests, candidate_strings = candidates.flatten().flatten()
    sort_order = np.argsort(digests := digests.to_numpy())
    sorted_digests = digests[sort_order]
    hits = [sort_order[:0]]
    verdicts = [candidate_strings[:0]]
    for name in file_names:
        with pa.memory_map(SparkFiles.get(name)) as mapped_file:
            rules = pa.ipc.open_file(mapped_file).get_batch(0)
            keys = rules["digest"].to_numpy()
            probe_indices = sort_order[
                sorted_digests.searchsorted(keys[0]) : sorted_digests.searchsorted(
                    keys[-1], side="right"
                )
            ]
            rule_indices = keys.searchsorted(digests[probe_indices])
            # Rules with colliding digests are adjacent, so scan forward until the string matches or the digest changes.
            while (
                digest_matches := (rule_indices < len(keys))
                & (keys.take(rule_indices, mode="clip") == digests[probe_indices])
            ).any():
                probe_indices, rule_indices = (
                    probe_indices[digest_matches],
                    rule_indices[digest_matches],
                )
                is_match = pc.equal(
                    rules["token"].take(rule_indices),
                    candidate_strings.take(probe_indices),
                ).to_numpy(zero_copy_only=False)
                hits.append(probe_indices[is_match])
                verdicts.append(rules["verdict"].take(rule_indices[is_match]))
                probe_indices, rule_indices = (
                    probe_indices[~is_match],
                    rule_indices[~is_match] + 1,
                )

    hits = np.concatenate(hits)
    priority_order = np.argsort(hits)
    row_indices = np.repeat(np.arange(len(candidates)), candidates.value_lengths())[
        hits[priority_order]
    ]
    best_hits = np.full(len(candidates), -1)
    row_starts = run_starts(row_indices)
    best_hits[row_indices[row_starts]] = priority_order[row_starts]
    take_indices = pa.array(best_hits, mask=best_hits < 0)
    return struct_of(
        token=candidate_strings.take(hits).take(take_indices),
        verdict=pa.concat_arrays(verdicts).take(take_indices),
    )
