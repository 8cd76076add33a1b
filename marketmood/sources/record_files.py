"""Read files with multiline records in parallel, using multiple tasks per file.

Spark reads such a file in one task, because a task that starts mid-file cannot tell whether it is inside quotes.
This module resolves the quote state with a prefix scan (see Ge et al., SIGMOD 2019):

1. Summarize each file split for both initial quote states: its final state, nesting depth change and record boundaries.
2. Resolve each split's actual initial state with window functions over the summaries, one small row per split.
3. Reread the splits and assemble records locally. Only records that cross a split boundary are shuffled.

The scan also numbers the records and detects files that end mid-record before any record is assembled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    last,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketmood.operators.lookup import (
    fits_in_broadcast,
    join_lookup,
    estimate_size_bytes,
)
from marketmood.sources.lines import read_chunks, with_split_metadata
from marketmood.sources.record_syntax import RecordSyntax
from marketmood.workspace import materialize

NUM_LEADING_RECORDS = 2

_SCAN_STATE_TYPE = pa.struct(
    {
        "in_quotes": pa.bool_(),
        **dict.fromkeys(
            ["depth", "lowest", "ends", "first_end", "last_end"], pa.int64()
        ),
    }
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "split": pa.string(),
        "pieces": pa.int64(),
        "outcomes": pa.list_(_SCAN_STATE_TYPE),
        "opening": pa.list_(pa.binary()),
    }
)
_RECORDS_SCHEMA = "split string, place long, text binary"


class MalformedFileError(ValueError):
    """Raised when a file cannot be parsed into records."""


class RecordFiles:
    """Reads the records of all files under a path. The files must not change while they are in use."""

    def __init__(self, spark: SparkSession, path: str, syntax: RecordSyntax) -> None:
        self._syntax = syntax
        self._pieces = read_chunks(spark, path, syntax.delimiter)
        summaries = self._pieces.mapInArrow(
            partial(_summarize_splits, syntax), from_arrow_schema(_SPLIT_SUMMARY_SCHEMA)
        )
        self._splits = materialize(_resolve_split_states(summaries, syntax))

    @property
    def files(self) -> DataFrame:
        """Each non-empty ``file`` with its ``records`` count and ``is_whole``, which is false if it ends mid-record."""
        return self._splits.where("is_first").select("file", "records", "is_whole")

    def require_whole(self, error_message: str) -> None:
        """Raise :class:`MalformedFileError` with ``error_message`` if any file ends mid-record."""
        for (file,) in self.files.where("NOT is_whole").select("file").take(1):
            raise MalformedFileError(f"{file} {error_message}.")

    @cached_property
    def records(self) -> DataFrame:
        """The ``file`` and ``text`` (without its delimiter) of every record in the complete files.

        ``number`` is the 0-based index within the file, ``records`` the file's record count, and ``position`` the
        0-based index across all files in name order. Numbering is independent of how files are split.
        """
        splits = self._splits.where("is_whole").drop("opening")
        # This window is cheap: one narrow row per split, as many as Spark already lists to plan the scan.
        running_total = F.sum("ends").over(Window.orderBy("file", "start"))
        splits = materialize(
            splits.withColumn(
                "earlier_files", running_total - col("ends") - col("before")
            )
        )
        [(needs_assembly,)] = splits.agg(bool_or(col("pieces") > col("ends"))).collect()
        size = estimate_size_bytes(splits)
        chunks = join_lookup(self._pieces, splits, "split", measured=size)
        if needs_assembly:
            interior = chunks.where("ends > 0 AND id > first_end AND id <= last_end")
            # Only a broadcast join preserves the read order of the chunks.
            interior = (
                interior
                if fits_in_broadcast(splits, size)
                else interior.sortWithinPartitions("id")
            )
            assembled = interior.select("split", "piece").mapInArrow(
                partial(_assemble_records, self._syntax), _RECORDS_SCHEMA
            )
            df = join_lookup(assembled, splits, "split", measured=size).selectExpr(
                "*", "before + place + 1 AS number"
            )
            boundary_records = self._crossing_records(chunks)
            df = df.select(boundary_records.columns).union(boundary_records)
        else:
            df = chunks.selectExpr(
                "*", "before + id - first_end AS number", "piece AS text"
            )
        return df.selectExpr(
            "file",
            "records",
            "number",
            "earlier_files + number AS position",
            "string(text)",
        )

    def openings(self) -> DataFrame:
        """Return ``file``, ``records``, ``number`` and ``text`` for the first two records of each complete file.

        Reuses the records captured by the initial scan, unless a file's first split is too short to contain them.
        """
        first_splits = self._splits.where("is_first AND is_whole")
        if first_splits.where(
            F.size("opening") < least("records", lit(NUM_LEADING_RECORDS))
        ).isEmpty():
            leading_records = first_splits.select(
                "file", "records", posexplode("opening").alias("number", "text")
            )
        else:
            leading_records = materialize(
                self.records.where(col("number") < NUM_LEADING_RECORDS)
            )
        return leading_records.selectExpr("file", "records", "number", "string(text)")

    def _crossing_records(self, pieces: DataFrame) -> DataFrame:
        """Assemble the first record that ends in each split, which may have started in an earlier split."""
        edges = pieces.where("ends = 0 OR id <= first_end OR id > last_end")
        numbered = edges.withColumn(
            "number", F.expr("before + IF(id <= first_end, 0, ends)")
        ).where("number < records")
        sorted_chunks = sort_array(collect_list(struct("start", "id", "piece")))[
            "piece"
        ].cast("array<string>")
        text = (
            array_join(sorted_chunks, self._syntax.delimiter)
            .cast("binary")
            .alias("text")
        )
        return materialize(
            numbered.groupBy("file", "records", "earlier_files", "number").agg(text)
        )


@dataclass
class _ScanState:
    """Scanner state for one initial quote state. Records can only end at ``lowest``, if its absolute depth is 0."""

    in_quotes: bool
    depth: int = 0
    lowest: int | None = None
    ends: int = 0
    first_end: int | None = None
    last_end: int | None = None

    def read(
        self, syntax: RecordSyntax, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance the state over the chunks and return the indices and depths of candidate record ends."""
        pieces = pieces.cast(pa.large_binary())
        offsets = np.frombuffer(
            pieces.buffers()[1], np.int64, len(pieces) + 1, 8 * pieces.offset
        )
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        scan = syntax.scan(data, offsets - offsets[0], self.in_quotes)
        depths = self.depth + np.cumsum(scan.nesting)
        self.in_quotes, self.depth = bool(scan.in_quotes[-1]), int(depths[-1])
        return np.flatnonzero(scan.may_end), depths[scan.may_end]

    def note(self, ids: np.ndarray, depths: np.ndarray) -> None:
        """Track the candidate record ends at the minimum depth seen so far."""
        if len(ids) and (self.lowest is None or depths.min() <= self.lowest):
            ids = ids[depths == depths.min()]
            if depths.min() != self.lowest:
                self.lowest, self.ends, self.first_end = (
                    int(depths.min()),
                    0,
                    int(ids[0]),
                )
            self.ends, self.last_end = self.ends + len(ids), int(ids[-1])


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group Arrow batches by split, relying on each task reading its splits sequentially."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["split"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return groupby(
        (run for batch in batches for run in slice_by_split(batch)),
        lambda run: run["split"][0].as_py(),
    )


class _RecordAssembler:
    """Assembles records from consecutive chunks, starting at a record boundary or at the start of a file."""

    def __init__(self, syntax: RecordSyntax, depth: int = 0) -> None:
        self._syntax = syntax
        self._state = _ScanState(False, depth)
        self._waiting = []

    def feed(self, pieces: pa.Array) -> pa.Array:
        """Return the records completed by these chunks and buffer the remainder."""
        candidate_ends, depths = self._state.read(self._syntax, pieces)
        end_offsets = candidate_ends[depths == 0] + 1 + sum(map(len, self._waiting))
        self._waiting.append(pieces)
        if not len(end_offsets):
            return pieces[:0]
        buffered = pa.concat_arrays(self._waiting)
        self._waiting = [buffered[end_offsets[-1] :]]
        delimiter = pa.scalar(self._syntax.delimiter, pieces.type)
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), buffered), delimiter
        )


def _summarize_splits(
    syntax: RecordSyntax, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, split_batches in _group_by_split(batches):
        states = [_ScanState(in_quotes=False), _ScanState(in_quotes=True)]
        count = 0
        assembler = _RecordAssembler(syntax, syntax.first_depth)
        leading = []
        for batch in split_batches:
            count += len(batch)
            for state in states:
                candidate_ends, depths = state.read(syntax, batch["piece"])
                state.note(batch["id"].to_numpy()[candidate_ends], depths)
            if split.startswith("0 ") and len(leading) < NUM_LEADING_RECORDS:
                leading += assembler.feed(batch["piece"])[
                    : NUM_LEADING_RECORDS - len(leading)
                ].to_pylist()
        summary = {
            "split": split,
            "pieces": count,
            "outcomes": list(map(asdict, states)),
            "opening": leading,
        }
        yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)


def _assemble_records(
    syntax: RecordSyntax, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split, split_batches in _group_by_split(batches):
        assembler, count = _RecordAssembler(syntax), 0
        for records in (assembler.feed(batch["piece"]) for batch in split_batches):
            indices = count + np.arange(len(records))
            yield pa.record_batch(
                {
                    "split": pa.repeat(split, len(records)),
                    "place": indices,
                    "text": records,
                }
            )
            count += len(records)


def _resolve_split_states(summaries: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Select each split's actual scan outcome and count the records ending ``before`` it and within it (``ends``).

    A split either preserves the quote state, toggles it, or resets it to a fixed value. Its initial state is therefore
    the final state of the last split that reset it, inverted once for each toggling split since.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(expr: str) -> Column:
        return coalesce(F.sum(F.expr(expr)).over(preceding), lit(0))

    from_unquoted = "outcomes[0].in_quotes"
    from_quoted = "outcomes[1].in_quotes"
    last_reset = last(
        F.expr(
            f"IF({from_unquoted} = {from_quoted}, int({from_unquoted}) - flips, NULL)"
        ),
        ignorenulls=True,
    ).over(preceding)
    ends_balanced = last(F.expr("NOT in_quotes AND depth_before + depth = 0")).over(
        whole_file
    )
    has_underflow = bool_or(F.expr("coalesce(depth_before + lowest < 0, false)")).over(
        whole_file
    )
    return (
        with_split_metadata(summaries)
        .withColumn(
            "flips", sum_preceding(f"int({from_unquoted} AND NOT {from_quoted})")
        )
        .withColumn(
            "outcome",
            col("outcomes")[
                ((coalesce(last_reset, lit(0)) + col("flips")) % 2).cast("int")
            ],
        )
        .select("split", "file", "start", "pieces", "opening", "outcome.*")
        .withColumn("depth_before", sum_preceding("depth") + syntax.first_depth)
        .withColumn("ends", F.expr("IF(depth_before + lowest = 0, ends, 0)"))
        .withColumns(
            {"before": sum_preceding("ends"), "records": F.sum("ends").over(whole_file)}
        )
        .withColumns(
            {
                "is_whole": ends_balanced & ~has_underflow,
                "is_first": row_number().over(file_window) == 1,
            }
        )
        .drop("in_quotes", "depth", "lowest", "depth_before")
    )
