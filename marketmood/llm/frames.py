"""DataFrame and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, inline, xxhash64

from marketmood.operators.lookup import fits_in_broadcast
from marketmood.schemas import quote_identifier
from marketmood.workspace import stored as stored

SLICE_BYTES = 1 << 20
ROW_KEY = ["row_hash", "row_check"]
ROW_KEY_FIELDS = "row_hash long, row_check int"


def write_binary_files(files_df: DataFrame, output_dir: str, trailer: bytes) -> None:
    """Write each row's ``content``, which must end with ``trailer``, to a separate file in a new directory.

    Spark has no binary writer, but its text writer copies bytes and appends a line separator, set here to ``trailer``.
    This uses Spark's commit protocol on any storage, at the cost of a ``.txt`` file extension.
    """
    lines_df = files_df.selectExpr(
        f"string(substr(content, 1, length(content) - {len(trailer)}))"
    )
    separator_options = {"lineSep": trailer.decode("latin-1"), "encoding": "ISO-8859-1"}
    lines_df.write.options(
        **separator_options, maxRecordsPerFile=1, compression="none"
    ).text(output_dir)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized ``df`` fits the size limit. Otherwise joins shuffle it."""
    return broadcast(df) if fits_in_broadcast(df) else df


def row_key(documents_df: DataFrame) -> list[Column]:
    """Return the ``ROW_KEY`` columns: a non-null 96-bit hash that distinguishes different texts with the same id."""
    input_cols = documents_df["doc_id"], documents_df["text"]
    return [
        hash_func(*input_cols).alias(name)
        for hash_func, name in zip((xxhash64, F.hash), ROW_KEY, strict=True)
    ]


def join_on_row_key(
    documents_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    """Join documents to results on ``ROW_KEY``, regardless of the documents' other columns."""
    conditions = [
        key_col == results_df[name]
        for key_col, name in zip(row_key(documents_df), ROW_KEY, strict=True)
    ]
    return documents_df.join(results_df, conditions, how)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [
        df[quote_identifier(name)]
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once and replacing columns with the same names."""
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``size`` bytes to bound task memory usage."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // size)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, split_points, split_points[1:])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column and any additional columns."""

    @arrow_udf(return_type)
    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        chunks = text_slices(columns[0], size)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Mark as nondeterministic, or Spark pushes downstream filters below the UDF and evaluates it twice.
    return apply_to_slices.asNondeterministic()


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over Arrow batches of ``df``, each containing about ``size`` bytes of ``text``."""

    def apply_to_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"], size):
                yield func(batch[chunk])

    return df.mapInArrow(apply_to_slices, schema)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int,
) -> DataFrame:
    """Map ``func`` over batches of about ``size`` rows, each made up of complete, contiguous groups.

    Each call handles many small groups, whereas ``applyInArrow`` would send them to Python one at a time. ``df`` must
    already be partitioned by the numeric ``keys``, and the caller must ensure that group sizes are bounded.
    """

    def apply_to_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            combined = pa.concat_batches([*buffered, batch])
            group_starts = run_starts(*(combined[key].to_numpy() for key in keys))
            split_points = [
                0,
                *group_starts[1:][np.diff(group_starts // size) > 0].tolist(),
            ]
            for chunk in map(slice, split_points, split_points[1:]):
                yield func(combined[chunk])
            buffered = [combined[split_points[-1] :]]
        yield from map(func, buffered)

    return df.sortWithinPartitions(*keys).mapInArrow(apply_to_groups, schema)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def struct_of(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
