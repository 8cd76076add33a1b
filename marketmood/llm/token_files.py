"""Store a tokenized corpus as seekable Zstandard files with random access to individual documents.

Tasks encode ranges of documents into files of bounded size (see :mod:`marketmood.llm.seekable`). I/O goes through
Spark's writer and reader, so any Spark-supported storage works and task retries leave no orphaned files. A Parquet
catalogue records each file's documents and global token offset.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    isnull,
    posexplode,
    shiftright,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from marketmood.llm.frames import (
    broadcast_if_small,
    run_starts,
    stored,
    text_slices,
    write_binary_files,
)
from marketmood.llm.seekable import (
    SEEKABLE_MAGIC,
    CorruptTokenFileError,
    TokenFile,
    TokenFileBuilder,
)
from marketmood.llm.token_ids import BatchEncoder
from marketmood.sources.files import new_version, get_published_version
from marketmood.sources.tables import table_path

TARGET_FILE_BYTES = 8 << 20

_TOKENIZE_BATCH_BYTES = 24 << 20
_UNPACK_BATCH_TOKENS = 1 << 18
# A file number holds the partition id in its high bits and a per-partition file counter in this many low bits.
_FILE_BITS = 24
_LISTING_SCHEMA = "file string, number long, doc_ids array<long>, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_AUDIT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "identity": pa.list_(pa.int64()),
        "broken": pa.list_(pa.int64()),
    }
)


def write_token_files(
    documents_df: DataFrame,
    tokenizer_path: str,
    corpus_dir: str,
    eos_token_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the token ids in ascending ``doc_id`` order.

    Files roll over between documents after reaching ``file_bytes``, so a document never spans files. Null texts are
    treated as empty. Null ids sort first, and rows with duplicate ids each get a frame, ordered by text hash. Other
    columns are ignored, and empty input produces no token files. An existing corpus is replaced only after the write
    completes.
    """
    encoder = BatchEncoder(tokenizer_path)
    bytes_per_id = (
        2
        if max(eos_token_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else 4
    )

    def build_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = TokenFileBuilder(
            TaskContext.get().partitionId() << _FILE_BITS, bytes_per_id
        )
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], _TOKENIZE_BATCH_BYTES)
        ):
            token_ids, offsets = encoder.encode(rows["text"])
            for doc_id, start, end in zip(
                rows["doc_id"].to_pylist(), offsets[:-1], offsets[1:], strict=True
            ):
                builder.add(doc_id, np.append(token_ids[start:end], eos_token_id))
                if builder.size >= file_bytes:
                    yield pa.record_batch({"content": [builder.content()]})
                    builder = TokenFileBuilder(builder.number + 1, bytes_per_id)
        if builder.size:
            yield pa.record_batch({"content": [builder.content()]})

    # The source partition id acts as a salt, so range partitioning can spread duplicate rows over several tasks.
    keyed_df = documents_df.selectExpr(
        "bigint(doc_id) doc_id",
        "xxhash64(text) hash",
        "spark_partition_id() origin",
        "text",
    )
    sort_keys = keyed_df.columns[:-1]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with new_version(documents_df.sparkSession, corpus_dir) as version_dir:
        write_binary_files(
            sorted_df.mapInArrow(build_files, "content binary"),
            f"{version_dir}/frames",
            SEEKABLE_MAGIC,
        )
        _build_catalogue(documents_df.sparkSession, version_dir).write.parquet(
            table_path(version_dir, "catalogue")
        )


def read_token_files(
    spark: SparkSession, corpus_dir: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or only those in ``doc_ids_df``, as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers.
    Only files containing requested documents are opened, and only the requested frames are decompressed. Null, unknown
    and duplicate ids in ``doc_ids_df`` are ignored. A missing file or checksum mismatch raises an error.
    """
    version_dir, catalogue_df = _load_published_catalogue(spark, corpus_dir)
    if doc_ids_df is None:
        requests_df = catalogue_df.selectExpr(
            "file", "start", "CAST(NULL AS array<int>) AS frames"
        )
    else:
        frames_df = catalogue_df.select(
            "file", "start", posexplode("doc_ids").alias("frame", "doc_id")
        )
        matched_df = frames_df.join(doc_ids_df.select("doc_id").distinct(), "doc_id")
        requests_df = stored(
            matched_df.groupBy("file", "start").agg(
                sort_array(collect_list("frame")).alias("frames")
            )
        )
    # Collecting is acceptable because Spark needs the file list on the driver to plan the scan anyway.
    paths = [
        f"{version_dir}/frames/{name}"
        for (name,) in requests_df.select("file").collect()
    ]
    return (
        _contents(spark, paths)
        .join(broadcast_if_small(requests_df), "file")
        .mapInArrow(_unpack_documents, _DOCUMENTS_SCHEMA)
    )


def audit_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Verify corpus integrity and return the ``file``, ``doc_id`` and ``damage`` of each unreadable document.

    ``broken_frame`` affects a single document. The other damage types affect every document in a file: ``unreadable``
    (missing file or storage read error), ``broken_tail`` (corrupt footer) and ``wrong_file`` (a valid file whose number,
    document ids or token count differ from the catalogue). An intact or empty corpus returns no rows.
    """
    version_dir, catalogue_df = _load_published_catalogue(spark, corpus_dir)
    contents_df = _contents(
        spark,
        [f"{version_dir}/frames"],
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
    )
    files_df = catalogue_df.join(
        contents_df.mapInArrow(_verify_files, from_arrow_schema(_AUDIT_SCHEMA)),
        "file",
        "left",
    )
    file_error = (
        when(isnull("broken"), "unreadable")
        .when(isnull("identity"), "broken_tail")
        .when(
            col("identity") != concat(array("number", "n_tokens"), "doc_ids"),
            "wrong_file",
        )
    )
    affected_doc_id = explode(
        when(file_error.isNull(), col("broken")).otherwise(col("doc_ids"))
    )
    return files_df.select(
        "file",
        affected_doc_id.alias("doc_id"),
        file_error.otherwise("broken_frame").alias("damage"),
    )


def _load_published_catalogue(
    spark: SparkSession, corpus_dir: str
) -> tuple[str, DataFrame]:
    version_dir = get_published_version(spark, corpus_dir)
    if version_dir is None:
        raise FileNotFoundError(f"No token files have been written under {corpus_dir}.")
    return version_dir, spark.read.parquet(table_path(version_dir, "catalogue"))


def _contents(spark: SparkSession, paths: list[str], **options: bool) -> DataFrame:
    return spark.read.load(paths, "binaryFile", **options).selectExpr(
        "_metadata.file_name AS file", "content"
    )


def _opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[TokenFile, dict]]:
    for batch in batches:
        for content, metadata in zip(
            batch["content"], batch.drop_columns("content").to_pylist(), strict=True
        ):
            yield TokenFile(io.BytesIO(content.as_py())), metadata


def _build_catalogue(spark: SparkSession, version_dir: str) -> DataFrame:
    """Build the catalogue from file footers, computing token offsets with prefix sums within and across write tasks."""

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_file, metadata in _opened(batches):
            doc_ids = pa.array([token_file.doc_ids], pa.list_(pa.int64()))
            file_columns = {"file": [metadata["file"]], "number": [token_file.number]}
            yield pa.record_batch(
                {**file_columns, "doc_ids": doc_ids, "n_tokens": token_file.starts[-1:]}
            )

    listing_df = _contents(spark, [f"{version_dir}/frames"]).mapInArrow(
        read_footers, _LISTING_SCHEMA
    )
    files_df = stored(listing_df.withColumn("task", shiftright("number", _FILE_BITS)))
    task_totals_df = files_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = (F.sum("total").over(Window.orderBy("task")) - col("total")).alias(
        "before_task"
    )
    offset_in_task = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("number")
    ) - col("n_tokens")
    joined_df = files_df.join(task_totals_df.select("task", task_offset), "task")
    return joined_df.select(
        *listing_df.columns, (col("before_task") + offset_in_task).alias("start")
    )


def _unpack_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for token_file, request in _opened(batches):
        doc_ids = pa.array(token_file.doc_ids, pa.int64())
        token_counts = np.diff(token_file.starts)
        requested_frames = np.array(request["frames"] or range(len(token_counts)))
        for frames in np.split(
            requested_frames,
            run_starts(
                np.cumsum(token_counts[requested_frames]) // _UNPACK_BATCH_TOKENS
            )[1:],
        ):
            token_ids = [
                token_file.read(frame).astype("<u4").tobytes() for frame in frames
            ]
            span_columns = {
                "start": request["start"] + token_file.starts[frames],
                "n_tokens": token_counts[frames],
            }
            yield pa.record_batch(
                {"doc_id": doc_ids.take(frames), **span_columns, "ids": token_ids}
            )


def _verify_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch["file"].to_pylist(), batch["content"], strict=True)
        audit_rows = [
            {"file": name, **_inspect(content.as_py())} for name, content in files
        ]
        yield pa.RecordBatch.from_pylist(audit_rows, _AUDIT_SCHEMA)


def _inspect(content: bytes) -> dict:
    """Return a file's footer metadata and the ids of documents whose frames fail checksum validation."""
    try:
        token_file = TokenFile(io.BytesIO(content))
    except CorruptTokenFileError:
        return {"identity": None, "broken": []}
    corrupt_doc_ids = []
    for frame, doc_id in enumerate(token_file.doc_ids):
        try:
            token_file.read(frame)
        except CorruptTokenFileError:
            corrupt_doc_ids.append(doc_id)
    return {
        "identity": [
            token_file.number,
            int(token_file.starts[-1]),
            *token_file.doc_ids,
        ],
        "broken": corrupt_doc_ids,
    }
