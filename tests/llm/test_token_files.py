"""Tests for seekable token files: exact round trips, partial reads and corruption detection."""

import io
import zlib

import numpy as np
import pytest
import xxhash
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error
from tokenizers import Tokenizer

from marketmood.llm import queries
from marketmood.llm.seekable import CorruptTokenFileError, TokenFile, TokenFileBuilder
from marketmood.llm.token_files import (
    audit_token_files,
    read_token_files,
    write_token_files,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
SPARK_HASH_SEED = 42


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def reference_corpus(rows, end_id=2):
    def sort_key(row):
        digest = xxhash.xxh64_digest((row[1] or "").encode(), SPARK_HASH_SEED)
        return (
            row[0] is not None,
            row[0] or 0,
            int.from_bytes(digest, "big", signed=True),
        )

    corpus, offset = [], 0
    for doc_id, text in sorted(rows, key=sort_key):
        token_ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        corpus.append((doc_id, offset, len(token_ids), token_ids.tobytes()))
        offset += len(token_ids)
    return corpus


def build_small_token_file(num_documents=40):
    builder = TokenFileBuilder(number=5, id_bytes=2)
    rng = np.random.default_rng(0)
    documents = [
        rng.integers(50, size=rng.integers(1, 300)) for _ in range(num_documents)
    ]
    for doc_id, token_ids in zip(
        [None, *range(-1, num_documents - 2)], documents, strict=True
    ):
        builder.add(doc_id, token_ids)
    return builder.content(), documents


def test_standard_zstd_decoder_recovers_token_ids():
    content, documents = build_small_token_file()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == np.concatenate(documents).astype("<u2").tobytes()


def test_single_document_lookup_reads_only_footer_and_one_frame():
    content, documents = build_small_token_file(400)
    stream = CountingStream(content)
    file = TokenFile(stream)
    assert (file.number, file.doc_ids[:3]) == (
        5,
        [None, -1, 0],
    ) and stream.bytes_read < 20 * 400 + 100
    stream.bytes_read = 0
    assert (
        file.read(123).tolist() == documents[123].tolist()
        and stream.bytes_read < 2 * len(documents[123]) + 20
    )


def test_corrupt_or_truncated_file_never_returns_wrong_document():
    content, documents = build_small_token_file(4)
    bit_flipped = [
        content[:offset] + bytes([byte ^ 0x14]) + content[offset + 1 :]
        for offset, byte in enumerate(content)
    ]
    num_detected = 0
    for corrupted in [
        *bit_flipped,
        *(content[:size] for size in range(len(content))),
        content[1:],
    ]:
        try:
            file = TokenFile(io.BytesIO(corrupted))
            assert [file.read(frame).tolist() for frame in range(4)] == [
                token_ids.tolist() for token_ids in documents
            ]
            assert file.doc_ids == [None, -1, 0, 1]
        except CorruptTokenFileError:
            num_detected += 1
    assert num_detected > 2 * len(content) - 30


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order(spark, table, tmp_path, end_id):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "<|endoftext|>",
                *(generate_prose(seed, 60) for seed in range(300)),
            ],
            start=-5,
        )
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (7, "same id"),
        (7, "same id"),
        (2**62, "last"),
    ]
    documents_df = (
        table(rows, DOCUMENTS_SCHEMA)
        .repartition(4)
        .withColumns(dict.fromkeys(["hash", "ids", "start"], lit("x")))
    )
    write_token_files(
        documents_df, TOKENIZER_PATH, str(tmp_path), end_id, file_bytes=9_000
    )
    assert len(list(tmp_path.rglob("frames/part-*"))) > 8
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), reference_corpus(rows, end_id)
    )


def test_decompresses_only_requested_documents(spark, table, tmp_path, either_lookup):
    rows = [(doc_id, generate_prose(doc_id, 60)) for doc_id in range(100)]
    write_token_files(
        table(rows, DOCUMENTS_SCHEMA),
        TOKENIZER_PATH,
        str(tmp_path),
        2,
        file_bytes=3_000,
    )
    first_file = min(tmp_path.rglob("frames/part-*"))
    first_file.write_bytes(b"\0" * 40 + first_file.read_bytes()[40:])
    first_file.with_name(f".{first_file.name}.crc").unlink()

    subset_df = read_token_files(
        spark, str(tmp_path), table(zip([1, 1, 99, 1_000, None]), "doc_id long")
    )
    assert_same_rows(subset_df, [reference_corpus(rows)[doc_id] for doc_id in (1, 99)])
    assert len([name for name in subset_df.inputFiles() if "/frames/" in name]) == 2
    assert read_token_files(spark, str(tmp_path), table([], "doc_id long")).count() == 0
    with pytest.raises(PySparkException, match="Document 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_audit_reports_exactly_the_unreadable_documents(spark, table, tmp_path):
    rows = [
        (None, generate_prose(100, 60)),
        *((doc_id, generate_prose(doc_id, 60)) for doc_id in range(100)),
    ]
    write_token_files(
        table(rows, DOCUMENTS_SCHEMA),
        TOKENIZER_PATH,
        str(tmp_path),
        2,
        file_bytes=3_000,
    )
    assert audit_token_files(spark, str(tmp_path)).count() == 0

    first, truncated, deleted, replaced, *_, last = paths = sorted(
        tmp_path.rglob("frames/part-*")
    )
    doc_ids_by_path = {
        path: TokenFile(io.BytesIO(path.read_bytes())).doc_ids for path in paths
    }
    corruptions = {
        first: b"\0" * 40 + first.read_bytes()[40:],
        truncated: truncated.read_bytes()[:-1],
        replaced: last.read_bytes(),
    }
    for path, content in corruptions.items():
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink()
    deleted.unlink()
    file_errors = {
        truncated: "broken_tail",
        deleted: "unreadable",
        replaced: "wrong_file",
    }
    unreadable_docs = [
        (path.name, doc_id, error)
        for path, error in file_errors.items()
        for doc_id in doc_ids_by_path[path]
    ]
    assert_same_rows(
        audit_token_files(spark, str(tmp_path)),
        [(first.name, None, "broken_frame"), *unreadable_docs],
    )


def test_corpus_is_replaced_only_by_successful_write(spark, documents, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(["kept"]), TOKENIZER_PATH, str(tmp_path), 2)
    failing_df = documents(["a"]).withColumn("text", raise_error("lost").cast("string"))
    with pytest.raises(PySparkException):
        write_token_files(failing_df, TOKENIZER_PATH, str(tmp_path), 2)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), reference_corpus([(0, "kept")])
    )
    write_token_files(documents([]), TOKENIZER_PATH, str(tmp_path), 2)
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == audit_token_files(spark, str(tmp_path)).count()
        == 0
    )


def test_stored_token_ids_query_covers_every_document(spark, data_dir):
    corpus = reference_corpus(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.stored_token_ids(spark, data_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in corpus],
    )
