"""Test best-fit packing against a linear search and by round-tripping token IDs."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketmood.llm import queries
from marketmood.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from marketmood.llm.token_ids import BatchEncoder
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_prose

TOKENIZER_PATH = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = BatchEncoder(TOKENIZER_PATH)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1f",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "漢",
    "1",
    ".",
    "<",
]


def encode_text(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def assert_contiguous(pieces, window):
    sorted_pieces = pieces.sort_values("offset")
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - sorted_pieces.length == sorted_pieces.offset
    ).all() and end_offsets.max() <= window


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_deduplicated_chunk_encoding_matches_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts))
    assert [[*token_ids, 1] for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_text(text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = queries.resolve_tokenizer_path("word_bpe_49k.json")
    ids, offsets = BatchEncoder(path).encode(pa.array(["Two  Words", None]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert offsets.tolist() == [0, len(ids), len(ids)]


@pytest.mark.parametrize("window", [1, 7, 64])
def test_packer_selects_best_fit_sequence(window):
    packer = BestFitPacker(window)
    sequence_lengths = {}
    rng = random.Random(window)
    for length in (rng.randint(1, window) for _ in range(500)):
        expected_offset = max(
            (size for size in sequence_lengths.values() if size + length <= window),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == expected_offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    with pytest.raises(ValueError):
        packer.place(window + 1)


def test_documents_round_trip_through_packed_sequences(documents):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, n) for n in range(120)),
        " a" * 63,
        " a" * 64,
    ]
    packed = pack_pieces(
        tokenize_into_pieces(documents(texts), TOKENIZER_PATH, 64, 1),
        64,
        shard_pieces=500,
    )
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed, 64, pad_id=0).collect()
    }
    pieces = packed.toPandas().sort_values("start")
    assert_contiguous(pieces, 64)
    for doc_id, text in enumerate(texts):
        doc_pieces = pieces[pieces.doc_id == doc_id]
        restored_ids = [
            i
            for p in doc_pieces.itertuples()
            for i in sequences[p.sequence_id][p.offset : p.offset + p.length]
        ]
        assert restored_ids == encode_text(text)
        assert (doc_pieces.length[:-1] == 64).all() and (
            doc_pieces.doc_tokens == len(restored_ids)
        ).all()


def test_sequences_are_padded_unless_length_is_power_of_two(table):
    rows = [(n, 0, n, np.full(n, 9, "<u4").tobytes()) for n in (3, 4)]
    packed = table(rows, "sequence_id long, offset long, length long, ids binary")
    assert sorted(row.ids for row in assemble_sequences(packed, 8, 0).collect()) == [
        [9] * 3 + [0] * 5,
        [9] * 4,
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(table):
    df = table([(None, "a"), (1, "a"), (1, "a")], DOCUMENTS_SCHEMA).withColumn(
        "length", lit("own")
    )
    pieces = tokenize_into_pieces(df, TOKENIZER_PATH, 8, 1).withColumns(
        {"offset": lit(9), "shard": lit("own")}
    )
    packed = pack_pieces(pieces, 8).select("offset", "doc_id", "shard").collect()
    assert sorted(map(tuple, packed)) == [
        (0, None, "own"),
        (2, 1, "own"),
        (4, 1, "own"),
    ]
    assert (
        pack_pieces(
            tokenize_into_pieces(df.limit(0), TOKENIZER_PATH, 8, 1), 8
        ).collect()
        == []
    )


def test_packed_pieces_query_preserves_tokens_with_high_utilization(spark, data_dir):
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {doc_id: np.array(encode_text(text), "<u4") for doc_id, text in rows}
    pieces = queries.packed_pieces(spark, data_dir).toPandas()
    assert_contiguous(pieces, 2048)
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        for p in pieces.itertuples()
    )
    assert pieces.length.sum() >= 0.99 * 2048 * pieces.sequence_id.nunique()
