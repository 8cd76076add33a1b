"""Test the five pipeline stages end to end and individually on edge-case input."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_prose(900, 24)
PASSAGE = generate_prose(901, 60)


def make_document_rows(texts):
    return [
        (doc_id, text, "en", None, text and len(text) or 0) for doc_id, text in texts
    ]


@pytest.fixture
def folder(table, tmp_path):
    table([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, table, folder
):
    texts = {n: generate_prose(n, 100 + n) for n in range(60)}
    # Add synthetic low-quality and duplicate documents.
    texts |= {
        100 + n: "$$$ ".join(generate_prose(100 + n, 60).split()) for n in range(10)
    }
    texts |= {
        200: texts[0],
        201: texts[1] + " More.",
        400: f"{generate_prose(400, 80)} {ITEM}",
    }
    texts |= {
        n: f"{generate_prose(n, 96)}\n{PASSAGE} {generate_prose(n + 10, 96)}"
        for n in (300, 301)
    }
    table(make_document_rows(texts.items()), DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )

    pieces = corpus_pipeline.run(spark, folder, f"{folder}/out")

    deduplicated_texts = {
        n: f"{generate_prose(n, 96)}\n{generate_prose(n + 10, 96)}" for n in (300, 301)
    }
    expected_changes = [
        (range(100, 110), {}),
        ((200, 201), {}),
        ((), deduplicated_texts),
        ((400,), {}),
    ]
    for (name, _), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert_same_rows(
            spark.read.parquet(f"{folder}/out/{name}"),
            make_document_rows(texts.items()),
        )
    assert {row.doc_id for row in pieces.collect()} == set(texts)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_collisions_and_empty_input(
    spark, table, folder, name, stage
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "Said twice."),
        (20, "Said twice."),
        (21, generate_prose(1, 50)),
    ]
    colliding_columns = (
        "keep",
        "kept",
        "n_removed",
        "document",
        "item_id",
        "offset",
        "a.b",
    )
    df = table(make_document_rows(texts), DOCUMENTS_SCHEMA).withColumns(
        {column: lit("own") for column in colliding_columns}
    )
    result = stage(spark, df, folder)
    if name == "packing":
        assert_same_rows(
            result.filter("start = 0").select("doc_id"), [row[:1] for row in texts]
        )
        assert_same_rows(result.filter("doc_id < 2").select("doc_tokens"), [(1,), (1,)])
    else:
        # The quality filter drops texts with no words; deduplication keeps one row per group. Other rows are unchanged.
        deduplicated_rows = [
            row
            for row in dict.fromkeys(texts)
            if row not in ((4, "one"), (None, "no id"))
        ]
        expected = {
            "quality_classifier": texts[3:],
            "minhash_near_dedup": deduplicated_rows,
        }.get(name, texts)
        assert result.dtypes == df.dtypes
        assert_same_rows(
            result,
            [
                (*row, *["own"] * len(colliding_columns))
                for row in make_document_rows(expected)
            ],
        )
    assert stage(spark, df.limit(0), folder).collect() == []
