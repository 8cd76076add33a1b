"""Tests for recovering valid records from malformed JSON. All data is synthetic and any corruption is intentional."""

import json
import logging
import math
from datetime import date

import pytest

from marketmood.__main__ import main
from marketmood.operators import lookup, ordering
from marketmood.schemas import PROBABILITY_COLUMNS, MissingColumnsError
from marketmood.sources.json_files import salvage_json
from marketmood.sources.raw_inputs import MissingSourceError, read_scored_news
from tests.helpers import assert_same_rows
from tests.test_record_files import (
    MAX_PARTITION_BYTES_SETTING,
    TEXTS_SCHEMA,
    count_nonempty_partitions,
    generate_adversarial_rows,
)


def as_record(row):
    return dict(zip(TEXTS_SCHEMA.names, row, strict=True))


def write_files(folder, contents):
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def get_file_name(row):
    return row.file.rpartition("/")[2]


def test_recovers_all_records_from_valid_files_in_any_layout(
    spark, tmp_path, set_option, monkeypatch
):
    set_option(MAX_PARTITION_BYTES_SETTING, 10_000)
    set_option(lookup.BROADCAST_BYTES_KEY, 10_000)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    rows = [
        *generate_adversarial_rows(300),
        (None, None, ""),
        (-1, "ends in {", "{ "),
        (-1, "ends in {", "{ "),
    ]
    records = list(map(as_record, rows))
    contents = {
        "one-line": json.dumps(records, separators=",:", ensure_ascii=False),
        "nested": json.dumps(
            [{"tags": [{"tag": {}}, {"tag": 2}], **record} for record in records],
            indent=4,
        ),
        "lines": "\ufeff"
        + "\r\n".join(
            json.dumps(record, sort_keys=n % 2) for n, record in enumerate(records)
        ),
    }
    result = salvage_json(
        spark, write_files(tmp_path, contents), TEXTS_SCHEMA, TEXTS_SCHEMA.names
    )
    assert_same_rows(
        result.select(*TEXTS_SCHEMA.names, "damage", "fragment"),
        [(*row, None, None) for row in rows * 3],
    )
    assert count_nonempty_partitions(result) > 5


def test_truncation_at_any_offset_preserves_adjacent_records(
    spark, tmp_path, set_option
):
    set_option(MAX_PARTITION_BYTES_SETTING, 10_000)
    full_record = json.dumps(
        {"id": -1, "first": 'é}, {"id": 5}, \\', "more": {"x": [1]}, "last": "z"},
        ensure_ascii=False,
    )
    offsets = range(1, len(full_record))
    fragments = [
        *(full_record[:offset] for offset in offsets),
        *(full_record[offset:] for offset in offsets),
    ]
    rows = generate_adversarial_rows(len(fragments) + 1)
    first, *rest = (json.dumps(as_record(row)) for row in rows)
    parts = [
        first,
        *(part for pair in zip(fragments, rest, strict=True) for part in pair),
    ]
    contents = {
        "array": f"[{','.join(parts)}]",
        "lines": "\n".join(parts),
        "glued": "".join(parts),
    }
    result = salvage_json(
        spark, write_files(tmp_path, contents), TEXTS_SCHEMA
    ).collect()
    assert_same_rows([row[:3] for row in result if not row.damage], rows * 3)
    corrupt_fragments = sorted(row.fragment for row in result if row.damage)
    assert corrupt_fragments == sorted(
        fragment.strip(" ,[]") for fragment in fragments * 3
    )


def test_reports_reason_and_location_of_each_corrupt_fragment(spark, tmp_path):
    contents = {
        "appended": '[{"id": 1}][{"id": 2} {"id": 3}, {}, {"other": 0, "id": 4}]\n',
        "between": '[{"id": 5},\n',
        "within": '[{"id": 6}, {"id": 7, "fir',
        "mixed": '[{"id": "eight"}, {"id": 9,, "last": "z"}, {"id": 10}, oops, {"id": 11}]',
        "bracket": "[",
        "page": "Service unavailable",
        "none": "[]",
        "empty": "",
    }
    result = salvage_json(
        spark, write_files(tmp_path, contents), TEXTS_SCHEMA, ["id"]
    ).collect()
    assert_same_rows(
        [[row.id] for row in result if not row.damage],
        zip([1, 2, 3, None, 4, 5, 6, 10, 11]),
    )
    expected_errors = [
        ("between", 1, "cut_short", ""),
        ("within", 2, "cut_short", '{"id": 7, "fir'),
        ("mixed", 1, "bad_id", '{"id": "eight"}, '),
        ("mixed", 2, "broken_record", '{"id": 9,, "last": "z"}'),
        ("mixed", 3, "stray_text", "oops"),
        ("bracket", 0, "cut_short", ""),
        ("page", 0, "stray_text", "Service unavailable"),
    ]
    assert_same_rows(
        [
            (get_file_name(row), row.brace, row.damage, row.fragment)
            for row in result
            if row.damage
        ],
        expected_errors,
    )


def test_missing_required_field_error_includes_file_name(spark, tmp_path):
    folder = write_files(
        tmp_path, {"sparse": '[{"id": 1}, {"last": null}]', "short": '[{"id": 2}, {"la'}
    )
    with pytest.raises(
        MissingColumnsError, match=r"short lacks required columns \['last'\]"
    ):
        salvage_json(spark, folder, TEXTS_SCHEMA, ["id", "last"])


def test_salvage_job_output_is_readable_by_downstream_jobs(spark, tmp_path, caplog):
    command = ["salvage", "--input", str(tmp_path), "--output", str(tmp_path / "out")]
    with pytest.raises(MissingSourceError, match="scored_news.json"):
        main(command, spark)

    article = {
        "date": "2024-01-02T00:00:00.000",
        "ticker": "A",
        "text": "up",
        "sentiment_label": "positive",
    }
    article |= zip(PROBABILITY_COLUMNS, [math.nan, 0, 0.1 + 0.2], strict=True)
    write_files(
        tmp_path, {"scored_news.json": json.dumps([article] * 3, indent=4)[:-30]}
    )
    with caplog.at_level(logging.WARNING):
        main(command, spark)
    salvaged_df = read_scored_news(spark, str(tmp_path / "out" / "salvaged"))
    expected = date(2024, 1, 2), None, 0.0, 0.1 + 0.2, 1
    assert_same_rows(
        salvaged_df.select("date", *PROBABILITY_COLUMNS, "sentiment_score"),
        [expected] * 2,
        tolerance=0,
    )
    [quarantined] = spark.read.parquet(
        str(tmp_path / "out" / "damaged" / "scored_news")
    ).collect()
    assert (quarantined.brace, quarantined.reason) == (
        3,
        "cut_short",
    ) and "Set 1 damaged part(s)" in caplog.text
