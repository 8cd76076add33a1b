"""Tests for recovering valid records from malformed multiline CSV. All data is synthetic and intentionally corrupt."""

import logging
import random
from datetime import date

import pytest

from marketmood.operators import lookup, ordering
from marketmood.schemas import LONG, STRING, build_schema
from marketmood.sources.csv_files import salvage_csv
from tests.helpers import assert_same_rows, assert_scalable_plan
from tests.test_record_files import (
    MAX_PARTITION_BYTES_SETTING,
    TEXTS_SCHEMA,
    to_csv_bytes,
    generate_adversarial_rows,
)


def find_record_end(lines, start, expected_fields):
    """Return the last line index of the record beginning at ``start``, or ``start`` if the record is malformed."""
    state, field_count = "start", 1
    for line_index in range(start, len(lines)):
        for character in lines[line_index]:
            if character == '"':
                state = {
                    "start": "quoted",
                    "quoted": "closed",
                    "closed": "quoted",
                    "plain": "plain",
                }[state]
            elif state == "closed" and character != ",":
                return start
            elif state != "quoted":
                state, field_count = (
                    ("start", field_count + 1)
                    if character == ","
                    else ("plain", field_count)
                )
        if state != "quoted":
            return line_index if field_count == expected_fields else start
    return start


def reference_records(lines, expected_fields):
    start = 1
    while start < len(lines):
        end = find_record_end(lines, start, expected_fields)
        if lines[start]:
            yield start + 1, "\n".join(lines[start : end + 1])
        start = end + 1


def test_parallel_read_matches_sequential_parser(
    spark, tmp_path, set_option, monkeypatch
):
    set_option(MAX_PARTITION_BYTES_SETTING, 5_000)
    set_option(lookup.BROADCAST_BYTES_KEY, 10_000)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    rng = random.Random(1)
    random_lines = [
        "".join(rng.choices(['"', '"', ",", "a", ',"', '",'], k=rng.randrange(5)))
        for _ in range(6_000)
    ]
    # These lines are ambiguous: they can either end a record or start one.
    ambiguous_lines = ['",a,b', *['a,b,"'] * 41, '"x', *['a,b,"'] * 40]
    lines = ["id,first,last", *random_lines, *ambiguous_lines]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    expected = list(reference_records(lines, 3))
    assert sum("\n" in text for _, text in expected) > 100
    result = salvage_csv(spark, str(tmp_path), TEXTS_SCHEMA)
    assert_scalable_plan(result)
    assert_same_rows(result.select("line_number", "line"), expected)


def test_malformed_records_do_not_affect_adjacent_records_or_files(spark, tmp_path):
    malformed_csv = 'id,first,last\n-1,a,"cut\n-2,a,b\n-3,"x\r\n\ny",z\nfour,"x\ny",z\n-5,a,b,c\n-6\n-7,a,"end'
    (tmp_path / "a.csv").write_bytes(malformed_csv.encode())
    (tmp_path / "b.csv").write_bytes(b'\nid,first,last\n-8,a,5 inch"\n')
    (tmp_path / "c.csv").write_bytes(
        b"\xef\xbb\xbf"
        + to_csv_bytes([TEXTS_SCHEMA.names, *generate_adversarial_rows(300)])
    )
    (tmp_path / "d.csv").write_bytes(b"")
    rows = salvage_csv(spark, str(tmp_path), TEXTS_SCHEMA).collect()
    expected_valid = [
        (-2, "a", "b"),
        (-3, "x\r\n\ny", "z"),
        (-8, "a", '5 inch"'),
        *generate_adversarial_rows(300),
    ]
    assert_same_rows([row[:3] for row in rows if not row.damage], expected_valid)
    expected_errors = [
        (2, "open_quote"),
        (7, "bad_id"),
        (9, "extra_field"),
        (10, "missing_field"),
        (11, "open_quote"),
    ]
    assert_same_rows(
        [(row.line_number, row.damage) for row in rows if row.damage], expected_errors
    )


@pytest.mark.parametrize(
    ("content", "rows"),
    [(b"", []), (b'id,note\r1,"a\rb"\r2,\r', [(1, "a\rb"), (2, None)])],
)
def test_handles_empty_file_and_cr_line_endings(spark, tmp_path, content, rows):
    (tmp_path / "a.csv").write_bytes(content)
    assert_same_rows(
        salvage_csv(spark, str(tmp_path), build_schema(id=LONG, note=STRING)).select(
            "id", "note"
        ),
        rows,
    )
