"""Tests for reading CSV files with differing headers. All data is synthetic, and some is intentionally corrupt."""

from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from marketmood.schemas import MissingColumnsError
from marketmood.sources.csv_files import read_csv, read_csv_lines, salvage_csv
from marketmood.sources.record_files import MalformedFileError
from tests.helpers import assert_same_rows
from tests.test_record_files import (
    MAX_PARTITION_BYTES_SETTING,
    TEXTS_SCHEMA,
    to_csv_bytes,
    generate_adversarial_rows,
)


@pytest.mark.parametrize("read", [read_csv, salvage_csv])
def test_column_order_does_not_affect_parsed_rows(spark, tmp_path, set_option, read):
    set_option(MAX_PARTITION_BYTES_SETTING, 1_500)
    rows = generate_adversarial_rows(40)
    for num_extra_columns, column_order in enumerate(permutations(range(3))):
        header = [
            *["odd, name"] * num_extra_columns,
            *(TEXTS_SCHEMA.names[index] for index in column_order),
            "id",
        ]
        records = (
            [
                *"x" * num_extra_columns,
                *(row[index] for index in column_order),
                "second id",
            ]
            for row in rows
        )
        (tmp_path / f"{num_extra_columns}.csv").write_bytes(
            to_csv_bytes([header, *records])
        )
    (tmp_path / "empty.csv").write_bytes(b"")
    assert_same_rows(
        read(spark, str(tmp_path), TEXTS_SCHEMA, mixed_headers=True).select(
            TEXTS_SCHEMA.names
        ),
        rows * 6,
    )


@pytest.fixture
def unequal_widths(tmp_path):
    (tmp_path / "a.csv").write_text("id,first,last\n1,a,z\n2,a,z,x\n")
    (tmp_path / "b.csv").write_text("last,more,first,id\nz,x,a,3\nz,a,4\nz,x,a,five\n")
    return str(tmp_path)


@pytest.mark.parametrize("read", [read_csv_lines, salvage_csv])
def test_records_are_validated_against_their_own_file_header(
    spark, unequal_widths, read
):
    result = read(spark, unequal_widths, TEXTS_SCHEMA, mixed_headers=True).select(
        "id", "damage"
    )
    assert_same_rows(
        result,
        [
            (1, None),
            (2, "extra_field"),
            (3, None),
            (None, "missing_field"),
            (None, "bad_id"),
        ],
    )


def test_malformed_record_raises_with_mixed_headers(spark, unequal_widths):
    with pytest.raises(PySparkException, match=r"Record 2 of .*csv is damaged"):
        read_csv(spark, unequal_widths, TEXTS_SCHEMA, mixed_headers=True).count()


def test_reads_files_when_headers_exceed_broadcast_limit(
    spark, unequal_widths, set_broadcast_budget
):
    set_broadcast_budget(0)
    result = read_csv_lines(spark, unequal_widths, TEXTS_SCHEMA, mixed_headers=True)
    assert_same_rows(
        result.filter("damage IS NULL").select(TEXTS_SCHEMA.names),
        [(1, "a", "z"), (3, "a", "z")],
    )


@pytest.mark.parametrize(
    ("content", "error", "complaint"),
    [
        (
            b"id,first\n1,a\n",
            MissingColumnsError,
            r"c.csv lacks required columns \['last'\]",
        ),
        (b'id,first,last,"x"y\n', MalformedFileError, "c.csv has a damaged header"),
        (
            b"id,first,last,more\r1,a,z,x\r",
            MalformedFileError,
            "unlike the other files",
        ),
    ],
)
def test_incompatible_file_raises_descriptive_error(
    spark, tmp_path, unequal_widths, content, error, complaint
):
    (tmp_path / "c.csv").write_bytes(content)
    with pytest.raises(error, match=complaint):
        read_csv(spark, unequal_widths, TEXTS_SCHEMA, mixed_headers=True)
