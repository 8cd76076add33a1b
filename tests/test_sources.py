"""Tests for file readers and writers. All test data is synthetic, and much of it is deliberately malformed."""

import json
import logging
import random
from datetime import date

import pytest
from pyspark.errors import PySparkException

from marketmood.schemas import (
    BARS_SCHEMA,
    LONG,
    STRING,
    MissingColumnsError,
    build_schema,
)
from marketmood.sources import csv_files, json_files, raw_inputs
from marketmood.sources.record_files import MalformedFileError
from marketmood.sources.tables import read_table
from tests import samples
from tests.helpers import assert_same_rows

TEXTS_SCHEMA = build_schema(id=LONG, first=STRING, last=STRING)


def edge_case_rows():
    rng = random.Random(0)
    fragments = [*'",\\\n\r\t #\0\ufeff\u2028é🚀a', "\r\n", '""', "null", "[", "]"]
    texts = [
        *samples.EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2_000)),
    ]
    return [
        (row_id, text, rng.choice(texts))
        for row_id, text in enumerate([*texts, "long\n" * 100_000])
    ]


def test_csv_round_trip_preserves_all_characters(spark, table, tmp_path):
    csv_files.write_csv(table(edge_case_rows(), TEXTS_SCHEMA), str(tmp_path))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), TEXTS_SCHEMA), edge_case_rows()
    )
    assert_same_rows(
        csv_files.read_output_csv(spark, str(tmp_path), TEXTS_SCHEMA), edge_case_rows()
    )


def test_json_lines_round_trip_preserves_all_characters(spark, table, tmp_path):
    json_files.write_json_lines(table(edge_case_rows(), TEXTS_SCHEMA), str(tmp_path))
    assert_same_rows(
        json_files.read_json_lines(spark, str(tmp_path), TEXTS_SCHEMA), edge_case_rows()
    )


@pytest.mark.parametrize(
    ("count", "partitions"), [(0, 1), (3, 5), (300, 1), (2_012, 3)]
)
def test_json_array_files_are_valid_and_respect_record_limit(
    spark, table, tmp_path, count, partitions
):
    rows = edge_case_rows()[:count]
    json_files.write_json_arrays(
        table(rows, TEXTS_SCHEMA).repartition(partitions),
        str(tmp_path),
        records_per_file=100,
    )
    record_counts = [
        len(json.loads(path.read_text("utf-8"))) for path in tmp_path.glob("part-*")
    ]
    assert sum(record_counts) == count and max(record_counts) <= 100
    assert_same_rows(
        json_files.read_json_records(
            spark, str(tmp_path), TEXTS_SCHEMA, required=TEXTS_SCHEMA.names
        ),
        rows,
    )


@pytest.mark.parametrize(
    "as_text",
    [lambda record: json.dumps([record], indent=4), json.dumps],
    ids=["array", "lines"],
)
def test_missing_json_field_error_includes_file_name(spark, tmp_path, as_text):
    partial_record = {
        "date": "2024-01-02T00:00:00.000",
        "ticker": "A",
        "text": None,
        "sentiment_label": "negative",
    }
    partial_record |= {
        "sentiment_prob_negative": float("nan"),
        "sentiment_prob_neutral": 0.5,
    }
    complete_record = partial_record | {"sentiment_prob_positive": None}
    news_dir = tmp_path / "scored_news"
    news_dir.mkdir()
    (news_dir / "an array.json").write_text(
        "\n " + json.dumps([complete_record], indent=4)
    )
    (news_dir / "lines.json").write_text(
        f"{json.dumps(partial_record)}\n{json.dumps(complete_record)}\n"
    )
    news_df = raw_inputs.read_scored_news(spark, str(tmp_path))
    scores_df = news_df.select("date", "sentiment_prob_negative", "sentiment_score")
    assert_same_rows(scores_df, [(date(2024, 1, 2), None, -1)] * 3)

    (news_dir / "short.json").write_text(as_text(partial_record))
    with pytest.raises(
        MissingColumnsError, match="short.json.*sentiment_prob_positive"
    ):
        json_files.read_scored_archive(spark, str(news_dir))


@pytest.mark.parametrize(
    "damaged", ['1,"open,a\n2,"b",c', "1,a,b,extra", "1,short", "one,a,b"]
)
def test_malformed_csv_record_raises_error(spark, tmp_path, damaged):
    (tmp_path / "a.csv").write_text(f"id,first,last\n{damaged}\n3,c,d\n")
    with pytest.raises(PySparkException, match="Record 1 of .*a.csv is damaged"):
        csv_files.read_csv(spark, str(tmp_path), TEXTS_SCHEMA).collect()


def test_csv_line_reader_splits_input_and_preserves_valid_records(
    spark, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", 1_000)
    malformed_lines = {
        'a,1,"open': "open_quote",
        "a,2,b,x": "extra_field",
        "a,3": "missing_field",
        "a,four,b": "bad_id",
    }
    valid_lines = [f',{row_id},"say ""hi"", ok"' for row_id in range(200)]
    (tmp_path / "a.csv").write_text(
        "\r\n".join(["last,id,first", *malformed_lines, "", *valid_lines])
    )
    df = csv_files.read_csv_lines(spark, str(tmp_path), TEXTS_SCHEMA)
    assert df.rdd.getNumPartitions() > 3
    assert_same_rows(
        df.filter("damage IS NOT NULL").select("line", "damage"),
        malformed_lines.items(),
    )
    assert_same_rows(
        df.filter("damage IS NULL").select(TEXTS_SCHEMA.names),
        [(n, 'say "hi", ok', None) for n in range(200)],
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'last,extra,id,first\r\nz,e,1,"a\nb"\r\n')
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path), TEXTS_SCHEMA), [(1, "a\nb", "z")]
    )
    with pytest.raises(MissingColumnsError, match="absent"):
        csv_files.read_csv(
            spark, str(tmp_path), build_schema(TEXTS_SCHEMA, absent=STRING)
        )

    (tmp_path / "b.csv").write_text("first,extra,id,last\na,e,2,z\n")
    with pytest.raises(MalformedFileError, match="header"):
        csv_files.read_csv(spark, str(tmp_path), TEXTS_SCHEMA).collect()


def test_overwriting_bars_removes_stale_ticker_partitions(
    spark, table, tmp_path, set_option
):
    set_option("spark.sql.sources.partitionOverwriteMode", "dynamic")
    retained_rows = samples.make_bar_rows(
        "B.X", [0.1 + 0.2, 1e-300]
    ) + samples.make_bar_rows("007", [1.0])
    csv_files.write_bars_by_ticker(
        table(samples.make_bar_rows("A", [1.0]) + retained_rows, BARS_SCHEMA),
        str(tmp_path),
    )
    csv_files.write_bars_by_ticker(table(retained_rows, BARS_SCHEMA), str(tmp_path))
    assert sorted(path.parent.name for path in tmp_path.glob("*/*.csv")) == [
        "symbol=007",
        "symbol=B.X",
    ]
    assert_same_rows(
        csv_files.read_output_csv(spark, str(tmp_path), BARS_SCHEMA),
        retained_rows,
        tolerance=0,
    )


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", 1_000)
    (tmp_path / "a +b.txt").write_text(
        "".join(f"line {line_id}\n" for line_id in range(1_000))
    )
    lines_df = raw_inputs.read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df, [(line_id, "a +b.txt", f"line {line_id}") for line_id in range(1_000)]
    )


def test_price_files_load_identically_from_disk_and_lines_table(
    spark, odd_dir, tmp_path, caplog
):
    (tmp_path / "prices").mkdir()
    for _, file_name, line in sorted(
        samples.generate_edge_case_tables()["price_file_lines"]
    ):
        with open(tmp_path / "prices" / file_name, "a") as file:
            file.write(f"{line}\r\n")
    samples.write_tables(
        tmp_path, {"watchlist": samples.generate_edge_case_tables()["watchlist"]}
    )
    from_disk, from_table = (
        raw_inputs.read_price_files(spark, input_dir)
        for input_dir in (str(tmp_path), odd_dir)
    )

    with caplog.at_level(logging.WARNING):
        assert_same_rows(
            from_disk.rows().drop("line_id"), from_table.rows().drop("line_id")
        )
    assert "RAGGED_prices.csv" in caplog.text and "SHORT_prices.csv" in caplog.text
    audit = {row.ticker: row[1:] for row in from_disk.audit().collect()}
    assert audit["F1"] == ("loaded", 23, 4, 3, 16)
    assert audit["BARE"] == ("loaded", 0, 0, 0, 0)
    assert audit["RAGGED"] == ("ragged", 2, 0, 0, 0)
    assert audit["SHORT"] == ("bad_header", 1, 0, 0, 0)
    assert audit["BLANK"] == audit["AAA"] == ("missing", 0, 0, 0, 0)


def test_read_table_reports_missing_tables_and_columns(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError, match="watchlist.parquet"):
        read_table(spark, str(tmp_path), "watchlist")
    table([("A",)], "symbol string").write.parquet(str(tmp_path / "watchlist.parquet"))
    with pytest.raises(MissingColumnsError, match="ticker"):
        read_table(spark, str(tmp_path), "watchlist")
