"""Tests for parallel reads of large CSV and JSON files. All data is synthetic, and much is intentionally corrupt."""

import csv
import gzip
import io
import json
import logging
import random
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from marketmood.operators import lookup
from marketmood.operators.watchlist import Watchlist
from marketmood.plans import collection
from marketmood.plans.collection_sql import ARTICLES_IN_FEED_ORDER_SQL
from marketmood.schemas import (
    LONG,
    RAW_NEWS_SCHEMA,
    STRING,
    MissingColumnsError,
    build_schema,
)
from marketmood.sources.csv_files import read_csv
from marketmood.sources.json_files import read_json_records
from marketmood.sources.price_files import PriceFiles
from marketmood.sources.record_files import MalformedFileError
from marketmood.sources.record_syntax import CSV_SYNTAX, JSON_SYNTAX
from marketmood.stages.convert import convert_news
from tests import samples
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan

TEXTS_SCHEMA = build_schema(id=LONG, first=STRING, last=STRING)
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
NEWS_HEADER = "datetime,related,headline,summary,url,source\n"
# Text fragments that resemble field and record delimiters.
ADVERSARIAL_FRAGMENTS = [
    *'",\\\n\r {}[]é🚀a',
    '""',
    "\r\n",
    "\n\n",
    '\n7,"x",y\n',
    '"},\n  {"id": 7',
    '\\"',
]


def generate_adversarial_rows(count):
    rng = random.Random(count)
    texts = [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(1, 8)))
        for _ in range(count)
    ]
    texts[count // 2] = "no quotes,for many splits {\n" * 20
    return [(row_id, text, rng.choice(texts)) for row_id, text in enumerate(texts)]


def to_csv_bytes(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def scan_text(syntax, text, in_quotes):
    segments = [segment.encode() for segment in text.split(syntax.delimiter)]
    return syntax.scan(
        np.frombuffer(b"".join(segments), np.uint8),
        np.cumsum([0, *map(len, segments)]),
        in_quotes,
    )


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('"",a\n\r', max_size=25), st.booleans())
def test_csv_scan_matches_reference_state_machine(text, in_quotes):
    state = "quoted" if in_quotes else "start"
    expected = []
    for character in text + "\n":
        if character == '"':
            state = {
                "start": "quoted",
                "quoted": "closed",
                "closed": "quoted",
                "plain": "plain",
            }[state]
        elif state != "quoted":
            state = "start" if character in ",\n" else "plain"
        expected += [state == "quoted"] * (character == "\n")
    assert scan_text(CSV_SYNTAX, text, in_quotes).in_quotes.tolist() == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.recursive(
            st.text('"\\{}a', max_size=6),
            lambda inner: st.dictionaries(st.just("}"), inner),
        )
    )
)
def test_json_scan_finds_array_element_boundaries(values):
    text = json.dumps([{"value": value} for value in values])
    scan = scan_text(JSON_SYNTAX, text, False)
    boundaries = (
        np.flatnonzero(
            scan.may_end & (np.cumsum(scan.nesting) + JSON_SYNTAX.first_depth == 0)
        )
        + 1
    )
    elements = [
        "{" + "{".join(segments).rstrip(", ]")
        for segments in np.split(text.split("{"), boundaries)[1:-1]
    ]
    assert [json.loads(element)["value"] for element in elements] == values


@pytest.mark.parametrize(("count", "split_bytes"), [(20, 61), (3_000, 9_000)])
def test_single_csv_file_is_read_in_parallel(
    spark, tmp_path, set_option, count, split_bytes
):
    set_option(MAX_PARTITION_BYTES_SETTING, split_bytes)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rows = generate_adversarial_rows(count)
    (tmp_path / "a.csv").write_bytes(
        b"\xef\xbb\xbf"
        + b"\r\n" * 30
        + to_csv_bytes([TEXTS_SCHEMA.names, *rows])
        + b"\n\n"
    )
    result = read_csv(spark, str(tmp_path), TEXTS_SCHEMA, position="place")
    # Change the split size to simulate executors being added or removed between passes.
    set_option(MAX_PARTITION_BYTES_SETTING, 1 << 20)
    assert_same_rows(
        result, [(*row, position) for position, row in enumerate(rows, start=1)]
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    assert count_nonempty_partitions(result) > 5 or count < 100


def test_records_stay_intact_when_split_metadata_exceeds_broadcast_limit(
    spark, tmp_path, set_option, monkeypatch
):
    set_option(MAX_PARTITION_BYTES_SETTING, 2_000)
    set_option(lookup.BROADCAST_BYTES_KEY, 0)
    monkeypatch.setattr(lookup, "HOT_KEYS", 2)
    (tmp_path / "a.csv").write_bytes(
        to_csv_bytes([TEXTS_SCHEMA.names, *generate_adversarial_rows(400)])
    )
    assert_same_rows(
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA), generate_adversarial_rows(400)
    )


def test_positions_are_sequential_across_files_in_name_order(
    spark, tmp_path, either_lookup
):
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'id,first,last\n3,"x\ny",\n'))
    (tmp_path / "a b.csv").write_bytes(b'id,first,last\n1,a 5" disk,""\n\n2,caf\xe9,z')
    (tmp_path / "c.csv").write_bytes(b"")
    expected = [(1, 'a 5" disk', "", 1), (2, "caf�", "z", 2), (3, "x\ny", None, 4)]
    assert_same_rows(
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA, position="place"), expected
    )


@pytest.mark.parametrize("split_bytes", [16, 1 << 20])
def test_unclosed_quote_in_last_column_raises(spark, tmp_path, set_option, split_bytes):
    set_option(MAX_PARTITION_BYTES_SETTING, split_bytes)
    (tmp_path / "a.csv").write_text('id,first,last\n1,a,b\n2,a,"open\n3,a,b\n4,a,b\n')
    with pytest.raises(MalformedFileError, match="a.csv ends inside a quoted field"):
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA)


def test_malformed_record_raises_regardless_of_downstream_query(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,first,last\n1,a,"open\n2,a,"b"\n3,a,b\n')
    with pytest.raises(
        PySparkException, match=r"Record 1 of .*a.csv is damaged \(open_quote\)"
    ):
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA).filter("last IS NOT NULL").count()


def test_supports_carriage_return_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'id,first,last,more\r1,"a\rb",c,d\r\r2,,,\r')
    assert_same_rows(
        read_csv(spark, str(tmp_path), TEXTS_SCHEMA),
        [(1, "a\rb", "c"), (2, None, None)],
    )


@pytest.mark.parametrize(
    ("count", "split_bytes", "indent"), [(20, 90, None), (3_000, 40_000, 4)]
)
def test_single_json_array_is_read_in_parallel(
    spark, tmp_path, set_option, count, split_bytes, indent
):
    set_option(MAX_PARTITION_BYTES_SETTING, split_bytes)
    rows = generate_adversarial_rows(count)
    records = [
        {"inner": [{"id": {}}], **dict(zip(TEXTS_SCHEMA.names, row, strict=True))}
        for row in rows
    ]
    (tmp_path / "a.json").write_text(
        json.dumps(records, indent=indent, ensure_ascii=False), "utf-8"
    )
    result = read_json_records(
        spark, str(tmp_path), TEXTS_SCHEMA, TEXTS_SCHEMA.names, position="place"
    )
    assert_same_rows(
        result, [(position, *row) for position, row in enumerate(rows, start=1)]
    )
    assert count_nonempty_partitions(result) > 5 or count < 100


@pytest.mark.parametrize(
    "damaged",
    [
        "[",
        '[{"id": 1}',
        '[{"id": 1},\n{',
        '[{"id": 1}, {"first": "a}]',
        '[{"id": 1}}, {{"id": 2}]',
        '[{"id": 1}, 2]',
    ],
)
def test_truncated_json_array_raises(spark, tmp_path, damaged):
    (tmp_path / "a.json").write_text(damaged)
    with pytest.raises(
        (MalformedFileError, PySparkException), match="a.json is cut short"
    ):
        read_json_records(spark, str(tmp_path), TEXTS_SCHEMA).count()


def test_news_conversion_preserves_source_order(spark, odd_dir, tmp_path, set_option):
    set_option(MAX_PARTITION_BYTES_SETTING, 8_000)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    tables = samples.generate_edge_case_tables()
    folder = samples.write_tables(tmp_path / "in", {"watchlist": tables["watchlist"]})
    feed = [RAW_NEWS_SCHEMA.names[1:], *(row[1:-1] for row in tables["news_feed"])]
    lines = (
        ",".join(
            "" if field is None else '"' + field.replace('"', '""') + '"'
            for field in row
        )
        for row in feed
    )
    (tmp_path / "in" / "news_feed.csv").write_bytes("\n".join(lines).encode())
    articles = collection.convert_news_file(spark, folder, str(tmp_path / "out"))
    assert_matches_sql(articles, ARTICLES_IN_FEED_ORDER_SQL, odd_dir)

    [output_file] = (tmp_path / "out").glob("[!.]*")
    expected = [
        row.asDict() for row in articles.orderBy("position").drop("position").collect()
    ]
    assert json.loads(output_file.read_bytes()) == [
        {**row, "date": f"{row['date']}T00:00:00.000"} for row in expected
    ]


def test_news_conversion_overwrites_output_only_for_valid_input(spark, table, tmp_path):
    source = tmp_path / "feed.csv"
    target = tmp_path / "news.json"

    def convert(content):
        source.write_text(content)
        return convert_news(
            spark, str(source), str(target), Watchlist(table([("A",)], "ticker string"))
        ).count()

    assert convert(NEWS_HEADER + "0,B,h,s,u,w\n") == 0 and not target.exists()
    assert convert(NEWS_HEADER + "0,A,h,s,u,w\n") == 1
    with pytest.raises(MalformedFileError):
        convert(NEWS_HEADER + '0,A,h,s,u,"w\n0,A,h,s,u,w\n')
    with pytest.raises(MissingColumnsError, match="summary"):
        convert("datetime,related,headline,url,source\n")
    assert len(json.loads(target.read_text())) == 1
    assert convert(NEWS_HEADER) == 0 and json.loads(target.read_text()) == []


def test_quoted_price_files_are_parsed_with_per_file_headers(
    spark, table, tmp_path, caplog
):
    files = {
        "A": '"Date","Name","Open",High,Low,"Close","Volume"\r\n"2024-01-02","Acme, ""Inc.""\r\n\\",1,2,3,"4",5\r\n',
        "B": '\nPrice,Volume,Close,Low,High,Open,"Two\nlines"\n2024-01-03,5,4,3,2,1\n2024-01-04,"1,000",4,3,2,1\n',
        "OPEN": 'Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,1\n2024-01-03,1,1,1,1,"1\n',
        "STRAY": 'Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,1,"1\n2024-01-03,1,1,1,1,"1"\n',
    }
    for ticker, content in files.items():
        (tmp_path / f"{ticker}_prices.csv").write_bytes(content.encode())
    prices = PriceFiles.read(
        spark, str(tmp_path), table(zip([*files, "GONE"]), "ticker string")
    )
    with caplog.at_level(logging.WARNING):
        bars = prices.rows(with_extras=True).drop("line_id", "adj_close")
    extras = {"A": {"Name": 'Acme, "Inc."\r\n\\'}, "B": {"Two\nlines": None}}
    values = 1.0, 2.0, 3.0, 4.0, 5.0
    assert_same_rows(
        bars,
        [
            (name, date(2024, 1, day), *values, extras[name])
            for day, name in enumerate("AB", 2)
        ],
    )
    assert (
        "2 price file(s) (open_quote)" in caplog.text
        and "1 price file(s) (missing)" in caplog.text
    )


def test_line_endings_are_detected_per_price_file(spark, tmp_path):
    lines = [
        'Date,Open,High,Low,Close,Volume,"Odd\rname"',
        "2024-01-02,1,2,3,4,5,x",
        '"2024-01-03",1,2,3,6,5,x',
        "",
    ]
    endings = {"FEED": "\n", "BOTH": "\r\n", "RETURN": "\r"}
    for ticker, ending in endings.items():
        (tmp_path / f"{ticker}_prices.csv").write_bytes(ending.join(lines).encode())
    bars = PriceFiles.read(spark, str(tmp_path)).rows().select("ticker", "close")
    assert_same_rows(
        bars, [(ticker, close) for ticker in endings for close in (4.0, 6.0)]
    )
