"""Tests for column expressions against hand-computed results. All texts and addresses are synthetic."""

import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from marketmood.functions import dates, labels, numbers, text


@pytest.fixture
def check(table):
    """Return a helper that asserts an expression maps each input to its expected output."""

    def assert_cases(expression, cases, data_type="string"):
        pairs = list(cases.items()) if isinstance(cases, dict) else cases
        input_df = table([(value,) for value, _ in pairs], f"value {data_type}")
        results = [
            result for (result,) in input_df.select(expression(col("value"))).collect()
        ]
        assert [
            (value, result) for (value, _), result in zip(pairs, results, strict=True)
        ] == pairs

    return assert_cases


def test_epoch_seconds_parse_to_utc_date(check):
    cases = {
        "1704153599": date(2024, 1, 1),
        " 1704153600.0 ": date(2024, 1, 2),
        "86399.99999999999999999": date(1970, 1, 1),
        "0": date(1970, 1, 1),
        "-0.00": date(1970, 1, 1),
        "-0.001": date(1969, 12, 31),
        "-86400": date(1969, 12, 31),
        "0" * 40 + "86400": date(1970, 1, 2),
        "9214646399": date(2261, 12, 31),
        "-9214560000": date(1678, 1, 1),
    }
    check(dates.publication_day, cases)


def test_iso_timestamps_parse_to_date_ignoring_utc_offset(check):
    suffixes = [
        "",
        " 15:30:00",
        "T23:59:59.123456789",
        "T23:59:59Z",
        "T23:30:00-08:00",
        " 00:10:00.5+09:00",
    ]
    check(
        dates.publication_day,
        {f"2024-02-29{suffix}": date(2024, 2, 29) for suffix in suffixes},
    )


def test_malformed_or_out_of_range_publication_times_are_invalid(check):
    epoch_strings = [
        "1704153600000",
        "9214646400",
        "-9214560000.5",
        "9" * 30,
        "-9223372036854775808.5",
        "+5",
        "1e9",
        "5.",
    ]
    date_strings = [
        "2023-02-29",
        "2024-13-01",
        "2024-1-2",
        "1677-12-31",
        "2262-01-01",
        "0000-01-01",
        "2024-01-02Z",
    ]
    timestamp_strings = [
        "2024-01-02T24:00:00",
        "2024-01-02 10:60:00",
        "2024-01-02T10:00",
        "2024-01-02T10:00:00+0900",
    ]
    invalid = [
        None,
        "",
        "soon",
        "١٢٣",
        "\t5",
        "5\n",
        *epoch_strings,
        *date_strings,
        *timestamp_strings,
    ]
    check(dates.publication_day, dict.fromkeys(invalid))
    check(
        dates.publication_format,
        {**dict.fromkeys(invalid, "invalid"), " 5 ": "epoch", "2024-01-02": "text"},
    )


def test_date_format_is_tried_only_when_required_separators_are_present(check):
    assert "contains" in str(dates.publication_day(col("value"), ["dd/MM/yyyy"]))
    cases = dict.fromkeys(
        ["07/03/2024", "Mar 7, 2024", "7 Mar 2024", "7 Mar, 2024"], date(2024, 3, 7)
    )
    formats = ["dd/MM/yyyy", "MMM d, yyyy", "d MMM[,] yyyy"]
    check(
        lambda value: dates.publication_day(value, formats),
        {**cases, "Mar 7 2024": None},
    )


def test_fallback_date_formats_are_tried_in_order(check):
    cases = {
        "2 Jan 2024": date(2024, 1, 2),
        "01/02/2024 23:59": date(2024, 1, 2),
        "0": date(1970, 1, 1),
    }
    invalid = dict.fromkeys(
        ["31 Feb 2024", "2 Jan 1024", "2 Jan 2024 or so", "2 Jan 24", "soon"]
    )
    check(
        lambda value: dates.publication_day(value, ["d MMM yyyy", "MM/dd/yyyy HH:mm"]),
        {**cases, **invalid},
    )


def test_month_is_extracted_in_utc(check):
    cases = {datetime(2024, 12, 31, 23, 59, tzinfo=timezone.utc): "2024-12"}
    check(
        dates.utc_month,
        {**cases, datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc): "1969-12"},
        "timestamp",
    )


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "1d", "0x10", "1.2.3", "-", "\t1", "1 2"]
    )
    check(
        numbers.parse_number, {" +1. ": 1.0, "-.5": -0.5, "9.7E+02": 970.0, **invalid}
    )


def test_normalization_strips_matches_without_inserting_spaces(check):
    cases = {
        None: "",
        "Year-on-year Q3": "yearonyear q",
        "ir@mail.example": "irexample",
        "awwww nice": "a nice",
        "http www": "http www",
        "see HTTP://x.example/a\u00a0now": "see \u00a0now",
        "@tophttp://x.example rest": " rest",
        "@josé_2² café…": " café…",
        "@jose\u0301s": "\u0301s",
        "x² ٣４ ½": "x²  ½",
        "ΟΔΟΣ İ": "οδος i\u0307",
    }
    check(text.normalize_text, cases)


def test_normalization_matches_steps_applied_sequentially(table):
    rng, fragments = random.Random(0), [*"@#_.: \xa0hwa1²٣É", "http", "WWW", "ht", "tp"]
    texts_df = table(
        [
            ("".join(rng.choices(fragments, k=rng.randrange(10))),)
            for _ in range(50_000)
        ],
        "value string",
    )
    expected_col = col("value")
    for step in (
        text.lower_text,
        text.strip_urls,
        text.strip_tags,
        text.strip_punctuation,
        text.strip_digits,
    ):
        expected_col = step(expected_col)
    assert (
        texts_df.filter(text.normalize_text(col("value")) != expected_col).collect()
        == []
    )


def test_very_long_tokens_do_not_cause_regex_stack_overflow(check):
    cases = {f"{prefix}{'é' * 300_000} end": ["end"] for prefix in ("#", "http")}
    check(
        lambda value: text.tokenize(text.normalize_text(value)),
        {**cases, "a🚀" * 200_000: ["a🚀" * 200_000]},
    )


def test_tokenizer_splits_quotes_and_contractions(check):
    cases = {
        "": [],
        " \u00a0\u3000\u0085\n": [],
        "«a»b’s": ["«", "a", "»", "b", "’", "s"],
        "cannot gimme “gonna” wanna": [
            "can",
            "not",
            "gim",
            "me",
            "“",
            "gon",
            "na",
            "”",
            "wan",
            "na",
        ],
        "cannoté scannot gottagotta": ["cannoté", "scannot", "gottagotta"],
        "up🚀 a\u200bb": ["up🚀", "a\u200bb"],
    }
    check(text.tokenize, cases)


def test_label_decoding_and_polarity(check):
    check(
        labels.decode_label,
        {0: "negative", 1: "neutral", 2: "positive", 3: None, -1: None, None: None},
        "int",
    )
    check(
        lambda code: labels.decode_label(code, ["negative", "positive", "neutral"]),
        {1: "positive"},
        "int",
    )
    check(
        labels.label_polarity,
        {"negative": -1, "neutral": 0, "positive": 1, "Positive": None, None: None},
    )


def test_most_probable_label_returns_first_label_on_tie(check):
    cases = [
        ([0.4, 0.4, 0.2], "negative"),
        ([0.2, 0.4, 0.4], "neutral"),
        ([0.1, 0.2, 0.7], "positive"),
    ]
    check(labels.most_probable_label, cases, "array<double>")
