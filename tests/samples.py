"""Small input tables for tests. All tickers, texts and URLs are synthetic, and many rows are intentionally malformed."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketmood.schemas import (
    ARCHIVED_ARTICLES_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    LABELS,
    STRING,
    TIMESTAMP,
    build_schema,
)

NAN, INF = float("nan"), float("inf")
START_DATE = date(2023, 9, 1)

SCHEMAS = {
    **INPUT_TABLE_SCHEMAS,
    "news_feed": build_schema(INPUT_TABLE_SCHEMAS["news_feed"], received_at=TIMESTAMP),
    "scored_news": build_schema(ARCHIVED_ARTICLES_SCHEMA, scored_at=TIMESTAMP),
    "price_bars": build_schema(INPUT_TABLE_SCHEMAS["price_bars"], fetched_at=TIMESTAMP),
    "coded_posts": build_schema(INPUT_TABLE_SCHEMAS["coded_posts"], origin=STRING),
}

STOP_WORDS = ["a", "at", "down", "not", "the", "the", "don't", "Said", "can", "has"]
NOUN_LEMMAS = "profit loss box wolf city man glass glasses ax axis axe church wish quiz ha new news café leaf".split()
IRREGULAR_NOUNS = [
    ("axes", "axis"),
    ("axes", "ax"),
    ("axes", "ax"),
    ("leaves", "leave"),
    ("data", "datum"),
]
SENTIMENT_KEYWORDS = {
    "negative": ["losses", "slump"],
    "neutral": ["steady", "boxes"],
    "positive": ["profits", "surge"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "the 2024 !!!",
    "Profits ROSE 12% at https://x.example/a @bob #bull $ABC",
    '  "quoted", back\\slash\\" and\nnew\r\nlines\r  ',
    "«Cafés» “cannot” gonna\u00a0wanna\u3000cannoté x² ٣٤ 报告 🚀",
    "axes leaves data wolves cities women glasses churches news has",
    "null",
    "#",
    "slump " * 60 + "surge " * 90,
]


def day(offset: int) -> date:
    return START_DATE + timedelta(days=offset)


def make_timestamp(offset: int, hour: int = 23) -> datetime:
    return datetime.combine(day(offset), time(hour), timezone.utc)


def random_walk(length: int, seed: int = 0) -> list[float]:
    """Generate closing prices with strongly autocorrelated AR(1) returns."""
    rng = random.Random(seed)
    closes = [100.0]
    daily_return = 0.0
    while len(closes) < length:
        daily_return = 0.7 * daily_return + rng.gauss(0, 0.005)
        closes.append(closes[-1] * (1 + daily_return))
    return closes


def make_bar_rows(ticker: str, closes: Sequence[float], step: int = 1) -> list[tuple]:
    """Build rows of ticker, date and OHLCV values from closing prices."""
    return [
        (ticker, day(i * step), close, close + 1, close - 1, close, 1000.0 + i)
        for i, close in enumerate(closes)
    ]


def generate_labeled_text(rng: random.Random, label: str) -> str:
    words = [
        rng.choice(SENTIMENT_KEYWORDS[label]),
        *rng.choices(["firm", "market", "today", "the", "cities", "café"], k=4),
    ]
    return " ".join(rng.sample(words, len(words)))


def _generate_price_bars(rng: random.Random) -> list[tuple]:
    closes_with_zeros = random_walk(120, seed=2)
    closes_with_zeros[30] = closes_with_zeros[70] = closes_with_zeros[71] = 0.0
    closes_with_zeros[90] = -5.0
    closes_by_ticker = {
        "AAA": random_walk(130, seed=1),
        "aaa ": closes_with_zeros,
        "FLAT": [7.1] * 60,
        "LATE": [7.1] * 65 + random_walk(60, seed=3),
        "": random_walk(53, seed=4),
        "é/=%🚀": random_walk(51, seed=5),
        "007": random_walk(50, seed=6),
        "ONE": [1.0],
    }
    rows = [
        row
        for ticker, closes in closes_by_ticker.items()
        for row in make_bar_rows(ticker, closes, step=4)
    ]
    raw_bars = [
        (*row, make_timestamp((row[1] - START_DATE).days + rng.choice([0] * 9 + [200])))
        for row in rows
    ]
    for ticker, bar_date, *values in rng.sample(
        [row for row in rows if row[0] in ("AAA", "aaa ")], 40
    ):
        values[rng.randrange(5)] = rng.choice(
            [None, NAN, INF, -INF, values[3] * 1.01, values[3] * 0.99]
        )
        raw_bars.append(
            (
                ticker,
                rng.choice([bar_date] * 5 + [None]),
                *values,
                make_timestamp(rng.randrange(100, 520)),
            )
        )
    raw_bars.append(("BROKEN", None, 1.0, 1.0, 1.0, 1.0, 1.0, make_timestamp(0)))
    rng.shuffle(raw_bars)
    return [(2**33 + i, *row) for i, row in enumerate(raw_bars)]


def _generate_news_feed(rng: random.Random) -> list[tuple]:
    edge_case_times = [
        None,
        "",
        "soon",
        "0",
        "-0.5",
        " 1704153599.0 ",
        "1704153600000",
        "2023-02-29",
        "2024-01-02T24:00:00",
    ]
    rows = []
    for i in range(300):
        offset = rng.randrange(500)
        valid_times = [
            str(int(make_timestamp(offset).timestamp())),
            f"{day(offset)}T23:30:00-08:00",
            str(day(offset)),
        ]
        ticker = rng.choice(["AAA"] * 5 + ["aaa ", "LATE", "aaa", "AAA,LATE", "", None])
        texts = [
            rng.choice(
                [
                    rng.choice(EDGE_CASE_TEXTS),
                    generate_labeled_text(rng, rng.choice(LABELS)),
                ]
            )
            for _ in range(2)
        ]
        published_at = rng.choice(valid_times * 9 + edge_case_times)
        received_at = make_timestamp(offset + rng.choice([-1, 0, 0, 90]))
        rows.append(
            (
                2**34 + i,
                published_at,
                ticker,
                *texts,
                rng.choice(["", "https://x.example"]),
                None,
                received_at,
            )
        )
    return rows


def _generate_scored_news(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(400):
        offset = rng.randrange(-10, 280) * 2
        article_date = rng.choice([day(offset)] * 20 + [None])
        ticker = rng.choice(["AAA"] * 4 + ["aaa ", "F1", "", "X", None])
        scores = [rng.choice([rng.random()] * 6 + [None, NAN, INF]) for _ in LABELS]
        label = rng.choice([*LABELS, *LABELS, "Positive", None])
        scored_at = make_timestamp(offset + rng.choice([0, 0, 1, 150]))
        rows.append(
            (
                i // 2,
                article_date,
                ticker,
                "",
                rng.choice(EDGE_CASE_TEXTS),
                None,
                "wire",
                label,
                *scores,
                scored_at,
            )
        )
    return rows + rows[:20]


def _generate_price_file_lines() -> list[tuple]:
    standard_header = "Date,Open,High,Low,Close,Volume"
    files = {
        "F1_prices.csv": [
            "",
            "Price,Close,High,Low,Open,Volume,Close",
            "Ticker,F1,F1,F1,F1,F1,F1",
            "Date,,,,,,",
            *(f"{day(i)},{10 + i},12,9,11,1e3,0" for i in range(30, 0, -2)),
            f"{day(2)} 00:00:00+02:00, 0 ,+1.,-.5,1E-2,5",
            f"{day(5)}T1,1,1,1,1e999,1",
            f"{day(7)},1d,1,1,1,1",
            f"{day(9)},1,1",
            f"{day(11)}x,1,1,1,1,1",
            "2023-02-30,1,1,1,1,1",
        ],
        "F2_prices.csv": [
            "Volume,Adj Close,Date,Open,Low,High,Close",
            f"5,NaN,{day(1)},1,2,3,4",
            f"5,4,{day(1)},1,2,3,4",
        ],
        "RAGGED_prices.csv": [
            standard_header,
            f"{day(1)},1,1,1,1,1",
            f"{day(2)},1,1,1,1,1,",
        ],
        "SHORT_prices.csv": [
            "Date,Open,High,Low,Close, Volume",
            f"{day(1)},1,1,1,1,1,1",
        ],
        "BARE_prices.csv": [standard_header],
        "BLANK_prices.csv": ["", ""],
        "AAA_prices.csv.bak": [standard_header, f"{day(1)},1,1,1,1,1"],
        "UNWATCHED_prices.csv": [standard_header, f"{day(1)},1,1,1,1,1"],
    }
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(i, *line) for i, line in enumerate(lines)][::-1]


def _generate_phrase_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "",
        "  ",
        "\t",
        "neutral",
        "neutral,",
        ",steady",
        "a,b,c",
        'neutral,"open',
        'neutral,"a""',
    ]
    lines += ["Positive,surge", "neutral,12"]
    lines += [
        '\xa0positive\t," café, ""surge"" "tail"s',
        '"negative",back\\slash "slump"',
        'neutral,""',
    ]
    lines += [
        f"{label},{generate_labeled_text(rng, label)}"
        for label in rng.choices(LABELS, [1, 3, 1], k=120)
    ]
    return [(i, line.encode("latin-1")) for i, line in enumerate(lines)]


def _generate_coded_posts(rng: random.Random) -> list[tuple]:
    posts = [(text, code) for text in EDGE_CASE_TEXTS for code in (0, 2)] + [
        ("surge", code) for code in (None, -1, 3)
    ]
    posts += [
        (generate_labeled_text(rng, LABELS[code]), code)
        for code in rng.choices(range(3), [1, 3, 1], k=180)
    ]
    return [(i, *post, rng.choice(["train", "valid"])) for i, post in enumerate(posts)]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all input tables, including nulls, duplicates, late-arriving rows and boundary values."""
    rng = random.Random(7)
    watchlist = "AAA AAA LATE FLAT 007 é/=%🚀 F1 F2 RAGGED SHORT BARE BLANK".split() + [
        "aaa ",
        "",
    ]
    vocabulary = [
        "profit",
        "<OOV>",
        "loss",
        "slump",
        "surge",
        "steady",
        "café",
        "<PAD>",
        "«",
    ]

    def random_vector(size: int, stddev: float) -> list[float]:
        return [rng.gauss(0, stddev) for _ in range(size)]

    return {
        "price_bars": _generate_price_bars(rng),
        "news_feed": _generate_news_feed(rng),
        "scored_news": _generate_scored_news(rng),
        "price_file_lines": _generate_price_file_lines(),
        "phrase_lines": _generate_phrase_lines(rng),
        "coded_posts": _generate_coded_posts(rng),
        "watchlist": [(ticker,) for ticker in watchlist],
        "stop_words": [(word,) for word in STOP_WORDS],
        "noun_lemmas": [(lemma,) for lemma in NOUN_LEMMAS],
        "irregular_nouns": IRREGULAR_NOUNS,
        "model_words": [
            (token, random_vector(100, 0.05 if token == "<PAD>" else 20))
            for token in vocabulary
        ],
        "model_units": [
            (label, random_vector(64, 0.1), 0.01) for label in reversed(LABELS)
        ]
        + [
            (f"h{unit:02}", random_vector(100, 0.1), rng.gauss(0, 0.1))
            for unit in reversed(range(64))
        ],
    }


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows of the named input table as one Parquet file."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write input tables to a directory and return its path."""
    for table_name, rows in tables.items():
        write_rows(directory / f"{table_name}.parquet", table_name, rows)
    return str(directory)
