"""Tests for URL filtering against a brute-force reference implementation. All URLs are synthetic."""

import itertools
import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from marketmood.llm import queries
from marketmood.llm.queries_sql import URL_VERDICTS_SQL
from marketmood.llm.url_filter import apply_url_rules
from tests.helpers import assert_matches_sql, assert_same_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
RULES = [
    *queries.URL_RULES,
    ("a.example.net", "/", "block"),
    ("net", "/en/very/long/path", "block"),
]
HOSTS = [
    "example.net",
    "A.Example.NET",
    "x.y.example.com",
    "badexample.com",
    "net",
    "planet",
    "É.org",
    "a.net:80",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/en/very/long/path/x",
    "/de/é?x=/en/",
    "/fr/#top",
    "?q=http://a.net/",
]
URLS = [
    None,
    "",
    "example.net/en/",
    "://net/",
    "http://a.net/" + "x" * 50_000,
    "http://" + "a." * 9000 + "net/\n",
]
URLS += [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]


def reference_verdict(url, rules):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])


@pytest.fixture
def pages(table):
    return table([(url,) for url in URLS], "url string")


def test_verdicts_match_brute_force(table, pages):
    assert_same_rows(
        apply_url_rules(pages, table(RULES, RULES_SCHEMA)),
        [(url, *reference_verdict(url, RULES)) for url in URLS],
    )


def test_rules_over_broadcast_budget_are_applied_without_shuffle_or_join(
    table, set_broadcast_budget
):
    set_broadcast_budget(0)
    rules = [*RULES, *((f"site{i}.net", "/", "allow") for i in range(3_000))]
    urls = [*URLS, *(f"http://www.site{i}.net/" for i in range(0, 4_000, 7))]
    result = apply_url_rules(
        table(zip(urls), "url string"), table(rules, RULES_SCHEMA), file_rules=500
    )
    assert_same_rows(result, [(url, *reference_verdict(url, rules)) for url in urls])
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Join" not in get_physical_plan(result)


def test_hash_collisions_do_not_affect_verdicts(table, pages):
    result = apply_url_rules(
        pages, table(RULES, RULES_SCHEMA), digest=lambda rule: xxhash64(rule) % 2
    )
    assert_same_rows(result, [(url, *reference_verdict(url, RULES)) for url in URLS])
    assert "Exchange" not in get_physical_plan(result)


def test_handles_edge_case_rules_duplicate_rows_and_column_name_collisions(table):
    edge_case_rules = [
        ("A.com", None, "allow"),
        ("a.com", "", "block"),
        (None, "/", "allow"),
        ("b.com", "/", None),
    ]
    urls = [("http://a.com",), ("http://a.com",), ("http://b.com/",)]
    pages_df = table(urls, "url string").withColumns(
        {"Host": lit(1), "found": lit(2), "page": lit(3)}
    )
    result = apply_url_rules(
        pages_df, table(edge_case_rules, RULES_SCHEMA), default="review"
    ).drop("url", "path")
    assert_same_rows(
        result,
        [(2, 3, "a.com", "a.com", "block")] * 2 + [(2, 3, "b.com", None, "review")],
    )


def test_empty_tables(table, pages):
    assert apply_url_rules(pages.limit(0), table(RULES, RULES_SCHEMA)).collect() == []
    assert_same_rows(
        apply_url_rules(pages, table([], RULES_SCHEMA))
        .select("rule", "verdict")
        .distinct(),
        [(None, "allow")],
    )


def test_url_verdicts_query_matches_reference_and_sql(spark, data_dir):
    urls = (
        queries.read_corpus_table(spark, data_dir, "pages")
        .select("page_id", "url")
        .collect()
    )
    expected = [
        (page_id, *reference_verdict(url, queries.URL_RULES)) for page_id, url in urls
    ]
    result = queries.url_verdicts(spark, data_dir)
    assert_same_rows(result, expected)
    assert_matches_sql(result, URL_VERDICTS_SQL, data_dir)
