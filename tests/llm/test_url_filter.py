"""Tests for URL filtering against hand-written cases and brute-force rule matching."""

import random
import re
from collections import Counter

import duckdb

from barledger.llm import url_filter
from barledger.llm.queries import URL_RULES, evaluate_url_rules
from barledger.llm.queries_sql import URL_VERDICTS
from barledger.llm.url_filter import classify_urls
from tests.llm.prose import (
    collect_multiset,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

RULE_SCHEMA = "host string, path string, verdict string"
RESULT_COLUMNS = ["url", "host", "path", "rule", "verdict"]

CASES = [
    (
        "https://A.Example.ORG/en/12?x#y",
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://É.com/de/\n#/fr/", "É.com", "/de/\n", "com/de/", "block"),
    ("a?b=://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
    ("file:///de/", "", "/de/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (f"x://{'a.' * 50_000}com/de/", f"{'a.' * 50_000}com", "/de/", "com/de/", "block"),
]


def test_parses_and_classifies_example_urls(spark):
    pages = with_conflicting_columns(
        table(spark, CASES * 2, "url string"), "host", "site", "rule", "prefix"
    )
    result = classify_urls(
        pages, with_conflicting_columns(table(spark, URL_RULES, RULE_SCHEMA))
    )
    assert collect_multiset(result.select(RESULT_COLUMNS)) == Counter(CASES * 2)
    assert result.first().site == "clutter"


def test_rule_precedence_with_colliding_prefixes(spark, any_scale, monkeypatch):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(0)

    def random_host_and_path(max_depth):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_depth)))

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [random_host_and_path(4) for _ in range(400)] + [("a.a", "/a")] * 200
    expected = []
    for host, path in url_parts:
        matches = [
            (
                len(rule_host + rule_path),
                verdict == "block",
                len(rule_host),
                rule_host + rule_path,
                verdict,
            )
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (f"x://{host}{path}", host, path, *max(matches, default=(None, "ask"))[-2:])
        )

    ignored_rules = [(None, "/", "block"), ("a", "/a", None)]
    pages = table(spark, expected, "url string")
    result = classify_urls(
        pages, table(spark, rules + ignored_rules, RULE_SCHEMA), default="ask"
    )
    assert collect_multiset(result) == Counter(expected)


def test_empty_tables_and_null_rule_path(spark):
    pages = table(spark, [("x://a.b",)], "url string")
    rules = [("B", None, "block")]
    assert classify_urls(pages, table(spark, rules, RULE_SCHEMA)).first()[-2:] == (
        "b",
        "block",
    )
    assert classify_urls(pages, table(spark, [], RULE_SCHEMA)).first()[-2:] == (
        None,
        "allow",
    )
    assert classify_urls(pages.limit(0), table(spark, rules, RULE_SCHEMA)).count() == 0


def test_query_matches_reference_sql_without_python_udfs(spark, data_dir):
    connection = duckdb.connect()
    result = evaluate_url_rules(spark, data_dir)
    connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
    assert collect_multiset(result) == Counter(connection.sql(URL_VERDICTS).fetchall())
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|html", get_executed_plan(result)
    )
