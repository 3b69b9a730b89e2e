"""Tests for per-host boilerplate line removal."""

from collections import Counter

import duckdb

from barledger.llm.line_dedup import remove_boilerplate_lines
from barledger.llm.queries import remove_document_boilerplate
from barledger.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from tests.llm.prose import collect_multiset, table, with_conflicting_columns

PAGE_SCHEMA = "doc_id long, host string, text string"
RESULT_COLUMNS = ["doc_id", "host", "text", "n_lines", "n_lines_removed"]


def test_removes_boilerplate_per_host(spark, any_scale):
    long_text = "\n".join(map(str, range(50_000)))
    cases = [
        # Of six pages, four have the menu and exactly half have the footer.
        ((1, "a", "Menu\none\n\nFooter\nMenu"), ("one\n\nFooter", 5, 2)),
        ((2, "a", " Menu\r\n\ntwo\r\nFooter\n"), ("\ntwo\r\nFooter\n", 5, 1)),
        ((3, "a", "Menu"), ("", 1, 1)),
        (
            (None, "a", f"{long_text}\n\nFooter\nMenu"),
            (f"{long_text}\n\nFooter", 50_003, 1),
        ),
        (
            (5, "a", "again\nagain\nagain\nagain\n"),
            ("again\nagain\nagain\nagain\n", 5, 0),
        ),
        ((6, "a", None), (None, 0, 0)),
        # Two pages is below min_pages; matching IDs and texts on other hosts do not count.
        ((3, "b", "Menu"), ("Menu", 1, 0)),
        ((7, "b", "Menu"), ("Menu", 1, 0)),
        ((8, None, "x\ny"), ("y", 2, 1)),
        ((8, None, "x\ny"), ("y", 2, 1)),
        ((8, None, "z\nx"), ("z", 2, 1)),
        ((9, None, ""), ("", 0, 0)),
    ]
    pages = table(spark, [page for page, _ in cases], PAGE_SCHEMA)
    pages_with_conflicts = with_conflicting_columns(
        pages, "page", "lines", "cut", "N_LINES"
    )
    result = remove_boilerplate_lines(pages_with_conflicts, max_ratio=0.5, min_pages=3)
    assert collect_multiset(result.select(RESULT_COLUMNS)) == Counter(
        page[:2] + expected for page, expected in cases
    )
    assert result.first().cut == "clutter"


def test_empty_table(spark):
    assert remove_boilerplate_lines(table(spark, [], PAGE_SCHEMA)).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    result = remove_document_boilerplate(spark, data_dir)
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert collect_multiset(result) == Counter(
        connection.sql(DOCUMENTS_WITHOUT_BOILERPLATE).fetchall()
    )
    assert result.filter("n_lines_removed > 0").count() > 0
