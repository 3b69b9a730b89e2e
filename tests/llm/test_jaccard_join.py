"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm import jaccard_join, linkage
from barledger.llm.jaccard_join import drop_similar_texts, group_similar_texts
from barledger.llm.queries import read_table, group_similar_documents
from barledger.llm.shingles import build_shingle_sets
from tests.llm.prose import (
    collect_multiset,
    reference_component_ids,
    table,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_jaccard(rows, width=5, threshold=Fraction(3, 4)):
    ids = [row[0] for row in rows]
    shingle_sets = [reference_shingles(row[1], width) for row in rows]
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]
    degrees = Counter(node for link in links for node in link)
    components = reference_component_ids(ids, links)
    return Counter(
        zip(
            ids,
            map(len, shingle_sets),
            components,
            (degrees[i] for i in range(len(ids))),
        )
    )


def make_edge_case_corpus(writer):
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "é",
        "É",
        "a\u00a0b",
        "a b",
        "x " * 900,
    ]
    for _ in range(12):
        original = writer.text(writer.random.randint(20, 150))
        texts += [
            writer.altered(original, n_edits) for n_edits in (0, 0, 1, 1, 2, 3, 5)
        ]
    cluster_text = writer.text(100)
    passage = writer.text(60)
    texts += [writer.altered(cluster_text, 1 + n % 2) for n in range(300)] + [
        cluster_text
    ] * 40
    texts += [f"{writer.text(n % 30)} {passage}" for n in range(90)]
    chain = writer.words(400)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    long_text = writer.text(120_000)
    texts += [
        long_text,
        f"{long_text} {writer.text(20_000)}",
        f"{long_text[:9000]} {writer.text(9000)}",
    ]
    writer.random.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return rows + [
        rows[7],
        (rows[8][0], "another text"),
        (None, cluster_text),
        (None, "all alone"),
    ]


def test_links_and_groups_match_brute_force(spark, writer, any_scale, monkeypatch):
    monkeypatch.setattr(linkage, "SQUARE", 50)
    monkeypatch.setattr(jaccard_join, "PANEL_COLUMNS", 40)
    rows = make_edge_case_corpus(writer)
    assert collect_multiset(
        group_similar_texts(with_conflicting_columns(table(spark, rows), "set"))
    ) == brute_force_jaccard(rows)


def test_groups_are_unchanged_without_link_counts(
    spark, writer, any_scale, monkeypatch
):
    monkeypatch.setattr(linkage, "BLOCK_ITEMS", (8, 8))
    monkeypatch.setattr(linkage, "CROWDED_BLOCKS", 2)
    words = writer.words(120)
    left, bridge, right = (
        " ".join(words[start : start + 100]) for start in (0, 10, 20)
    )
    # Two dense clusters connected by a single text, plus outliers that match few cluster members.
    texts = [f"{text} end{n}" for text in (left, right) for n in range(40)] + [bridge]
    texts += [f"{writer.altered(left, 3)} end{n}" for n in range(30)]
    rows = make_edge_case_corpus(writer) + list(enumerate(texts, 1000))
    expected = Counter(row[:3] for row in brute_force_jaccard(rows).elements())
    assert (
        collect_multiset(group_similar_texts(table(spark, rows), count_links=False))
        == expected
    )


def test_dropping_near_duplicates_compares_one_tile_per_block(
    spark, writer, monkeypatch
):
    original, tile_counts = writer.text(100), []
    rows = [(n, f"{original} end{n}") for n in range(1600)]

    def spy_compare_tiles(items, tiles, comparer):
        tile_counts.append(tiles.count())
        return linkage.compare_tiles(items, tiles, comparer)

    monkeypatch.setattr(linkage, "BLOCK_ITEMS", (32, 32))
    monkeypatch.setattr(jaccard_join, "compare_tiles", spy_compare_tiles)
    assert collect_multiset(drop_similar_texts(table(spark, rows))) == Counter(rows[:1])
    assert tile_counts == [1600 // 32, 0]


def test_query_matches_brute_force(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    rows = read_table(spark, dataset_dir, "documents").collect()
    assert collect_multiset(
        group_similar_documents(spark, dataset_dir)
    ) == brute_force_jaccard(rows)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d e"),
        (3, "p q"),
        (4, "p q r s"),
        (5, "c d e f g"),
    ]
    result = group_similar_texts(
        table(spark, rows), shingle_words=1, min_jaccard=0.6, passes=3
    )
    assert collect_multiset(result) == brute_force_jaccard(rows, 1, Fraction(3, 5))
    assert {row.doc_id for row in result.filter("n_links > 0").collect()} == {1, 2}


def test_shared_passage_does_not_add_candidate_pairs(spark, writer, monkeypatch):
    passage = writer.text(100)
    block_and_tile_counts = []
    originals = [f"{passage} {writer.text(60)}" for _ in range(100)]
    rows = enumerate(originals + [f"{text} more" for text in originals])

    def spy_compare_tiles(items, tiles, comparer):
        block_and_tile_counts.append(
            (items.select("block").distinct().count(), tiles.count())
        )
        return linkage.compare_tiles(items, tiles, comparer)

    monkeypatch.setattr(jaccard_join, "compare_tiles", spy_compare_tiles)
    assert {
        row.n_links for row in group_similar_texts(table(spark, rows)).collect()
    } == {1}
    assert block_and_tile_counts == [(100, 100)]


def test_deduplication_keeps_one_complete_row_per_group(spark, writer):
    text = writer.text(80)
    rows = [
        (4, text),
        (2, f"{text} a"),
        (2, f"{text} a"),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(table(spark, rows + [(None, "no id")]), "row_key")
    deduplicated = drop_similar_texts(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated.select("doc_id", "text")) == Counter(
        [rows[1], *rows[4:], (None, "no id")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text(spark, rows):
    assert collect_multiset(
        group_similar_texts(table(spark, rows))
    ) == brute_force_jaccard(rows)


@settings(max_examples=300)
@given(
    st.lists(st.text("aA b\n\0é", max_size=40), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingle_sets_match_reference(texts, width):
    _, sizes, keys = build_shingle_sets(pa.array(["skipped", *texts])[1:], width)
    shingle_sets = [frozenset(reference_shingles(text, width)) for text in texts]
    assert list(sizes) == list(map(len, shingle_sets))
    assert len(set(keys)) == len(set(shingle_sets)) == len(set(zip(keys, shingle_sets)))
