"""Tests that decontamination flags injected quotes and paraphrases but not clean text."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barledger.llm import decontamination
from barledger.llm.alignment import Pattern, ngrams
from barledger.llm.arrays import share
from barledger.llm.decontamination import LeakCriteria, find_leaks
from barledger.llm.passages import (
    TERM_BITS,
    fit_latent_space,
    iter_passages,
    tokenize_words,
    hashes_to_terms,
)
from barledger.llm.queries import find_benchmark_leaks, read_table
from tests.llm.prose import collect_multiset, table, with_conflicting_columns

ITEM_SCHEMA = "item_id long, text string"


def collect_leaked_items(result):
    rows = result.filter("contaminated").collect()
    return {row.doc_id: {leak.item_id for leak in row.leaks} for row in rows}


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for word in left:
        previous, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(max(previous[i] + (word == candidate), previous[i + 1], row[-1]))
    return row[-1]


def test_detects_quotes_and_paraphrases_without_false_positives(spark, writer):
    items = [writer.text(writer.random.randint(15, 60)) for _ in range(200)]
    paraphrases = [writer.altered(item, len(item.split()) // 5) for item in items]
    leaks = [item.upper().replace(" ", ", ") for item in items] + paraphrases
    texts = [
        f"{writer.text(n % 97)} “{leak}” {writer.text(n % 53)}"
        for n, leak in enumerate(leaks)
    ]
    texts += [writer.text(300) for _ in range(600)]
    texts += [
        " ".join(sorted(item.split())) for item in items if len(item.split()) > 30
    ]
    docs = table(spark, enumerate(texts))
    benchmark = table(spark, enumerate(items), ITEM_SCHEMA)

    detected = collect_leaked_items(find_leaks(docs, benchmark))
    assert all(n < 400 and leaked == {n % 200} for n, leaked in detected.items())
    assert set(range(200)) <= set(detected)
    assert len(detected) - 200 >= 0.97 * 200


def test_low_overlap_paraphrase_is_flagged_only_with_answer(spark, writer):
    words = writer.vocabulary[-40:]
    paraphrase = " ".join(
        "other" if i % 5 < 2 else word for i, word in enumerate(words)
    )
    docs = [(1, f"{paraphrase} so it is Forty-Two"), (2, f"{paraphrase} so it is two")]
    docs += [(3, " ".join(words[5:18])), (4, " ".join(words[5:17]))]
    benchmark = table(
        spark, [(7, " ".join(words), "forty two")], f"{ITEM_SCHEMA}, gold string"
    )
    result = find_leaks(table(spark, docs), benchmark, answer_column="gold")
    assert collect_multiset(result.selectExpr("doc_id", "inline(leaks)")) == Counter(
        [(1, 7, 2, 40, 0.6, True), (3, 7, 0, 13, 13 / 40, False)]
    )


@pytest.mark.parametrize("quoted, copies", [(10, 300), (1, 1200)])
def test_detects_partial_quotes_regardless_of_document_frequency(
    spark, writer, quoted, copies
):
    items = [writer.words(48) for _ in range(quoted)]
    quotes = [" ".join(item[:20]) for item in items] * copies
    texts = [
        f"{writer.text(20 + n % 37)} {quote} {writer.text(30)}"
        for n, quote in enumerate(quotes)
    ]
    texts += [writer.text(80) for _ in range(3600 - len(quotes))]
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    detected = collect_leaked_items(
        find_leaks(table(spark, enumerate(texts)), benchmark)
    )
    assert len(detected) == len(quotes)
    assert detected == {n: {n % quoted} for n in range(len(quotes))}


def test_preceding_candidate_does_not_truncate_quote(spark, writer):
    item = " ".join(writer.vocabulary[-40:])
    docs = [(1, f"{writer.text(100)} {item}")]
    benchmark = table(spark, [(7, item)], ITEM_SCHEMA)
    result = find_leaks(
        table(spark, docs), benchmark, criteria=LeakCriteria(min_similarity=-1)
    )
    assert collect_multiset(result.selectExpr("inline(leaks)")) == Counter(
        [(7, 100, 140, 1.0, True)]
    )


def test_detects_all_exact_ngram_matches(spark, writer):
    items = [writer.words(40 + n % 25) for n in range(50)]
    texts = []
    for n, (item, length) in enumerate(product(items, [12, 13, 13, 13, 16])):
        start = writer.random.randint(0, len(item) - length)
        texts.append(
            writer.words(n % 67) + item[start : start + length] + writer.words(n % 41)
        )
    item_ngrams = [ngrams(item, 13) for item in items]
    matches = [
        {i for i, grams in enumerate(item_ngrams) if grams & ngrams(text, 13)}
        for text in texts
    ]
    expected = {n: leaked for n, leaked in enumerate(matches) if leaked}
    docs = table(spark, enumerate(map(" ".join, texts)))
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    assert (
        len(expected) >= 200
        and collect_leaked_items(find_leaks(docs, benchmark)) == expected
    )


def test_detects_ngrams_and_short_items_without_similar_passages(spark, writer):
    words = writer.vocabulary[-50:]
    items = [words[:2], words[2:10], words[10:]]
    quotes = [words[:2], words[2:10], words[20:30], words[2:9], words[20:29]]
    docs = table(
        spark, enumerate(" ".join(writer.words(47) + quote) for quote in quotes)
    )
    benchmark = table(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    result = find_leaks(
        docs, benchmark, criteria=LeakCriteria(min_similarity=np.inf, run_words=10)
    )
    assert collect_leaked_items(result) == {0: {0}, 1: {1}, 2: {2}}


@pytest.mark.parametrize("run_words", [13, 70])
def test_detects_ngram_at_every_offset_of_long_item(spark, writer, run_words):
    items = {
        size: [f"w{size}n{i}" for i in range(size)] for size in (65, 116, 117, 200)
    }
    quotes = [
        (size, words[start : start + run_words])
        for size, words in items.items()
        for start in range(size - run_words + 1)
    ]
    texts = [
        " ".join(writer.words(25) + quote + writer.words(25)) for _, quote in quotes
    ]
    benchmark = table(
        spark, [(size, " ".join(words)) for size, words in items.items()], ITEM_SCHEMA
    )
    exact_match_criteria = LeakCriteria(
        min_overlap=1, min_overlap_with_answer=1, run_words=run_words
    )
    result = find_leaks(
        table(spark, enumerate(texts)), benchmark, criteria=exact_match_criteria
    )
    assert collect_leaked_items(result) == {
        n: {size} for n, (size, _) in enumerate(quotes)
    }


def test_edge_case_rows_with_multi_block_benchmark(spark, writer, any_scale):
    item = writer.text(30)
    essay = writer.words(600)
    poem = "床前明月光疑是地上霜举头望明月低头思故乡"
    items = [(1, item), (1, item), (2, item), (None, " ".join(essay))]
    items += [(3, None), (4, "?"), (5, poem)]
    docs = [
        (1, f"{writer.text(150_000)} {item}"),
        (2, None),
        (3, ""),
        (4, f"他说：{poem}。"),
    ]
    docs += [
        (None, item),
        (5, " ".join(essay[200:330])),
        (6, item),
        (6, item),
        (6, "clean"),
    ]
    docs_with_conflicts = with_conflicting_columns(table(spark, docs), "leaks", "words")
    result = find_leaks(
        docs_with_conflicts,
        with_conflicting_columns(table(spark, items, ITEM_SCHEMA)),
        block_sections=8,
    )
    assert collect_leaked_items(result) == {
        1: {1, 2},
        None: {1, 2},
        4: {5},
        5: {None},
        6: {1, 2},
    }
    flag_counts = collect_multiset(result.select("contaminated", "key"))
    assert flag_counts == {(True, "clutter"): 6, (False, "clutter"): 3}


def test_batches_multiple_blocks_per_scan(spark, writer, monkeypatch):
    items = [writer.text(30) for _ in range(24)]
    block_counts = []

    def spy_share(session, blocks):
        block_counts.append(len(blocks))
        return share(session, blocks)

    monkeypatch.setattr(decontamination, "share", spy_share)
    docs = table(spark, enumerate(f"{writer.text(40)} {item}" for item in items))
    benchmark = table(spark, enumerate(items), ITEM_SCHEMA)
    result = find_leaks(docs, benchmark, block_sections=8, blocks_per_scan=2)
    assert collect_leaked_items(result) == {n: {n} for n in range(24)}
    assert block_counts == [2, 1]


@pytest.mark.parametrize("docs, items", [([], [(1, "an item")]), ([(1, "a text")], [])])
def test_empty_tables(spark, docs, items):
    result = find_leaks(table(spark, docs), table(spark, items, ITEM_SCHEMA))
    assert [row.contaminated for row in result.collect()] == [False] * len(docs)


def test_query_matches_substring_search(spark, data_dir):
    def collect_normalized_texts(table_name):
        df = read_table(spark, data_dir, table_name)
        normalize_expr = r"concat(' ', trim(regexp_replace(lower(text), r'[^\p{L}\p{N}]+', ' ')), ' ')"
        return df.selectExpr(df.columns[0], normalize_expr).collect()

    items = collect_normalized_texts("benchmark")
    matches = {
        n: {i for i, item in items if item in text}
        for n, text in collect_normalized_texts("documents")
    }
    expected = {n: leaked for n, leaked in matches.items() if leaked}
    assert (
        expected
        and collect_leaked_items(find_benchmark_leaks(spark, data_dir)) == expected
    )


def test_randomized_svd_approximates_exact_svd(spark, writer):
    words = tokenize_words(pa.array([writer.text(32) for _ in range(150)]))
    idf = np.minimum(np.arange(1 << TERM_BITS), 1).astype(np.float32)
    vocabulary, (passages,) = np.unique(hashes_to_terms(words.hashes)), iter_passages(
        words, 2
    )
    matrix = (passages.terms()[:, :, None] == vocabulary).sum(axis=1)
    singular_values = np.linalg.svdvals(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )[:10]

    rows = [(text, 1.0) for text in words.hashes.view(np.int64).reshape(150, 32)]
    training_df = table(spark, rows, "words array<long>, weight double")
    captured_energy = (
        fit_latent_space(training_df, vocabulary, idf, 10, 2).project(passages) ** 2
    ).sum()
    assert (
        0.97 * (singular_values**2).sum()
        < captured_energy
        < 1.0001 * (singular_values**2).sum()
    )


def test_latent_space_is_fitted_on_every_document_of_large_corpus(spark, monkeypatch):
    spaces = []

    def spy_share(session, blocks):
        spaces.extend(block.space for block in blocks)
        return share(session, blocks)

    monkeypatch.setattr(decontamination, "share", spy_share)
    words = [f"w{n}" for n in range(60)]
    rare_texts = [" ".join(words[start : start + 2]) for start in range(0, 40, 2)]
    docs = table(spark, enumerate(rare_texts + ["nothing of interest"] * 40_000))
    find_leaks(
        docs,
        table(spark, [(1, " ".join(words))], ITEM_SCHEMA),
        rank=len(rare_texts) + 1,
    )
    (passages,) = iter_passages(tokenize_words(pa.array(rare_texts)), 2)
    assert (spaces[0].project(passages) ** 2).sum(axis=1) == pytest.approx(1, abs=1e-3)


def test_single_pass_fit_approximates_exact_svd(spark, writer):
    items = [writer.text(32) for _ in range(40)]
    texts = [writer.text(32) for _ in range(400)]
    item_words = tokenize_words(pa.array(items))
    all_words = tokenize_words(pa.array(items + texts))
    idf = np.minimum(np.arange(1 << TERM_BITS), 1).astype(np.float32)
    vocabulary, (passages,) = np.unique(
        hashes_to_terms(item_words.hashes)
    ), iter_passages(all_words, 2)
    scale = np.sqrt([1.0] * 40 + [0.1] * 400)[:, None]
    matrix = (passages.terms()[:, :, None] == vocabulary).sum(axis=1)
    singular_values = np.linalg.svdvals(scale * matrix / passages.norms(idf)[:, None])[
        :48
    ]

    rows = [(item, 1.0) for item in item_words.hashes.view(np.int64).reshape(40, 32)]
    training_df = table(spark, rows, "words array<long>, weight double")
    space = fit_latent_space(
        training_df, vocabulary, idf, 48, 2, table(spark, enumerate(texts))
    )
    captured_energy = ((scale * space.project(passages)) ** 2).sum()
    assert (
        0.97 * (singular_values**2).sum()
        < captured_energy
        < 1.0001 * (singular_values**2).sum()
    )


@settings(max_examples=500)
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=70), st.lists(st.integers(0, 5))
)
def test_alignment_matches_reference_lcs(pattern, words):
    words = words[: len(pattern) * 3 // 2]
    best = Pattern(pattern).align(words, 1)
    assert (best.matched if best else 0) == lcs_length(pattern, words)
    if best:
        assert lcs_length(pattern, words[best.start : best.end]) == best.matched
        assert lcs_length(pattern, words[best.start + 1 : best.end]) < best.matched
