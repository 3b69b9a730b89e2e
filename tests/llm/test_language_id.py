"""Tests for language identification: held-out accuracy and parity with reference naive Bayes."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from barledger.llm import language_id
from barledger.llm.language_id import identify_languages, train_language_model
from barledger.llm.queries import predict_languages, read_table
from tests.llm.prose import (
    TextGenerator,
    collect_multiset,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"

TEXT_GENERATORS = {
    "north": TextGenerator(1),
    "south": TextGenerator(2, "ño ía ción que los ar es ue ja".split()),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generator.text(100))
        for lang, generator in TEXT_GENERATORS.items()
        for _ in range(20)
    ]
    rows += [(None, "неизвестный язык"), ("north", None), ("south", "")]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def count_ngrams(text):
    padded = f" {' '.join(text.lower().split())} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_scores_match_reference_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language_id, "WINDOW_CHARS", 5)
    rows = [("x", "abba  Ab"), ("x", "abba  Ab"), ("y", "baba bb ab")]
    model = train_language_model(
        table(spark, rows, LABELLED_SCHEMA), max_order=3, smoothing=2
    )
    counts = {
        "x": count_ngrams("abba ab") + count_ngrams("abba ab"),
        "y": count_ngrams(rows[2][1]),
    }
    vocabulary = set(counts["x"] | counts["y"])
    query_counts = count_ngrams("bab z")
    known_ngrams = [gram for gram in query_counts.elements() if gram in vocabulary]
    joint = {
        lang: prior
        * math.prod(
            (counts[lang][g] + 2) / (size + 2 * len(vocabulary) + 2)
            for g in known_ngrams
        )
        for lang, prior, size in [
            ("x", 2, counts["x"].total()),
            ("y", 1, counts["y"].total()),
        ]
    }
    score = (
        max(joint.values())
        / sum(joint.values())
        * len(known_ngrams)
        / query_counts.total()
    )
    _, predicted = model.predict(pa.array(["ab", "BAB, z!"])).to_pylist()
    assert predicted == {
        "lang": max(joint, key=joint.get),
        "score": pytest.approx(score, 1e-5),
    }


def test_edge_case_texts(spark, model):
    north, south = TEXT_GENERATORS.values()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (4, north.text(5)),
        (None, south.text(5)),
    ]
    rows += [
        rows[3],
        (5, f"{north.text(50_000)} {south.text(150_000)}"),
        (6, "неизвестный язык"),
    ]
    result = identify_languages(
        with_conflicting_columns(table(spark, rows), "best", "score"), model
    )
    assert collect_multiset(
        result.filter("score > 0.5").select("doc_id", "lang_pred")
    ) == Counter([(4, "north"), (4, "north"), (None, "south"), (5, "south")])
    undetermined = result.filter("lang_pred = 'und'").select("doc_id", "score", "best")
    assert sorted(undetermined.collect()) == [(n, 0, "clutter") for n in (1, 2, 3)]
    assert "Exchange" not in get_executed_plan(result)


def test_breaks_ties_by_language_name(spark):
    docs = table(spark, [("y", "same"), ("x", "same")], LABELLED_SCHEMA)
    result = identify_languages(docs, train_language_model(docs))
    assert collect_multiset(result.select("lang_pred", "score")) == {("x", 0.5): 2}
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs, hash_bits=23)


def test_model_size_stays_bounded_with_hundreds_of_languages(spark):
    # Synthetic languages, each with its own disjoint five-character alphabet.
    alphabets = {
        f"l{n}": "".join(chr(0x4E00 + 5 * n + i) for i in range(5)) for n in range(200)
    }
    rows = [
        (lang, f"{letters} {letters[::-1]} " * 20)
        for lang, letters in alphabets.items()
    ]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    assert model.log_probabilities.size <= language_id.MAX_MODEL_VALUES
    held_out_rows = [
        (lang, f"{letters[1:]} {letters[:3]}") for lang, letters in alphabets.items()
    ]
    result = identify_languages(table(spark, held_out_rows, LABELLED_SCHEMA), model)
    assert result.filter("lang_pred = lang AND score >= 0.5").count() == 200


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).count() == 0
    untrained = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, [(1, "a")]), untrained).first()[-2:] == (
        "und",
        0,
    )


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    labels = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = predict_languages(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows) and len(rows) == labels.count()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98
