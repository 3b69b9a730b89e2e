"""Tests that the random forest separates secrets from false positives. All credentials are fake."""

import random
import string
from collections import Counter

import pytest

from barledger.llm.secret_scan import (
    find_common_words,
    find_candidates,
    scan_for_secrets,
    train_secret_filter,
)
from tests.llm.prose import (
    collect_multiset,
    get_executed_plan,
    table,
    with_conflicting_columns,
)

FILE_SCHEMA = "doc_id long, path string, text string"
DICTIONARY_WORDS = (
    "your token goes here read from file example value local user".split()
)


def generate_examples(seed):
    """Yield ``(is_secret, path, text)`` rows. Each negative differs from a secret in one feature."""
    rng = random.Random(seed)

    def random_string(length, alphabet=string.ascii_letters + string.digits):
        return "".join(rng.choices(alphabet, k=length))

    for _ in range(60):
        placeholder = "".join(rng.choices(DICTIONARY_WORDS, k=8))[:30]
        yield True, "src/app.py", f'token = "{random_string(30)}"'
        yield True, "src/app.py", f'token = "{random_string(30)}"'
        yield True, "src/app.py", f'token = "{random_string(30, "".join(set(placeholder)))}"'
        yield False, "src/app.py", f'token = "{placeholder}"'
        yield False, "src/app.py", f'digest = "{random_string(30)}"'
        yield False, "tests/fixtures.py", f'token = "{random_string(30)}"'
        yield False, "src/app.py", f'token = "{random_string(300)}"'
        yield False, "src/app.py", f'token = "{"".join(sorted(random_string(30)))}"'


def make_labelled_candidates(spark, seed):
    files = table(
        spark, generate_examples(seed), "is_secret boolean, path string, text string"
    )
    return find_candidates(files, id_column="is_secret")


@pytest.fixture(scope="module")
def secret_filter(spark):
    return train_secret_filter(
        with_conflicting_columns(
            make_labelled_candidates(spark, 0), "features", "label"
        ),
        DICTIONARY_WORDS,
    )


def test_accuracy_on_held_out_candidates(spark, secret_filter):
    rows = secret_filter.score(
        with_conflicting_columns(
            make_labelled_candidates(spark, 1), "features", "length"
        )
    ).collect()
    assert len(rows) == 480
    assert (
        sum((row.probability >= 0.5) == row.is_secret for row in rows) / len(rows)
        >= 0.97
    )


def test_edge_case_files(spark, secret_filter, writer):
    secret_line = next(generate_examples(2))[2]
    filler = f"🙂 {writer.text(120_000)}{' ' * 50}"
    rows = [
        (1, "src/app.py", filler + secret_line),
        (2, None, None),
        (3, "", ""),
        (4, None, filler),
    ]
    rows += [(None, "src/app.py", secret_line)] * 2
    findings = scan_for_secrets(
        with_conflicting_columns(table(spark, rows, FILE_SCHEMA), "start"),
        secret_filter,
    )
    expected = [(1, len(filler) + 9, 30), (None, 9, 30), (None, 9, 30)]
    assert collect_multiset(findings.drop("probability")) == Counter(expected)
    assert "Exchange" not in get_executed_plan(findings)
    assert scan_for_secrets(table(spark, [], FILE_SCHEMA), secret_filter).count() == 0


def test_pattern_extracts_expected_candidates(spark):
    token = "eyJhbGciOiJub25lIn0xx.bWFkZS11cA.bm90LXJlYWw="
    text = f"pin=1234 a_very_long_name_of_a_key = 'hunter2!x'; Bearer {token}. Short words."
    candidates = find_candidates(table(spark, [(1, None, text)], FILE_SCHEMA)).collect()
    assert [row.candidate for row in candidates] == ["hunter2!x", token]
    assert all(
        text[row.start :].startswith(row.candidate + row.after) for row in candidates
    )


@pytest.mark.parametrize("kept", ["false", "is_secret"])
def test_keeps_all_candidates_when_training_data_lacks_a_class(spark, kept):
    untrained = train_secret_filter(make_labelled_candidates(spark, 0).filter(kept), [])
    findings = scan_for_secrets(
        table(spark, [(1, None, "a: yourtoken")], FILE_SCHEMA), untrained
    )
    assert findings.collect() == [(1, 3, 9, None)]


def test_dictionary_contains_most_frequent_words(spark):
    docs = table(spark, [(1, "Beta beta the the the gamma alpha x9yz x9yz"), (2, None)])
    assert find_common_words(docs, size=2) == ["beta", "alpha"]
