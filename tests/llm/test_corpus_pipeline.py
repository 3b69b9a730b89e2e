"""Tests that each stage filters the expected documents and that clean documents pass all stages."""

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, keep_known_languages, run
from tests.llm.prose import table, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, rows):
    return table(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )


@pytest.fixture
def corpus(spark, tmp_path, writer):
    """Write the input tables and return their directory and the expected clean texts by doc id."""
    benchmark_text, clean_texts = writer.text(30), {
        doc_id: writer.text(80) for doc_id in range(30)
    }
    clean_texts |= {30: writer.text(100_000), None: writer.text(40)}
    rows = [
        (doc_id, f"Menu\n{text}", "xx", "site") for doc_id, text in clean_texts.items()
    ]
    rows[5] = (5, clean_texts[5], None, None)
    rejected_texts = [
        None,
        "",
        "123 456",
        "Menu",
        clean_texts[1],
        f"{clean_texts[2]} more",
    ]
    rejected_texts.append(f"{writer.text(50)} {benchmark_text}")
    rows += [
        (doc_id, text, "xx", "site") for doc_id, text in enumerate(rejected_texts, 100)
    ] + [rows[3]]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "n_lines", "leaks", "ids"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), clean_texts


def test_each_stage_removes_expected_documents(spark, corpus):
    data_dir, clean_texts = corpus
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = {}
    for name, stage in STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        removed_ids[name] = sorted(row.doc_id for row in removed_df.collect())
    assert removed_ids == {
        "language_id": [100, 101, 102],
        "line_dedup": [103],
        "jaccard_join": [3, 104, 105],
        "decontamination": [106],
    }
    remaining_rows = docs_df.select(
        "doc_id", "text", "n_chars", "score", "n_lines", "leaks"
    ).collect()
    assert set(remaining_rows) == {
        (doc_id, text, len(text), *["clutter"] * 3)
        for doc_id, text in clean_texts.items()
    }


def test_full_pipeline_packs_clean_documents(spark, corpus, plain_ids):
    data_dir, clean_texts = corpus
    token_counts = dict(run(spark, data_dir).groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) for doc_id, text in clean_texts.items()
    }


def test_every_stage_handles_empty_input(spark, corpus):
    for _, stage in STAGES:
        assert stage(spark, documents(spark, []), corpus[0]).count() == 0


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "words"), (2, "42"), (3, None)])
    assert [
        row.doc_id for row in keep_known_languages(spark, docs_df, "").collect()
    ] == [1]
