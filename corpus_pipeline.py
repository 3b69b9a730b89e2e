"""Five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return the columns of ``documents``. Null, empty, very long and duplicate rows and
empty tables are handled as documented by each operator, and extra columns pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from barledger.llm.decontamination import find_leaks
from barledger.llm.jaccard_join import drop_similar_texts
from barledger.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from barledger.llm.line_dedup import remove_boilerplate_lines
from barledger.llm.queries import compute_packing_layout, read_table
from barledger.llm.rows import unwrap_row, wrap_row
from barledger.sources.scratch import materialize, workspace

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents written in a language that occurs among the labelled documents.

    Texts that are null or have no letters are dropped. A null ``lang`` only excludes a row from
    training. If no row is labelled, no language can be ruled out, so any text with a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_prepare_operator_inputs(docs, "text"), model)
    is_known = (predictions_df.lang_pred != UNDETERMINED) & (
        predictions_df.score >= MIN_LANGUAGE_SCORE
    )
    return unwrap_row(predictions_df.filter(is_known))


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars`` for the modified documents.

    Documents containing only boilerplate are dropped. Those already null or empty are kept.
    """
    input_df = _prepare_operator_inputs(docs, "doc_id", "text", "source")
    cleaned_df = remove_boilerplate_lines(input_df, host_column="source")
    is_unchanged = cleaned_df.n_lines_removed == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return unwrap_row(filtered_df, text=col("text"), n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_similar_texts(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Null and empty texts are kept."""
    flagged_df = find_leaks(
        _prepare_operator_inputs(docs, "doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return unwrap_row(flagged_df.filter("NOT contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. A null or empty text yields only the EOS token."""
    return compute_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for name, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, data_dir), name)
        return materialize(last_stage(spark, docs, data_dir), last_name)


def _prepare_operator_inputs(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs, nesting the original row so its outputs cannot overwrite it."""
    return wrap_row(docs, **{name: col(name) for name in input_columns})
