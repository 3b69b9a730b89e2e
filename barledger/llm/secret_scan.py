"""Detect secrets in text by extracting regex candidates and classifying them with a random forest.

The regex is deliberately broad. The classifier filters out false positives such as digests, IDs,
long words and placeholders. It is trained on manually labelled findings, using each candidate's
length, character transitions, dictionary coverage, file path and surrounding words as features.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    reverse,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barledger.llm.rows import unwrap_row, wrap_row
from barledger.llm.texts import TextKernel, iter_text_slices, text_udf, sanitize_text
from barledger.sources.scratch import cached, workspace

# Match an assigned value of eight or more characters, or any long token.
ASSIGNMENT_PATTERN = r"""[=:][ \t]{0,8}["']?([^\s"',;]{8,})"""
LONG_TOKEN_PATTERN = r"([A-Za-z0-9_+/-]{20,}(?:\.[A-Za-z0-9_+/-]{8,})*={0,2})"
CANDIDATE_PATTERN = re.compile(
    rf"{ASSIGNMENT_PATTERN}|(?<![A-Za-z0-9_+/-])(?![\w+/-]++ ?[=:] ?[^\s=]){LONG_TOKEN_PATTERN}"
)

CONTEXT_CHARS = 48
FINDING_SCHEMA = (
    "start long, candidate string, before string, after string, coverage double"
)

EVIDENCE_COLUMNS = ["candidate", "before", "after", "path"]

FEATURE_EXPRESSIONS = {
    "transitions": "regexp_count(candidate, '[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+') / length",
    "digits": "regexp_count(candidate, '[0-9]') / length",
    "capitals": "regexp_count(candidate, '[A-Z]') / length",
    "symbols": "regexp_count(candidate, '[^A-Za-z0-9]') / length",
    "alphabet": "size(array_distinct(split(candidate, '')))",
    "assigned": r"int(before RLIKE r'[=:]\s*[\x22\x27]?\z')",
    "quoted": r"int(before RLIKE r'[\x22\x27]\z')",
}
FEATURE_COLUMNS = ["length", *FEATURE_EXPRESSIONS, "coverage", "context"]

TRAINING_TASKS = 4


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and its dictionary. If ``forest`` is None, all candidates pass."""

    dictionary: Sequence[str]
    forest: PipelineModel | None

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the probability that each ``(candidate, before, after, path)`` row is a secret."""
        return self.score_covered(_with_coverage(findings, self.dictionary))

    def score_covered(self, findings: DataFrame) -> DataFrame:
        """Score findings whose ``coverage`` was already computed with this dictionary."""
        if self.forest is None:
            return findings.withColumn("probability", lit(None).cast("double"))
        scored = self.forest.transform(_with_features(findings))
        return unwrap_row(scored, probability=vector_to_array("probability")[1])


def find_common_words(
    docs: DataFrame, *, text_column: str = "text", size: int = 50_000
) -> list[str]:
    """Return the ``size`` most frequent words of 4 to 15 ASCII letters across all documents."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 1 << 23):
                words = pc.ascii_split_whitespace(
                    pc.ascii_lower(batch["text"][text_slice])
                ).flatten()
                word, count = words.value_counts().flatten()
                counts = pa.record_batch({"word": word, "count": count})
                yield counts.filter(pc.match_substring_regex(word, "^[a-z]{4,15}$"))

    texts = docs.select(sanitize_text(text_column).alias("text"))
    partial_counts = texts.mapInArrow(count_words, "word string, count long")
    with workspace(docs.sparkSession, "words") as checkpoint:
        totals = checkpoint(
            partial_counts.groupBy("word").agg(F.sum("count").alias("uses")), "totals"
        )
        # Find a frequency cutoff first, or every task would send its own top words. The histogram
        # is small: n word occurrences produce fewer than sqrt(2 * n) distinct frequencies.
        histogram = sorted(totals.groupBy("uses").count().collect(), reverse=True)
        cumulative = zip(histogram, accumulate(num_words for _, num_words in histogram))
        min_frequency = next(
            (row.uses for row, num_words in cumulative if num_words >= size), 0
        )
        top_words = totals.where(totals.uses >= min_frequency).orderBy(
            desc("uses"), "word"
        )
        return [row.word for row in top_words.take(size)]


def find_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
    dictionary: Sequence[str] = (),
) -> DataFrame:
    """Return one row per candidate secret, ready for labelling.

    Each row has the document ID, ``path``, ``start``, ``candidate``, ``before``, ``after`` and
    ``coverage``. ``start`` is a zero-based code point offset, and ``coverage`` is the fraction of
    the candidate covered by dictionary words.
    """
    dictionary_bc = docs.sparkSession.sparkContext.broadcast(list(dictionary))
    arrow_type = pa.list_(to_arrow_type(StructType.fromDDL(FINDING_SCHEMA)))
    extract_udf = text_udf(
        lambda: _make_candidate_kernel(dictionary_bc.value, arrow_type),
        f"array<struct<{FINDING_SCHEMA}>>",
    )
    candidates = docs.select(
        col(id_column), col(path_column), extract_udf(sanitize_text(text_column))
    )
    candidates = candidates.toDF("id", "path", "findings")
    return candidates.select(col("id").alias(id_column), "path", inline("findings"))


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    label_column: str = "is_secret",
    max_findings: int = 200_000,
    context_words: int = 128,
    trees: int = 40,
    depth: int = 10,
) -> SecretFilter:
    """Train the random forest on up to ``max_findings`` labelled rows from ``find_candidates``.

    Rows are sampled by content hash, and the ``context_words`` most frequent words in their paths
    and surrounding text become features. Rows with a null label are dropped, other nulls become
    empty strings, and duplicate rows are kept. If either class is missing, training is skipped
    and the returned filter has no model.
    """
    columns = [sanitize_text(name).alias(name) for name in EVIDENCE_COLUMNS]
    labelled = findings.select(
        *columns, col(label_column).cast("double").alias("label")
    ).dropna()
    sampled = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    features_df = _with_features(
        _with_coverage(sampled.repartition(TRAINING_TASKS), dictionary)
    )
    with cached(features_df.withColumn("label", col("row.label"))) as train_df:
        if train_df.select(F.max("label") > F.min("label")).first()[0] is not True:
            return SecretFilter(dictionary, None)
        term_counts = (
            train_df.select(explode("cues").alias("cue")).groupBy("cue").count()
        )
        vocabulary = [
            row.cue
            for row in term_counts.orderBy(desc("count"), "cue").take(context_words)
        ]
        stages = [
            CountVectorizerModel.from_vocabulary(
                vocabulary or [""], "cues", "context", binary=True
            ),
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            RandomForestClassifier(
                numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
            ),
        ]
        return SecretFilter(dictionary, Pipeline(stages=stages).fit(train_df))


def scan_for_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the document ID, ``start``, ``length`` and ``probability`` of each detected secret.

    Full texts are scanned in one pass without a shuffle, and secret values are never returned.
    Null and empty texts produce no findings, null paths are treated as empty, and IDs may be null.
    Duplicate rows produce duplicate findings. The ``min_probability`` threshold is inclusive. A
    filter without a model reports every candidate with a null probability. Empty input returns
    an empty result.
    """
    candidates = find_candidates(
        docs, id_column, text_column, path_column, secret_filter.dictionary
    )
    scored = secret_filter.score_covered(candidates)
    secrets = scored.where(nvl(scored.probability, lit(1.0)) >= min_probability)
    length = F.length("candidate").cast("long").alias("length")
    return secrets.select(id_column, "start", length, "probability")


def _make_candidate_kernel(
    dictionary: Sequence[str], arrow_type: pa.DataType
) -> TextKernel:
    score_coverage = _make_coverage_scorer(dictionary)

    def iter_findings(text: str) -> Iterator[tuple[int, str, str, str, float]]:
        for match in CANDIDATE_PATTERN.finditer(text):
            (start, end), candidate = (
                match.span(match.lastindex),
                match[match.lastindex],
            )
            before = text[max(0, start - CONTEXT_CHARS) : start]
            yield start, candidate, before, text[
                end : end + CONTEXT_CHARS
            ], score_coverage(candidate)

    def extract_candidates(texts: pa.Array) -> pa.Array:
        # Prefilter with Arrow: it is much faster than Python's re, but only tests for a match.
        has_match = pc.match_substring_regex(
            texts, f"{ASSIGNMENT_PATTERN}|{LONG_TOKEN_PATTERN}"
        )
        prefiltered = pc.if_else(has_match, texts, "").to_pylist()
        return pa.array([list(iter_findings(text)) for text in prefiltered], arrow_type)

    return extract_candidates


def _make_coverage_scorer(dictionary: Sequence[str]) -> Callable[[str], float]:
    if not dictionary:
        return lambda candidate: 0.0
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for word in dictionary:
        automaton.add_word(word)
    automaton.make_automaton()

    def score_coverage(candidate: str) -> float:
        covered_chars = sum(
            length for _, length in automaton.iter_long(candidate.lower())
        )
        return covered_chars / max(1, len(candidate))

    return score_coverage


def _with_coverage(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    dictionary_bc = findings.sparkSession.sparkContext.broadcast(list(dictionary))

    def make_kernel() -> TextKernel:
        score_coverage = _make_coverage_scorer(dictionary_bc.value)
        return lambda candidates: pa.array(
            map(score_coverage, candidates.to_pylist()), pa.float64()
        )

    return findings.withColumn(
        "coverage", text_udf(make_kernel, "double")(sanitize_text("candidate"))
    )


def _with_features(findings: DataFrame) -> DataFrame:
    """Wrap each row and add ``FEATURE_EXPRESSIONS``, ``coverage`` and context terms (``cues``)."""

    def extract_words(name: str) -> Column:
        # "apiKey" and "API_KEY" both split into two words.
        return regexp_extract_all(name, lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0)

    def tag_words(tag: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{tag} "), lower(word)))

    context_terms = concat(
        tag_words("path", extract_words("path")),
        tag_words("before", F.slice(reverse(extract_words("before")), 1, 2)),
        tag_words("after", F.slice(extract_words("after"), 1, 1)),
    )
    text_columns = {name: sanitize_text(name) for name in EVIDENCE_COLUMNS}
    wrapped = wrap_row(findings, **text_columns).withColumn(
        "length", expr("greatest(length(candidate), 1)")
    )
    features = {
        name: expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()
    }
    return wrapped.withColumns(
        features | {"coverage": col("row.coverage"), "cues": context_terms}
    )
