"""Detect documents that quote or paraphrase benchmark items.

Every corpus passage is compared with the benchmark sections by cosine similarity in a latent
semantic space, which finds candidates regardless of word order. A short quotation inside unrelated
text scores low, so n-grams are also matched exactly. Candidates are then verified by word
alignment. The benchmark is searched in blocks of bounded size, each with its own latent space. The
corpus is only scanned: its texts are never shuffled and its passages are never materialized.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    isnotnull,
    lit,
    nvl,
    sort_array,
)

from barledger.llm.alignment import Pattern, ngrams
from barledger.llm.arrays import row_offsets, to_list_array, share
from barledger.llm.passages import (
    STRIDE,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
    iter_passages,
    tokenize_words,
    count_document_frequencies,
    hashes_to_terms,
    apply_idf_floor,
    words_from_hashes,
)
from barledger.llm.quotations import NgramIndex
from barledger.llm.rows import broadcast_if_small, row_key, unwrap_row, wrap_row
from barledger.llm.texts import Words, text_udf, sanitize_text
from barledger.sources.scratch import materialize, workspace

# Longer items are split into equal, overlapping sections so that partial copies can be detected.
SECTION_STRIDES = 4
SECTION_WORDS = SECTION_STRIDES * STRIDE

PASSAGE_STRIDES = 2
PASSAGE_WORDS = PASSAGE_STRIDES * STRIDE

MATCH_SCHEMA = "start_word long, end_word long, overlap double, has_answer boolean"


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that decide whether a document span is a leak of a benchmark section.

    A passage is a candidate if its latent cosine similarity with the section is at least
    ``min_similarity`` times that of an exact copy, or if an exact match of ``run_words``
    consecutive section words (or all of a shorter section) starts in it. The surrounding words are
    a leak if they contain, in order, ``min_overlap`` of the section's words; or
    ``min_overlap_with_answer`` of them plus the item's answer; or ``run_words`` consecutive ones.
    Every leak must match at least ``min_words`` words, or all of a shorter section. An item without
    an answer is treated as a completion task whose answer is its last ``closing_words`` words.
    """

    min_similarity: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    run_words: int = 13
    min_words: int = 8
    closing_words: int = 4


class SectionBlock(NamedTuple):
    """A block of ``(item_id, words, answer)`` sections and the latent space used to search them."""

    sections: pa.Table
    space: LatentSpace


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 256,
    block_sections: int = 208,
    blocks_per_scan: int = 8,
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns to every document.

    ``benchmark`` has the columns ``item_id``, ``text`` and optionally an answer. Each leak holds
    the ``item_id``, the document span from ``start_word`` to ``end_word``, the fraction of the
    section matched (``overlap``), and a ``has_answer`` flag. Case and punctuation are ignored.

    IDF is computed over all documents and every passage is searched. Each block of about
    ``block_sections`` sections has a latent space of ``rank`` dimensions. Keep ``rank`` above
    ``block_sections``, or outlier sections are poorly represented. The space is fitted in one scan
    on the sections and the full corpus, with both weighted equally. Each search scan then covers
    ``blocks_per_scan`` blocks, which are broadcast and by default take up to 22 MB each. A space
    includes every term in its sections, with an IDF floor because leaked copies lower their IDF.

    Null and empty documents are never contaminated, and null and empty items match nothing. Texts
    and items are never truncated. Ids may be null or duplicated: each row is evaluated on its own
    text. Duplicate items count once, and tied items are all reported. Either input may be empty.
    """
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), sanitize_text(text_column).alias("text"))
    corpus = texts.select("text")
    doc_frequencies, num_strides = count_document_frequencies(corpus)
    idf = compute_idf(doc_frequencies, num_strides)

    with workspace(docs.sparkSession, "leaks") as checkpoint:
        sections = checkpoint(
            _split_into_sections(benchmark, answer_column, criteria), "sections"
        )
        num_blocks = max(1, math.ceil(sections.count() / block_sections))

        def fit_block(block: int) -> SectionBlock:
            block_rows = sections.filter(
                f"pmod(xxhash64(item_id, words), {num_blocks}) = {block}"
            )
            table = block_rows.orderBy(block_rows.columns).toArrow()
            vocabulary = np.unique(
                hashes_to_terms(words_from_hashes(table["words"]).hashes)
            )
            floored_idf = apply_idf_floor(idf, vocabulary)
            training = block_rows.selectExpr("words", "1D AS weight").coalesce(1)
            space = fit_latent_space(
                training, vocabulary, floored_idf, rank, SECTION_STRIDES, corpus
            )
            return SectionBlock(table, space)

        scan_results = []
        for offset in range(0, num_blocks, blocks_per_scan):
            blocks = [
                fit_block(block)
                for block in range(num_blocks)[offset : offset + blocks_per_scan]
            ]
            scan_results.append(
                checkpoint(_search_blocks(texts, sections, blocks, criteria), "found")
            )
        by_document = reduce(DataFrame.union, scan_results).groupBy("key")
        leaks = by_document.agg(sort_array(collect_set("leak")).alias("leaks"))
        leaks = materialize(leaks, "leaks")

    joined = wrap_row(docs, key=key).join(broadcast_if_small(leaks), "key", "left")
    return unwrap_row(
        joined, contaminated=isnotnull("leaks"), leaks=nvl("leaks", array())
    )


class LeakFinder:
    """Searches texts for benchmark sections, which are indexed consecutively across all blocks."""

    def __init__(self, blocks: Sequence[SectionBlock], criteria: LeakCriteria):
        self._criteria = criteria
        sections = pa.concat_tables(block.sections for block in blocks)
        self._item_ids = sections["item_id"].combine_chunks()
        self._words = sections["words"].to_pylist()
        self._answers = sections["answer"].to_pylist()
        self._pattern = cache(lambda section: Pattern(self._words[section]))
        self._runs = NgramIndex(
            words_from_hashes(sections["words"]), criteria.run_words
        )
        offsets = row_offsets([len(block.sections) for block in blocks])
        self._searches = [
            (b.space, list(_iter_query_vectors(b, offset)))
            for b, offset in zip(blocks, offsets)
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return a list of leaks for each text."""
        words = tokenize_words(texts)
        signed_hashes = words.hashes.view(np.int64)
        matches = []
        covered_until = {}
        for text, section, start in sorted(set(self.candidates(words))):
            if start >= covered_until.get((text, section), 0):
                text_hashes = signed_hashes[words.bounds[text] : words.bounds[text + 1]]
                if leak := self._confirm(section, text_hashes, start):
                    # A match that starts after the passage may extend beyond the alignment window.
                    if leak[0] >= start + PASSAGE_WORDS:
                        leak = self._confirm(section, text_hashes, leak[0]) or leak
                    matches.append((text, section, *leak))
                    covered_until[text, section] = leak[1]
        records = np.array(matches, "i8, i8, i8, i8, f8, ?")
        text, section, *match_fields = (
            np.array(records[name]) for name in records.dtype.names
        )
        names = ["item_id", *(field.split()[0] for field in MATCH_SCHEMA.split(","))]
        leaks = pa.StructArray.from_arrays(
            [self._item_ids.take(section), *match_fields], names
        )
        return to_list_array(leaks, np.bincount(text, minlength=len(texts)))

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, section index and passage start of n-gram or similarity matches."""
        for text, section, start in self._runs.find(words):
            yield text, section, start - start % STRIDE
        for passages in iter_passages(words, PASSAGE_STRIDES):
            for sections, scores in self._scores(passages):
                match_indices = np.flatnonzero(scores >= self._criteria.min_similarity)
                passage_idx, query_idx = np.divmod(match_indices, len(sections))
                columns = (
                    passages.text[passage_idx],
                    sections[query_idx],
                    passages.start[passage_idx],
                )
                yield from zip(*(column.tolist() for column in columns))

    def _scores(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of section indices with their passage-by-section similarity matrices."""
        for space, batches in self._searches:
            vectors = space.project(passages)
            for sections, queries in batches:
                yield sections, vectors @ queries

    def _confirm(
        self, section: int, text: np.ndarray, start: int
    ) -> tuple[int, int, float, bool] | None:
        criteria = self._criteria
        pattern = self._pattern(section)
        answer = self._answers[section]
        offset = max(0, start - pattern.size)
        window = text[offset : start + PASSAGE_WORDS + pattern.size].tolist()
        min_overlap_words = (
            min(criteria.min_overlap, criteria.min_overlap_with_answer) * pattern.size
        )
        min_matched = max(
            min(min_overlap_words, criteria.run_words),
            min(criteria.min_words, pattern.size),
        )
        if not (match := pattern.align(window, math.ceil(min_matched))):
            return None
        start_word = offset + match.start
        end_word = offset + match.end
        overlap = match.matched / pattern.size
        answer_window = text[
            start_word : end_word + PASSAGE_WORDS + len(answer)
        ].tolist()
        has_answer = tuple(answer) in ngrams(answer_window, len(answer))
        required_overlap = (
            criteria.min_overlap_with_answer if has_answer else criteria.min_overlap
        )
        if overlap < required_overlap:
            section_ngrams = ngrams(self._words[section], criteria.run_words)
            if section_ngrams.isdisjoint(ngrams(window, criteria.run_words)):
                return None
        return start_word, end_word, overlap, has_answer


def _iter_query_vectors(
    block: SectionBlock, offset: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's section indices, starting at ``offset``, and latent vectors as columns."""
    for passages in iter_passages(
        words_from_hashes(block.sections["words"]), SECTION_STRIDES
    ):
        vectors = block.space.project(passages)
        # Scale so that an exact copy scores 1, however much of the section the projection retains.
        squared_norms = np.maximum((vectors**2).sum(axis=1, keepdims=True), 1e-12)
        yield offset + passages.text, np.ascontiguousarray((vectors / squared_norms).T)


def _word_hashes(text: Column) -> Column:
    def hash_words(texts: pa.Array) -> pa.Array:
        hashes, offsets = tokenize_words(texts)
        return to_list_array(hashes.view(np.int64), np.diff(offsets))

    return text_udf(lambda: hash_words, "array<long>")(text)


def _split_into_sections(
    benchmark: DataFrame, answer_column: str | None, criteria: LeakCriteria
) -> DataFrame:
    items = benchmark.select(
        "item_id",
        _word_hashes(sanitize_text("text")).alias("words"),
        _word_hashes(sanitize_text(answer_column) if answer_column else lit("")).alias(
            "answer"
        ),
    )
    # Split the n-gram start positions evenly; each section extends to the end of its last n-gram.
    overlap_words = criteria.run_words - 1
    step = max(SECTION_WORDS - overlap_words, STRIDE)
    items = (
        items.filter("size(words) > 0")
        .selectExpr(
            "*", f"bigint(greatest(size(words) - {overlap_words}, 1)) AS starts"
        )
        .selectExpr("*", f"ceil(starts / {step}) AS sections")
    )
    sections = items.withColumn(
        "at", expr("explode(sequence(0, sections - 1))")
    ).selectExpr(
        "*",
        "int(at * starts DIV sections) AS low",
        f"int((at + 1) * starts DIV sections) + {overlap_words} AS high",
    )
    default_answer = (
        f"slice(words, -least(size(words), {criteria.closing_words}), size(words))"
    )
    return (
        sections.withColumn("words", expr("slice(words, low + 1, high - low)"))
        .selectExpr(
            "item_id",
            "words",
            f"if(size(answer) > 0, answer, {default_answer}) AS answer",
        )
        .distinct()
    )


def _search_blocks(
    texts: DataFrame,
    sections: DataFrame,
    blocks: Sequence[SectionBlock],
    criteria: LeakCriteria,
) -> DataFrame:
    """Return one ``(key, leak)`` row per leak of the ``sections`` in the given blocks."""
    broadcast_blocks = share(texts.sparkSession, blocks)
    leak_type = f"struct<item_id {sections.schema['item_id'].dataType.simpleString()}, {MATCH_SCHEMA}>"
    search_udf = text_udf(
        lambda: LeakFinder(broadcast_blocks.value, criteria), f"array<{leak_type}>"
    )
    with_leaks = texts.select("key", search_udf(col("text")).alias("leaks"))
    return with_leaks.select("key", explode("leaks").alias("leak"))
