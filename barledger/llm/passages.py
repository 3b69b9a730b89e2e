"""Split texts into overlapping passages, apply TF-IDF weighting, and fit a latent space.

Each text is split into *strides* of 16 words, and a passage spans several consecutive strides.
Terms are deduplicated within each stride. A passage's vector is the sum of its stride vectors, so
each word is projected once even though it appears in several passages.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barledger.llm.arrays import (
    row_offsets,
    row_indices,
    positions_in_row,
    share,
    sum_over_tasks,
)
from barledger.llm.texts import (
    Words,
    byte_class,
    hash_words,
    get_bytes_and_offsets,
    iter_text_slices,
)

STRIDE = 16

# Words are hashed to term ids of this many bits. Term 0 is padding and has zero weight.
TERM_BITS = 20

# Passages are processed in chunks of this size, regardless of text length.
CHUNK_PASSAGES = 512

SVD_PASSES = 3

# Fraction of the previous basis added on each pass, so that for rank-deficient input the
# null-space directions stay random instead of being determined by rounding errors.
SVD_SHIFT = 1e-3

# Batches this small have few distinct terms, so they are multiplied densely over just those terms.
DENSE_PASSAGES = 32

# A query term's IDF is floored at that of a term appearing in this fraction of all strides.
COMMON_TERM_SHARE = 0.001

WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
WIDE_PUNCTUATION = r"[^\x00-\x7f\x{c0}-\x{27f}\pL\pM\pN]"
UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


class Passages(NamedTuple):
    """Term ids per stride, plus each passage's stride indices, text index and word offset."""

    strides: np.ndarray
    members: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def terms(self) -> np.ndarray:
        return self.strides[self.members].reshape(len(self.members), -1)

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(self.terms(), axis=1)
        squares = idf[terms] ** 2
        total = squares.sum(axis=1)
        # A squared term frequency counts each occurrence once and each pair of occurrences twice.
        for lag in range(1, self.members.shape[1]):
            total += 2 * (squares[:, lag:] * (terms[:, lag:] == terms[:, :-lag])).sum(
                axis=1
            )
        return np.sqrt(total)


# Chunks of passages, each paired with per-passage weights.
WeightedPassages = Iterator[tuple[Passages, np.ndarray]]


class LatentSpace(NamedTuple):
    """Each term's IDF and row in ``loadings``. Out-of-vocabulary terms map to all-zero row 0."""

    idf: np.ndarray
    rows: np.ndarray
    loadings: np.ndarray

    @classmethod
    def along(
        cls, basis: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray
    ) -> "LatentSpace":
        rows = np.zeros(len(idf), np.int32)
        rows[vocabulary] = 1 + np.arange(len(vocabulary))
        loadings = np.insert(basis * idf[vocabulary, None], 0, 0, axis=0)
        return cls(idf, rows, np.ascontiguousarray(loadings, np.float32))

    def project(self, passages: Passages) -> np.ndarray:
        """Project each passage's L2-normalized TF-IDF vector into the latent space."""
        stride_vectors = np.zeros(
            (len(passages.strides), self.loadings.shape[1]), np.float32
        )
        # Sorting moves each stride's few in-vocabulary terms into the last columns.
        for rows in np.sort(self.rows[passages.strides], axis=1).T:
            stride_idx = np.flatnonzero(rows)
            stride_vectors[stride_idx] += self.loadings[rows[stride_idx]]
        passage_vectors = reduce(
            np.add, (stride_vectors[idx] for idx in passages.members.T)
        )
        return passage_vectors / passages.norms(self.idf)[:, None]


def tokenize_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words, or single characters for unspaced scripts."""
    texts = pc.utf8_lower(texts)
    data, _ = get_bytes_and_offsets(texts)
    # Only these UTF-8 lead bytes start a character that is neither ASCII nor a Latin letter.
    if ((data == 0xC2) | (data > 0xC9)).any():
        texts = pc.replace_substring_regex(texts, WIDE_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, UNSPACED_SCRIPTS, r" \0 ")
    return hash_words(texts, WORD_BYTES)


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - TERM_BITS), 1).astype(np.int32)


def iter_passages(words: Words, span: int, overlap: bool = True) -> Iterator[Passages]:
    """Yield all passages of ``span`` strides, in chunks. A shorter text is a single passage.

    If ``overlap`` is false, passages are disjoint and each word belongs to exactly one.
    """
    strides, counts = _build_strides(words)
    text_idx = row_indices(counts)
    pos = positions_in_row(counts)
    steps = np.arange(span)
    remaining = counts[text_idx] - pos
    all_starts = np.flatnonzero(
        (remaining >= span) | (pos == 0) if overlap else pos % span == 0
    )
    for offset in range(0, len(all_starts), CHUNK_PASSAGES):
        starts = all_starts[offset : offset + CHUNK_PASSAGES]
        padded_strides = np.pad(
            strides[starts[0] : starts[-1] + span], ((0, 1), (0, 0))
        )
        members = np.where(
            steps < remaining[starts, None], starts[:, None] - starts[0] + steps, -1
        )
        yield Passages(padded_strides, members, text_idx[starts], STRIDE * pos[starts])


def count_document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of strides containing each term and the total stride count."""

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_text_slices(batch["text"]):
            strides, _ = _build_strides(tokenize_words(batch["text"][chunk]))
            np.add.at(counts, strides[strides > 0], 1.0)
            counts[0] += len(strides)

    counts = sum_over_tasks(texts, accumulate, (1 << TERM_BITS,))
    return counts, int(counts[0])


def compute_idf(counts: np.ndarray, num_strides: int) -> np.ndarray:
    idf = np.log1p((num_strides + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def apply_idf_floor(idf: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Floor the IDF of ``terms`` so that duplicates of a text cannot drive its weight to zero."""
    floored = idf.copy()
    floored[terms] = np.maximum(idf[terms], np.log1p(1 / COMMON_TERM_SHARE))
    return floored


def fit_latent_space(
    texts: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    span: int,
    corpus: DataFrame | None = None,
) -> LatentSpace:
    """Fit a randomised SVD to the passages of ``(words, weight)`` rows, over ``vocabulary``.

    See Halko et al., "Finding Structure with Randomness" (2011). The matrix ``A`` of unit TF-IDF
    vectors stays on the executors, which compute ``A.T @ A @ basis`` for a low-rank basis.

    If a ``corpus`` of ``(text)`` rows is given, all its passages are included, scaled to the same
    total weight as ``texts``. It is scanned only once, using the basis from the earlier passes.
    """
    sketch_size = rank + max(8, rank // 4)
    sketch = basis = np.random.default_rng(0).standard_normal(
        (len(vocabulary), sketch_size)
    )
    for _ in range(SVD_PASSES):
        basis, _ = np.linalg.qr(sketch + SVD_SHIFT * basis)
        space = LatentSpace.along(basis, vocabulary, idf)
        sketch, weight = _gram_product(
            texts, _iter_weighted_passages, space, vocabulary, span
        )
    if corpus is not None and weight:
        product, num_passages = _gram_product(
            corpus, _iter_corpus_passages, space, vocabulary, span
        )
        sketch += product * (weight / max(num_passages, 1))
    singular_vectors, _, _ = np.linalg.svd(sketch, full_matrices=False)
    return LatentSpace.along(singular_vectors[:, :rank], vocabulary, idf)


def words_from_hashes(hash_lists: pa.Array | pa.ChunkedArray) -> Words:
    """Build ``Words`` from a list column of each text's word hashes, stored as signed integers."""
    word_counts = pc.list_value_length(hash_lists).to_numpy()
    return Words(
        pc.list_flatten(hash_lists).to_numpy().view(np.uint64), row_offsets(word_counts)
    )


def _build_strides(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded row of distinct terms per stride, and the stride count per text."""
    sizes = np.diff(words.bounds)
    padded = np.insert(
        hashes_to_terms(words.hashes), np.repeat(words.bounds[1:], -sizes % STRIDE), 0
    )
    strides = np.sort(padded.reshape(-1, STRIDE), axis=1)
    strides[:, 1:] *= strides[:, 1:] != strides[:, :-1]
    return strides, -(-sizes // STRIDE)


def _iter_weighted_passages(batch: pa.RecordBatch, span: int) -> WeightedPassages:
    weights = batch["weight"].to_numpy()
    for passages in iter_passages(words_from_hashes(batch["words"]), span):
        yield passages, weights[passages.text]


def _iter_corpus_passages(batch: pa.RecordBatch, span: int) -> WeightedPassages:
    for chunk in iter_text_slices(batch["text"]):
        for passages in iter_passages(
            tokenize_words(batch["text"][chunk]), span, overlap=False
        ):
            yield passages, np.ones(len(passages.text))


def _gram_product(
    texts: DataFrame,
    extract_passages: Callable[[pa.RecordBatch, int], WeightedPassages],
    space: LatentSpace,
    vocabulary: np.ndarray,
    span: int,
) -> tuple[np.ndarray, float]:
    """Return ``A.T @ A @ basis`` and the total weight of the passages from ``extract_passages``."""
    broadcast_space = share(texts.sparkSession, space)

    def accumulate(product: np.ndarray, batch: pa.RecordBatch) -> None:
        space = broadcast_space.value
        partial = np.zeros(product.shape, np.float32)
        for passages, weights in extract_passages(batch, span):
            rows = space.rows[passages.terms()]
            scale = weights / passages.norms(space.idf) ** 2
            for offset in range(0, len(rows), DENSE_PASSAGES):
                distinct_rows, counts = _term_counts(
                    rows[offset : offset + DENSE_PASSAGES]
                )
                vectors = counts @ space.loadings[distinct_rows]
                vectors *= scale[offset : offset + DENSE_PASSAGES, None].astype(
                    np.float32
                )
                partial[distinct_rows] += counts.T @ vectors
            # The out-of-vocabulary row is otherwise unused, so it accumulates the total weight.
            product[0] += weights.sum()
        product += partial

    total = sum_over_tasks(texts, accumulate, space.loadings.shape)
    return total[1:] * space.idf[vocabulary, None], total[0].max(initial=0)


def _term_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vocabulary rows in the passages and a passage-by-term count matrix."""
    passage_idx, pos = np.nonzero(rows)
    distinct, col_idx = np.unique(rows[passage_idx, pos], return_inverse=True)
    counts = np.bincount(
        passage_idx * len(distinct) + col_idx, minlength=len(rows) * len(distinct)
    )
    return distinct, counts.reshape(len(rows), len(distinct)).astype(np.float32)
