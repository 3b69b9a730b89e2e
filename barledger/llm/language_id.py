"""Identify languages with multinomial naive Bayes over hashed character n-grams."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barledger.llm.arrays import row_sums, runs, share, sum_over_tasks
from barledger.llm.rows import unwrap_row, wrap_row
from barledger.llm.texts import iter_text_slices, text_udf, sanitize_text

UNDETERMINED = "und"

# The model is collected and broadcast, so cap its number of parameters (32 MB).
MAX_MODEL_VALUES = 1 << 23

# Range for the default hash width. The largest value that fits the model size limit is used.
HASH_BITS = 12, 18

# N-grams are hashed in windows of this many characters, regardless of text length.
WINDOW_CHARS = 1 << 16

# An odd multiplier that mixes every character into the high bits of a 32-bit hash.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities of each n-gram hash bucket.

    Buckets unseen in training are 0 for every language, so they favour none.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    hash_bits: int

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang`` and ``score`` for each text."""
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        num_seen, num_ngrams = np.zeros((2, len(texts)))
        for text_idx, bucket in iter_hashed_ngrams(
            texts, self.max_order, self.hash_bits
        ):
            offsets, buckets, counts = _sparse_counts(
                text_idx, bucket, len(texts), self.hash_bits
            )
            for lang_scores, log_probs in zip(log_joint, self.log_probabilities):
                lang_scores += row_sums(log_probs[buckets] * counts, offsets)
            num_seen += row_sums(
                self.log_probabilities[:1, buckets].any(axis=0) * counts, offsets
            )
            num_ngrams += row_sums(counts, offsets)

        lang_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
            lang_idx[has_letters] = log_joint.argmax(axis=0)[has_letters]
            scores[has_letters] = (posterior * num_seen / np.maximum(num_ngrams, 1))[
                has_letters
            ]
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_order: int = 4,
    hash_bits: int | None = None,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the n-grams of 1 to ``max_order`` characters in labelled texts, without truncation.

    Rows with a null label are ignored, and duplicate rows each count. With no labelled rows the
    model has no languages. Model size is capped at ``MAX_MODEL_VALUES``, so ``hash_bits`` defaults
    to 18 for 32 languages, 15 for 256 and 12 for 2,048. Exceeding the cap raises ``ValueError``.
    """
    labelled = docs.select(col(label_column).cast("string"), sanitize_text(text_column))
    labelled = labelled.toDF("lang", "text").dropna(subset="lang")
    min_bits, max_bits = HASH_BITS if hash_bits is None else (hash_bits, hash_bits)
    max_languages = MAX_MODEL_VALUES >> min_bits
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(max_languages + 1)))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; lower hash_bits"
        )
    languages = list(doc_counts)
    hash_bits = min(
        max_bits, (MAX_MODEL_VALUES // max(1, len(languages))).bit_length() - 1
    )

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        labels = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for chunk in iter_text_slices(batch["text"]):
            label_offsets = labels[chunk] << hash_bits
            for text_idx, bucket in iter_hashed_ngrams(
                batch["text"][chunk], max_order, hash_bits
            ):
                np.add.at(counts.ravel(), label_offsets[text_idx] + bucket, 1.0)

    counts = sum_over_tasks(labelled, accumulate, (len(languages), 1 << hash_bits))
    seen = counts.any(axis=0)
    # Smooth over one extra bucket for unseen n-grams. This also keeps log probabilities below 0.
    totals = counts.sum(axis=1, keepdims=True) + smoothing * (seen.sum() + 1)
    log_probs = (np.log((counts + smoothing) / totals) * seen).astype(np.float32)
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    return LanguageModel(languages, log_priors, log_probs, max_order, hash_bits)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row using only its full text, without a shuffle.

    The score is the top language's posterior times the fraction of the text's n-grams seen in
    training, so text in an unknown script scores low. Ties are broken by language name. Null texts
    and texts without letters get ``und`` with a score of 0, as do all texts if the model has no
    languages. Empty input returns an empty result.
    """
    broadcast_model = share(docs.sparkSession, model)
    predict = text_udf(
        lambda: broadcast_model.value.predict, "lang string, score double"
    )
    predictions = wrap_row(docs, best=predict(sanitize_text(text_column)))
    return unwrap_row(predictions, lang_pred=col("best.lang"), score=col("best.score"))


def iter_hashed_ngrams(
    texts: pa.Array, max_order: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every n-gram, batched by window and n-gram order."""
    code_points, text_idx = _normalize_code_points(texts)
    for start in range(0, len(code_points), WINDOW_CHARS):
        hashes = np.zeros(WINDOW_CHARS, np.uint32)
        for shift in range(max_order):
            window = slice(start + shift, start + shift + WINDOW_CHARS)
            size = len(code_points[window])
            hashes = (
                (hashes ^ (hashes >> 15))[:size] + code_points[window]
            ) * HASH_MULTIPLIER
            is_same_text = text_idx[window] == text_idx[start : start + size]
            yield text_idx[window][is_same_text], hashes[is_same_text] >> (
                32 - hash_bits
            )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with one space around each word, and their text indices."""
    joined = "".join(f" {text} " for text in texts.to_pylist())
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.bincount(codes).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
        for char in map(chr, distinct_codes)
    ]
    codes = lookup[codes]
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy() + 2
    )
    mask = (
        (codes != SPACE)
        | (text_idx != np.roll(text_idx, 1))
        | (np.roll(codes, 1) != SPACE)
    )
    mask[0] = True
    return codes[mask], text_idx[mask]


def _sparse_counts(
    text: np.ndarray, bucket: np.ndarray, num_texts: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the text-by-bucket count matrix in CSR form: row offsets, column indices and counts."""
    dtype = np.uint32 if num_texts << hash_bits < 1 << 32 else np.uint64
    keys = np.sort((text.astype(dtype, copy=False) << hash_bits) | bucket)
    starts, counts = runs(keys)
    keys = keys[starts]
    offsets = np.searchsorted(keys, np.arange(num_texts + 1, dtype=dtype) << hash_bits)
    return (
        offsets,
        (keys & ((1 << hash_bits) - 1)).astype(np.intp),
        counts.astype(float),
    )
