"""Tokenize text using a Hugging Face ``tokenizers`` file.

Token IDs are stored in binary columns as little-endian uint32 values. Spark can slice, concatenate
and checksum them without leaving the JVM, and ``np.frombuffer(ids, ID_TYPE)`` decodes them.
"""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barledger.llm.arrays import row_offsets, share
from barledger.llm.rows import unwrap_row, wrap_row
from barledger.llm.texts import (
    byte_class,
    hash_spans,
    match_byte_class,
    get_bytes_and_offsets,
    text_udf,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")

# Each worker's word cache has 2 ** CACHE_SLOT_BITS slots and resets above MAX_CACHE_BYTES.
CACHE_SLOT_BITS = 22
MAX_CACHE_BYTES = 64 << 20

PUNCTUATION = ".,;:!?"
IS_STOP = byte_class(f"[{PUNCTUATION}]".encode())
IS_LETTER = byte_class(b"[A-Za-z]")
IS_SPACE = byte_class(rb"[\x20\x09-\x0d]")

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_PREFIX_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class Encoder:
    """Encode each text to the same IDs as tokenizing it in full, followed by ``end_id``.

    A byte-level tokenizer never merges whitespace with the preceding text, or punctuation with a
    letter. Texts can therefore be split at those boundaries so that only uncached words are
    encoded, which is much faster. A broadcast encoder reuses its cache across tasks, and
    executors do not need the tokenizer file.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._token_bytes = _token_bytes(self._tokenizer)
        self._end_id = end_id
        self._cache: _WordCache | None = None

    @property
    def greatest_id(self) -> int:
        return max(self._end_id, len(self._token_bytes) - 1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return ids_to_binary(*self.encode(texts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's offsets into them."""
        if self._by_word:
            if self._cache is None or self._cache.size > MAX_CACHE_BYTES:
                self._cache = _WordCache(self._tokenizer, self._token_bytes)
            words, text_offsets = _split_into_words(texts)
            words = words.dictionary_encode()
            data, offsets = get_bytes_and_offsets(
                self._cache.ids_of(words.dictionary).take(words.indices)
            )
            offsets = offsets[text_offsets]
        else:
            encodings = (
                self._tokenizer.encode(t, add_special_tokens=False)
                for t in texts.to_pylist()
            )
            data, offsets = get_bytes_and_offsets(
                pa.array([np.array(e.ids, ID_TYPE).tobytes() for e in encodings])
            )
        offsets = offsets // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, *, text_column: str = "text", end_id: int = 0
) -> DataFrame:
    """Add ``ids``: the full text's token IDs, then ``end_id``. Null texts get only ``end_id``."""
    encoder_bc = share(docs.sparkSession, Encoder(tokenizer_path, end_id))
    encoded = wrap_row(
        docs,
        ids=text_udf(lambda: encoder_bc.value, "binary")(sanitize_text(text_column)),
    )
    return unwrap_row(encoded, ids=encoded.ids)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token IDs into a binary array, with one value per pair of consecutive offsets."""
    data = ids.astype(ID_TYPE, copy=False)
    return _to_binary_array(data, offsets * ID_TYPE.itemsize).cast(pa.binary())


class _BinaryArrayBuilder:
    """Append-only binary array with no per-value Python objects. The first value is empty."""

    def __init__(self):
        self.data = bytearray()
        self.bounds = bytearray(np.zeros(2, np.int64))

    def view(self) -> pa.Array:
        return _to_binary_array(self.data, np.frombuffer(self.bounds, np.int64))

    def extend(self, values: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(values)
        self.bounds += (offsets[1:] + len(self.data)).tobytes()
        self.data += data.tobytes()


class _WordCache:
    """Two-way set-associative cache of token IDs by word. A hit requires an exact word match."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._newer, self._older = np.zeros((1 << CACHE_SLOT_BITS, 2), np.int32).T
        self._words = _BinaryArrayBuilder()
        self._ids = _BinaryArrayBuilder()

    @property
    def size(self) -> int:
        return self._words.view().nbytes + self._ids.view().nbytes

    def ids_of(self, words: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) >> (
            64 - CACHE_SLOT_BITS
        )
        entries = self._newer[slots]
        misses = self._misses(entries, words)
        entries[misses] = self._older[slots[misses]]
        misses = misses[self._misses(entries[misses], words.take(misses))]
        if len(misses):
            self._older[slots[misses]] = self._newer[slots[misses]]
            entries[misses] = self._newer[slots[misses]] = len(
                self._words.view()
            ) + np.arange(len(misses))
            self._add(words.take(misses))
        return self._ids.view().take(entries)

    def _misses(self, entries: np.ndarray, words: pa.Array) -> np.ndarray:
        return np.flatnonzero(pc.not_equal(self._words.view().take(entries), words))

    def _add(self, words: pa.Array) -> None:
        texts = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        options = {"is_pretokenized": True, "add_special_tokens": False}
        ids = np.array(self._tokenizer.encode_batch_fast([texts], **options)[0].ids)
        # encode_batch_fast omits offsets. Encoding is lossless, so derive them from byte lengths.
        offsets = np.searchsorted(
            row_offsets(self._token_bytes[ids]), get_bytes_and_offsets(words)[1]
        )
        self._words.extend(words)
        self._ids.extend(ids_to_binary(ids, offsets))


def _to_binary_array(data: np.ndarray | bytearray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths indexed by token ID. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    is_byte_level = required.items() <= (config["pre_tokenizer"] or {}).items()
    spans_words = any(
        token.lstrip
        or token.rstrip
        or any(c.isspace() or c in PUNCTUATION for c in token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    model = config["model"]
    affix = model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
    has_all_bytes = None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    is_lossless = has_all_bytes and not affix and config["normalizer"] is None
    return is_byte_level and is_lossless and not spans_words


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, including leading whitespace, and each text's offsets into them."""
    data, offsets = get_bytes_and_offsets(texts)
    spaces = np.flatnonzero(match_byte_class(data, IS_SPACE))
    prev_byte, prev2_byte = (data.take(spaces - lag, mode="clip") for lag in (1, 2))
    after_space = (prev_byte <= 0x20) | (
        (prev_byte >= 0x80) & np.isin(prev2_byte, UNICODE_SPACE_PREFIX_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = match_byte_class(data[:-1], IS_LETTER) & match_byte_class(
        data[1:], IS_STOP
    )
    is_boundary[spaces[~after_space]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
