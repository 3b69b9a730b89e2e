"""Utilities for running NumPy kernels on small slices of a text column and hashing words."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from barledger.llm.arrays import (
    GOLDEN_GAMMA,
    row_offsets,
    mix64,
    positions_in_row,
    row_sums,
    runs,
)

# A kernel's arrays use roughly 20 times as much memory as its input text.
SLICE_BYTES = 1 << 19

TextKernel = Callable[[pa.Array], pa.Array]


class Words(NamedTuple):
    """Flattened 64-bit word hashes for a batch of texts, with each text's offsets."""

    hashes: np.ndarray
    bounds: np.ndarray


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of about ``target_bytes`` bytes without splitting any text."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    for start, length in zip(*runs(cumulative_bytes // target_bytes)):
        yield slice(start, start + length)


def text_udf(
    make_kernel: Callable[[], TextKernel], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that builds a kernel once per task and applies it to slices of texts."""

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield kernel(texts[text_slice])

    # Prevent Catalyst from evaluating the kernel twice when a filter uses its result.
    return apply_kernel.asNondeterministic()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


def match_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def hash_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Hash each maximal run of bytes in the class ``word_bytes``, which must exclude spaces."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(
        np.diff(match_byte_class(data, word_bytes), prepend=False)
    )
    starts, ends = boundaries.reshape(-1, 2).T
    return Words(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] << (8 * (8 - np.minimum(remaining, 8))).view(
            np.uint64
        )

    hashes = mix64(
        read_chunks(starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    span_idx = np.repeat(long_spans, extra_chunks)
    offsets = 8 * (positions_in_row(extra_chunks) + 1)
    tails = read_chunks(
        starts[span_idx] + offsets, lengths[span_idx] - offsets
    ) + mix64(offsets.view(np.uint64))
    hashes[long_spans] += row_sums(mix64(tails), row_offsets(extra_chunks))
    return hashes
