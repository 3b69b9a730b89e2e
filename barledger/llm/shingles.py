"""Build a sparse matrix of distinct texts by word shingles, partitioned into column blocks.

Only entries needed to multiply the matrix by its transpose are kept. Shingles unique to one text
are dropped, and shingles that occur in exactly the same texts are merged into one weighted column.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, desc, explode

from barledger.llm.arrays import (
    GOLDEN_GAMMA,
    row_offsets,
    look_up,
    mix64,
    to_list_array,
    row_indices,
    row_sums,
    runs,
)
from barledger.llm.texts import byte_class, hash_words, iter_text_slices, text_udf
from barledger.scaling.hot_keys import hot_key_rows
from barledger.scaling.tasks import get_num_partitions

NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0d]")

# Approximate number of matrix entries a task holds in memory at once.
BLOCK_ENTRIES = 1 << 20

# Hot shingles (too frequent for a single task) are broadcast, so cap the list at 16 MB.
MAX_HOT_SHINGLES = 1 << 20

# Approximate minimum number of times a hot shingle appears in the detection sample.
HOT_SHINGLE_THRESHOLD = 50

# Each ``(block, fields)`` row packs many entries of one block, with one byte string per field.
PACKED_SCHEMA = "block int, fields array<binary>"
POSTING_DTYPES = {"shingle": np.uint64, "key": np.int64}
ENTRY_DTYPES = {
    "key": np.int64,
    "column": np.int64,
    "holders": np.int32,
    "weight": np.int32,
}

FieldArrays = dict[str, np.ndarray]


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for each text in a batch, with each set's size and 64-bit digest."""

    shingles: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build word shingle sets after lowercasing ASCII letters and splitting on ASCII whitespace."""
    hashes, offsets = hash_words(pc.ascii_lower(texts), NOT_WHITE_SPACE)
    word_counts = np.diff(offsets)
    # Pad so that a text with fewer than ``width`` words becomes a single shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    windows = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows += padded[shift : shift + len(windows)]
    windows = mix64(windows)

    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    all_shingles = np.concatenate(
        [np.sort(windows[i : i + n]) for i, n in zip(starts, counts)]
    )
    unique_idx, _ = runs(all_shingles, row_indices(counts))
    shingles = all_shingles[unique_idx]
    set_offsets = np.searchsorted(unique_idx, row_offsets(counts))
    return ShingleSets(
        shingles, np.diff(set_offsets), row_sums(shingles, set_offsets).view(np.int64)
    )


def summarize_shingle_set(text: Column, width: int) -> Column:
    """Return the ``key`` and ``size`` of a text's shingle set. An empty set has a null key."""

    def summarize(texts: pa.Array) -> pa.Array:
        _, sizes, keys = build_shingle_sets(texts, width)
        return pa.StructArray.from_arrays(
            [pa.array(keys, mask=sizes == 0), sizes], ["key", "size"]
        )

    return text_udf(lambda: summarize, "key long, size long")(text)


def broadcast_hot_shingles(
    texts: DataFrame, width: int, num_distinct_texts: int
) -> Broadcast:
    """Broadcast the sorted hot shingles and their estimated document frequencies.

    A shingle is hot if it is too frequent for a single task. Detection uses a sample, which only
    affects how entries are partitioned, not the results.
    """
    sc = texts.sparkSession.sparkContext
    threshold = hot_key_rows(texts.sparkSession)
    if num_distinct_texts <= threshold:
        return sc.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int64)))

    def list_shingles(texts: pa.Array) -> pa.Array:
        shingles, sizes, _ = build_shingle_sets(texts, width)
        return to_list_array(shingles.view(np.int64), sizes)

    fraction = min(1.0, HOT_SHINGLE_THRESHOLD / threshold)
    shingles = explode(
        text_udf(lambda: list_shingles, "array<long>")(col("text"))
    ).alias("shingle")
    counts = texts.sample(fraction, seed=0).select(shingles).groupBy("shingle").count()
    hot = counts.filter(col("count") > fraction * threshold).orderBy(desc("count"))
    hot = hot.limit(MAX_HOT_SHINGLES).toArrow()
    shingles = hot["shingle"].to_numpy().view(np.uint64)
    doc_freqs = np.minimum(
        hot["count"].to_numpy() / fraction, np.iinfo(np.int32).max
    ).astype(np.int64)
    order = np.argsort(shingles)
    return sc.broadcast((shingles[order], doc_freqs[order]))


def compute_num_blocks(df: DataFrame, num_entries: float) -> int:
    return max(
        get_num_partitions(df.sparkSession), int(num_entries // BLOCK_ENTRIES) + 1
    )


def build_shared_entries(
    texts: DataFrame,
    width: int,
    hot: Broadcast,
    block_range: range,
    num_blocks: int,
    num_row_blocks: int,
) -> DataFrame:
    """Build packed ``ENTRY_DTYPES`` rows for ``block_range`` out of ``num_blocks`` column blocks.

    Entries are assigned to row blocks by key. Duplicate texts map to one matrix row, even across
    partitions, so the result does not depend on input partitioning or order.
    """

    def iter_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, FieldArrays]]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                shingles, sizes, keys = build_shingle_sets(
                    batch["text"][text_slice], width
                )
                is_first_occurrence = np.zeros(len(keys), bool)
                is_first_occurrence[np.unique(keys, return_index=True)[1]] = True
                keys = np.repeat(keys, sizes)
                salt = keys.view(np.uint64) * (look_up(*hot.value, shingles) > 0)
                block_ids = (((shingles + salt) >> 32) * np.uint64(num_blocks)) >> 32
                in_range = (block_ids >= block_range.start) & (
                    block_ids < block_range.stop
                )
                selected = np.flatnonzero(
                    in_range & np.repeat(is_first_occurrence, sizes)
                )
                yield block_ids[selected], {
                    "shingle": shingles[selected],
                    "key": keys[selected],
                }

    def build_entries(block: pa.Table) -> pa.Table:
        entries = _build_shared_columns(
            **unpack_entries(block, POSTING_DTYPES), hot=hot.value
        )
        return pa.Table.from_batches(
            [_pack_entries(entries["key"] % num_row_blocks, entries, ENTRY_DTYPES)]
        )

    postings = texts.mapInArrow(
        lambda batches: _pack_batches(iter_postings(batches), POSTING_DTYPES),
        PACKED_SCHEMA,
    )
    return group_by_block(postings, len(block_range)).applyInArrow(
        build_entries, PACKED_SCHEMA
    )


def group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows by block, with one partition for each of ``num_blocks`` consecutive blocks."""
    return df.repartitionById(num_blocks, "block").groupBy("block")


def unpack_entries(block: pa.Table, dtypes: dict[str, type]) -> FieldArrays:
    """Unpack a block's rows into one array per field."""
    fields = pc.list_flatten(block["fields"]).to_pylist()
    return {
        name: np.frombuffer(b"".join(fields[i :: len(dtypes)]), dtype)
        for i, (name, dtype) in enumerate(dtypes.items())
    }


def _build_shared_columns(
    shingle: np.ndarray, key: np.ndarray, hot: tuple
) -> FieldArrays:
    """Merge shingles shared by the same texts into one column, weighted by shingle count."""
    order = np.argsort(shingle)
    starts, lengths = runs(shingle[order])
    may_be_shared = (lengths > 1) | (look_up(*hot, shingle[order[starts]]) > 0)
    order = order[np.repeat(may_be_shared, lengths)]
    order = order[np.lexsort((key[order], shingle[order]))]
    order = order[runs(shingle[order], key[order])[0]]
    shingle, key = shingle[order], key[order]

    starts, lengths = runs(shingle)
    # A hot shingle's postings are salted across all blocks, so its own hash is its column ID.
    hot_freqs = look_up(*hot, shingle[starts])
    posting_hashes = row_sums(mix64(key.view(np.uint64)), row_offsets(lengths))
    column = np.repeat(
        np.where(hot_freqs > 0, shingle[starts], posting_hashes), lengths
    ).view(np.int64)
    doc_freqs = np.repeat(
        np.where(hot_freqs > 0, np.maximum(hot_freqs, 2), lengths), lengths
    )

    shared = np.flatnonzero(doc_freqs > 1)
    shared = shared[np.lexsort((key[shared], column[shared]))]
    starts, weight = runs(column[shared], key[shared])
    first = shared[starts]
    return {
        "key": key[first],
        "column": column[first],
        "holders": doc_freqs[first],
        "weight": weight,
    }


def _pack_batches(
    chunks: Iterable[tuple[np.ndarray, FieldArrays]], dtypes: dict[str, type]
) -> Iterator[pa.RecordBatch]:
    """Buffer chunks until they reach ``BLOCK_ENTRIES``, so each packed row holds many entries."""
    chunks = iter(chunks)
    while True:
        buffered_ids, buffered_fields, num_entries = [], [], 0
        for block_ids, fields in chunks:
            buffered_ids.append(block_ids)
            buffered_fields.append(fields)
            num_entries += len(block_ids)
            if num_entries >= BLOCK_ENTRIES:
                break
        if not buffered_fields:
            return
        merged = {
            name: np.concatenate([fields[name] for fields in buffered_fields])
            for name in dtypes
        }
        yield _pack_entries(np.concatenate(buffered_ids), merged, dtypes)


def _pack_entries(
    block_ids: np.ndarray, fields: FieldArrays, dtypes: dict[str, type]
) -> pa.RecordBatch:
    order = np.argsort(
        block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))), kind="stable"
    )
    starts, lengths = runs(block_ids[order])
    columns = [
        fields[name][order].astype(dtype, copy=False) for name, dtype in dtypes.items()
    ]
    packed = [
        [c[i : i + n].tobytes() for c in columns] for i, n in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "block": block_ids[order[starts]].astype(np.int32),
            "fields": pa.array(packed, pa.list_(pa.binary())),
        }
    )
