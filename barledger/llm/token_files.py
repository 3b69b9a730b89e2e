"""Read and write token IDs as Arrow files of fixed-length sequences.

A dataset is a directory containing ``shards`` and a Parquet ``manifest``. Documents are sorted by
ID, range-partitioned into shards and packed into sequences with these columns:

``input_ids``       fixed-size list of 16-bit token IDs, or 32-bit for larger vocabularies
``attention_mask``  fixed-size list of booleans, false for padding in a shard's last sequence
``doc_ids``         IDs of the documents that end in the sequence
``doc_ends``        exclusive end offset of each of those documents

Each shard is an uncompressed Arrow IPC file. Every batch except the last has the same number of
sequences, so any sequence can be memory-mapped without reading the others.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    expr,
    lit,
    nvl,
    spark_partition_id,
    xxhash64,
)

from barledger.functions.windows import preceding_frame
from barledger.llm.arrays import flatten_lists, to_list_array, row_indices, share
from barledger.llm.texts import iter_text_slices, sanitize_text
from barledger.llm.tokens import Encoder, ids_to_binary
from barledger.scaling.tasks import get_num_partitions
from barledger.sources.filesystem import Folder

BATCH_TOKENS = 1 << 19


class EncodedDocs(NamedTuple):
    """Concatenated token IDs for a batch of documents, with document IDs and end offsets."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray


class TokenShard:
    """Random-access shard reader. Local files are memory-mapped for zero-copy token ID access."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        self._reader = pa.ipc.open_file(filesystem.open_input_file(fs_path))
        self._batch_rows = int(self._reader.schema.metadata[b"batch_rows"])

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return (
            last_batch_idx * self._batch_rows
            + self._reader.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask."""
        batch_idx, row = divmod(range(len(self))[index], self._batch_rows)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[EncodedDocs]:
        """Yield the shard's complete documents in order, one batch at a time."""
        pending = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            num_pending = sum(map(len, pending))
            mask = batch["attention_mask"].flatten()
            pending.append(batch["input_ids"].flatten().filter(mask).to_numpy())
            ends, offsets = flatten_lists(batch["doc_ends"])
            if len(ends):
                ends = (
                    num_pending
                    + row_indices(np.diff(offsets)) * batch["input_ids"].type.list_size
                    + ends
                )
                ids, remainder = np.split(np.concatenate(pending), ends[-1:])
                yield EncodedDocs(ids, batch["doc_ids"].flatten(), ends)
                pending = [remainder]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2048,
    end_id: int = 0,
    shards: int | None = None,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new dataset to ``path``.

    Writes at most ``shards`` files, by default one per shuffle partition. Executors write through
    PyArrow, using a unique file name per task attempt. The manifest is written last and lists only
    the attempts Spark accepted, so readers never see partial output from a lost executor.

    Null or empty texts produce only ``end_id``, and long texts span multiple sequences. Null
    document IDs sort last. Rows with duplicate IDs are all written, ordered by text hash. Empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists("manifest"):
        raise FileExistsError(f"{path} already holds token files")
    folder.make("shards")
    encoder = Encoder(tokenizer_path, end_id)
    root = folder.path
    encoder_bc = share(spark, encoder)
    id_dtype = np.uint16 if encoder.greatest_id < 1 << 16 else np.uint32
    batch_rows = max(1, BATCH_TOKENS // sequence_length)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedDocs]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids, offsets = encoder_bc.value.encode(batch["text"][text_slice])
                yield EncodedDocs(
                    ids.astype(id_dtype), batch["doc_id"][text_slice], offsets[1:]
                )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = first_batch["shard"][0].as_py()
        file = f"shards/{shard:06}-{uuid.uuid4().hex}.arrow"
        chunks = _rechunk(
            encode_batches(chain([first_batch], batches)), batch_rows * sequence_length
        )
        counts = _write_sequences(
            f"{root}/{file}", chunks, id_dtype, sequence_length, batch_rows
        )
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": file} | counts])

    df = docs.select(col(id_column).cast("long"), sanitize_text(text_column))
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned = df.toDF("doc_id", "text").repartitionByRange(
        shards or get_num_partitions(spark), *sort_keys
    )
    ordered = partitioned.sortWithinPartitions(sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    manifest = ordered.mapInArrow(
        write_shard,
        "shard long, file string, n_docs long, n_tokens long, n_sequences long",
    )
    # The unpartitioned window is safe because there is only one row per shard.
    token_offset = F.sum("n_tokens").over(preceding_frame(Window.orderBy("shard")))
    manifest.withColumn("start", nvl(token_offset, lit(0))).write.parquet(
        f"{root}/manifest"
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's index, ``file`` path, counts and global token offset (``start``)."""
    root = Folder(spark, path).path
    manifest = spark.read.parquet(f"{root}/manifest")
    return manifest.withColumn("file", concat(lit(f"{root}/"), "file"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset) and ``ids``."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for ids, doc_ids, ends in TokenShard(shard["file"]).documents():
                offsets = np.insert(ends, 0, 0)
                columns = [doc_ids, start + offsets[:-1], ids_to_binary(ids, offsets)]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])
                start += len(ids)

    shards = read_manifest(spark, path).repartitionById(
        get_num_partitions(spark), expr("int(shard)")
    )
    return shards.mapInArrow(read_shards, "doc_id long, start long, ids binary")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which is not URL-encoded, to a PyArrow filesystem and path."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            path.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _rechunk(parts: Iterator[EncodedDocs], size: int) -> Iterator[EncodedDocs]:
    """Yield chunks of ``size`` tokens across document boundaries. The last may be shorter."""
    ids, doc_ids, ends = next(parts)
    while True:
        while len(ids) > size:
            num_docs = np.searchsorted(ends, size, side="right")
            yield EncodedDocs(ids[:size], doc_ids[:num_docs], ends[:num_docs])
            ids = ids[size:]
            doc_ids = doc_ids[num_docs:]
            ends = ends[num_docs:] - size
        if (next_part := next(parts, None)) is None:
            yield EncodedDocs(ids, doc_ids, ends)
            return
        ends = np.concatenate([ends, next_part.ends + len(ids)])
        ids = np.concatenate([ids, next_part.ids])
        doc_ids = pa.concat_arrays([doc_ids, next_part.doc_ids])


def _write_sequences(
    path: str,
    parts: Iterable[EncodedDocs],
    id_dtype: type,
    length: int,
    batch_rows: int,
) -> dict[str, int]:
    columns = {
        "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), length),
        "attention_mask": pa.list_(pa.bool_(), length),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int32()),
    }
    schema = pa.schema(columns, {"batch_rows": str(batch_rows)})
    filesystem, fs_path = _resolve_filesystem(path)
    counts = np.zeros(3, np.int64)
    with filesystem.open_output_stream(fs_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for ids, doc_ids, ends in parts:
            padded = np.pad(ids, (0, -len(ids) % length))
            end_rows, last_positions = np.divmod(ends - 1, length)
            docs_per_row = np.bincount(end_rows, minlength=len(padded) // length)
            arrays = [
                pa.FixedSizeListArray.from_arrays(padded, length),
                pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(ids), length
                ),
                to_list_array(doc_ids, docs_per_row),
                to_list_array((last_positions + 1).astype(np.int32), docs_per_row),
            ]
            writer.write_batch(pa.record_batch(arrays, schema))
            counts += len(ends), len(ids), len(docs_per_row)
    return dict(zip(["n_docs", "n_tokens", "n_sequences"], counts.tolist()))
