"""Landing folders: downloads stored as plain files, partitioned by delivery date and provider::

    <root>/delivery_date=2024-06-28/provider=alderfeed/17@bcdfg_xa_d.csv

The file ID prefix (``17@``) is optional, so any tool can drop files into a landing folder. Names
are percent-encoded, and names too long for a file system are split into subfolders with ``/~``.

Spark skips empty files and files whose names start with ``_``, such as the one for ``.SPX``. These
are listed separately, because a load would otherwise mistake an older file for the latest.
"""

import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_millis,
    try_url_decode,
    url_encode,
    xxhash64,
)

from barledger.functions.frames import stack
from barledger.scaling.tasks import get_num_partitions
from barledger.sources.filesystem import Folder

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DELIVERY_GLOB = "provider=*/[^.]*.csv"
_PATH_PATTERN = r"/delivery_date=([^/]+)/provider=([^/]*)/(?:(-?[0-9]+)@)?([^/]*)\z"
_MAX_SEGMENT_LENGTH = 200
_CONTINUATION_MARKER = "/~"


def write_landing_folder(files: DataFrame, root: str) -> None:
    """Write each non-empty payload under ``root``, byte for byte, from the executors."""
    folder = Folder(files.sparkSession, root)
    folder.make("")
    root_uri = _to_arrow_uri(folder.path)
    relative_path = format_string(
        "delivery_date=%s/provider=%s/%d@%s",
        expr("string(delivery_date)"),
        _encode_name("provider"),
        "file_id",
        _encode_name("file_name"),
    )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for file_name, content in zip(batch["name"].to_pylist(), batch["content"]):
                _write_atomically(
                    fs, posixpath.join(base_path, file_name), content.as_buffer()
                )
            yield batch.select(["name"])

    payloads = files.filter("length(content) > 0").select(
        relative_path.alias("name"), "content"
    )
    repartitioned = payloads.repartition(get_num_partitions(files.sparkSession), "name")
    repartitioned.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read a landing folder, or one of its delivery subfolders, as ``schemas.SOURCE_FILES``.

    All deliveries are read in one scan. ``delivery_date`` comes from the file listing, so filtering
    on it prunes the files of other deliveries without opening them.
    """
    # Coalesce because Spark would start a task for every 32 files, however small they are.
    files = _to_source_files(_read_binary_files(spark.read, root)).coalesce(
        get_num_partitions(spark)
    )
    return add_skipped_files(files, root)


def stream_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files visible to Spark. Add each delivery atomically, with a single rename."""
    return _to_source_files(_read_binary_files(spark.readStream, root))


def add_skipped_files(files: DataFrame, root: str) -> DataFrame:
    """Add the empty and ``_``-prefixed files that Spark skips, reading them on the executors."""
    spark = files.sparkSession
    folder = Folder(spark, root)
    listed = folder.glob(_DELIVERY_GLOB) + folder.glob(
        f"delivery_date=*/{_DELIVERY_GLOB}"
    )
    skipped = [
        f for f in listed if not f.length or posixpath.basename(f.path).startswith("_")
    ]
    if not skipped:
        return files

    def read_bytes(path: str) -> bytes:
        fs, fs_path = FileSystem.from_uri(_to_arrow_uri(path))
        with fs.open_input_file(fs_path) as stream:
            return stream.read()

    # Use a UDF so that content is read only for files that pass the caller's filters.
    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            for path in paths.to_pylist():
                yield pa.array([read_bytes(path) if path else b""])

    listing = spark.createDataFrame(
        skipped, "path string, length bigint, millis bigint"
    ).select(
        "path",
        col("path").alias("listed_as"),
        timestamp_millis("millis").alias("modificationTime"),
        read_content(expr("if(length > 0, path, NULL)")).alias("content"),
    )
    return stack(files, _to_source_files(listing))


def _to_arrow_uri(path: str) -> str:
    return quote(path.replace("s3a://", "s3://", 1), safe=":/@")


def _read_binary_files(reader, root: str) -> DataFrame:
    files = (
        reader.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .load(root, recursiveFileLookup=True)
    )
    # Spark pushes down filters on _metadata.file_path, pruning files before it opens them.
    return files.selectExpr("*", "_metadata.file_path AS listed_as")


def _to_source_files(listing: DataFrame) -> DataFrame:
    def extract_group(index: int, column: str = "path") -> Column:
        return regexp_extract(
            replace(column, lit(_CONTINUATION_MARKER)), _PATH_PATTERN, index
        )

    return listing.select(
        coalesce(extract_group(3).try_cast("long"), xxhash64(extract_group(0))).alias(
            "file_id"
        ),
        _decode_name(extract_group(2)).alias("provider"),
        _decode_name(extract_group(4)).alias("file_name"),
        extract_group(1, "listed_as").try_cast("date").alias("delivery_date"),
        expr("modificationTime AS landed_at"),
        "content",
    ).filter("delivery_date IS NOT NULL")


def _encode_name(column: str) -> Column:
    encoded = regexp_replace(url_encode(column), r"\*", "%2A")
    return regexp_replace(
        encoded, f"(.{{{_MAX_SEGMENT_LENGTH}}})", f"$1{_CONTINUATION_MARKER}"
    )


def _decode_name(name: Column) -> Column:
    return coalesce(try_url_decode(name), name)


def _write_atomically(fs: FileSystem, path: str, content: pa.Buffer) -> None:
    """Write to a temp file hidden from Spark, then rename, so failures expose no partial file."""
    parent = posixpath.dirname(path)
    temp_path = posixpath.join(parent, f"_{uuid.uuid4().hex}")
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
