"""Download provider files on the executors."""

from collections.abc import Iterator
from http.client import HTTPException
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

TIMEOUT_SECONDS = 30
USER_AGENT = "barledger"

# URL syntax characters to leave unescaped. Other special characters in symbols are percent-encoded.
_URL_SAFE_CHARS = ":/?&=%@+,;"


def download(requests: DataFrame, max_connections: int) -> DataFrame:
    """Fetch each ``url`` and return ``provider``, ``file_name`` and ``content``.

    At most ``max_connections`` requests run concurrently. A failed request yields null content, so
    only the series that read that file fail.
    """
    return (
        requests.select("provider", "file_name", "url")
        .repartition(max_connections, "url")
        .mapInArrow(_fetch_batches, "provider string, file_name string, content binary")
    )


def _fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, url in enumerate(batch["url"].to_pylist()):
            content = pa.array([_fetch(url)], pa.binary())
            yield batch.slice(row_index, 1).drop_columns("url").append_column(
                "content", content
            )


def _fetch(url: str) -> bytes | None:
    request = Request(
        quote(url, safe=_URL_SAFE_CHARS), headers={"User-Agent": USER_AGENT}
    )
    try:
        with urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.read()
    except (OSError, HTTPException):
        return None
