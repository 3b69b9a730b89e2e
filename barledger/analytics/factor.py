"""Compute the market factor as the first principal component of recent returns.

The component is an eigenvector of a date-by-date Gram matrix, whose size does not depend on the
number of series. Each partition computes a partial sum, and only the total is collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from barledger.analytics.vectors import as_matrix, build_recent_return_vectors
from barledger.schemas import SERIES_KEY
from barledger.sources.scratch import materialize


def compute_market_factor(bars: DataFrame) -> DataFrame:
    """Compute each series' factor ``loading`` and the factor's explained variance ratio."""
    vectors = materialize(build_recent_return_vectors(bars), "return-vectors")
    partial_moments = vectors.select("vector").mapInArrow(
        _compute_partial_moments, "cell long, value double"
    )
    cells = sorted(partial_moments.groupBy("cell").sum("value").collect())
    factor, explained_share = _compute_principal_component(
        np.array([value for _, value in cells])
    )

    @arrow_udf("double")
    def compute_loading(vector: pa.Array) -> pa.Array:
        return pa.array(np.clip(_normalize_rows(vector) @ factor, -1, 1))

    return vectors.select(
        *SERIES_KEY,
        "n",
        compute_loading("vector").alias("loading"),
        lit(explained_share).alias("explained_share"),
    )


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Centre each vector and scale it to unit length."""
    rows = as_matrix(vectors)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    centred = rows - rows.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's unit vectors.

    A 1 is prepended to each vector so that the result also holds their count and sum.
    """
    moments = 0
    for batch in batches:
        augmented = np.insert(_normalize_rows(batch["vector"]), 0, 1.0, axis=1)
        moments = moments + augmented.T @ augmented
    if np.ndim(moments):
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )


def _compute_principal_component(flat_moments: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the leading eigenvector and its mean squared loading.

    The eigenvector's sign is chosen so that the sum of the loadings is non-negative.
    """
    if not flat_moments.size:
        return flat_moments, 0.0
    moments = flat_moments.reshape(int(np.sqrt(flat_moments.size)), -1)
    count = moments[0, 0]
    vector_sum = moments[0, 1:]
    gram = moments[1:, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    component = (
        eigenvectors[:, -1]
        if eigenvectors[:, -1] @ vector_sum >= 0
        else -eigenvectors[:, -1]
    )
    return component, float(eigenvalues[-1] / count)
