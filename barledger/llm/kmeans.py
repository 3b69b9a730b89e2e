"""Spherical k-means: cluster vectors into cells by cosine similarity to unit-norm centroids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from barledger.llm.arrays import flatten_lists, sum_over_tasks

# Centroids are collected and broadcast, so their total number of values is capped (32 MB).
MAX_CENTROID_VALUES = 1 << 22

# Maximum number of cosine similarities held in memory at once.
MAX_SCORES = 1 << 21

# Maximum number of pairs used to estimate recall.
RECALL_SAMPLE_PAIRS = 1024


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Zero-pad and L2-normalize finite, non-zero vectors into the rows of a float64 matrix."""
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(offsets) - 1, width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    matrix = np.ldexp(matrix, -exponents)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest cells, in ascending index order."""
    k = min(k, len(centroids))
    batch_size = max(1, MAX_SCORES // len(centroids))
    cells = np.empty((len(unit_vectors), k), np.int32)
    for start in range(0, len(unit_vectors), batch_size):
        similarities = unit_vectors[start : start + batch_size] @ centroids.T
        cells[start : start + batch_size] = np.argpartition(similarities, -k, axis=1)[
            :, -k:
        ]
    return np.sort(cells, axis=1)


def fit_centroids(
    vectors: DataFrame, cell_size: int, sample_per_cell: int, iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm on Spark over ``(key, vector)`` rows whose keys are distinct hashes.

    Fits one cell per ``cell_size`` vectors, subject to ``MAX_CENTROID_VALUES``. Each iteration
    uses about ``sample_per_cell`` vectors per cell, sampled by key.
    """
    num_vectors, width = vectors.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    num_cells = max(1, min(-(-num_vectors // cell_size), MAX_CENTROID_VALUES // width))
    fraction = num_cells * sample_per_cell / max(num_vectors, 1)
    sample = _sample(vectors, fraction)
    centroids = _collect_sample(vectors, num_cells, num_vectors, width)
    if not len(centroids):
        return np.eye(1, width)
    for _ in range(iterations):
        sums = _sum_vectors_by_cell(sample, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        # Keep the previous centroid if a cell is empty or its vectors sum to zero.
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def estimate_probes_for_recall(
    vectors: DataFrame,
    centroids: np.ndarray,
    min_cosine: float,
    min_recall: float,
    min_probes: int,
) -> int:
    """Estimate how many nearest cells each vector must be assigned to for ``min_recall``.

    Sampled ``(key, vector)`` rows are each paired with a randomly rotated copy at exactly
    ``min_cosine``. These are the hardest pairs to find, and they get harder with more cells.
    """
    num_cells, width = centroids.shape
    if num_cells <= min_probes:
        return num_cells
    # Rehash the keys so that this sample is independent of the one that initialized the centroids.
    rehashed = vectors.withColumn("key", xxhash64("key"))
    sample_size = min(RECALL_SAMPLE_PAIRS, MAX_CENTROID_VALUES // width)
    unit_vectors = _collect_sample(rehashed, sample_size, vectors.count(), width)
    pairs, num_probes = (
        unit_vectors,
        _rotate_randomly(unit_vectors, min_cosine),
    ), min_probes
    while num_probes < num_cells:
        left_cells, right_cells = (
            find_nearest_cells(side, centroids, num_probes) for side in pairs
        )
        shares_cell = (
            np.diff(np.sort(np.hstack([left_cells, right_cells]), axis=1), axis=1) == 0
        ).any(axis=1)
        if shares_cell.mean() >= min_recall:
            return num_probes
        num_probes += max(1, num_probes // 8)
    return num_cells


def _sample(vectors: DataFrame, fraction: float) -> DataFrame:
    return vectors.filter(pmod("key", lit(1 << 32)) < fraction * (1 << 32))


def _collect_sample(
    vectors: DataFrame, sample_size: int, num_vectors: int, width: int
) -> np.ndarray:
    """Collect ``sample_size`` unit vectors, prefiltering so each task does not send that many."""
    candidates = _sample(vectors, (2 * sample_size + 64) / max(num_vectors, 1))
    return normalize_vectors(
        candidates.orderBy("key").limit(sample_size).toArrow()["vector"], width
    )


def _rotate_randomly(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given cosine."""
    orthogonal = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * unit_vectors + np.sqrt(max(0, 1 - cosine**2)) * orthogonal


def _sum_vectors_by_cell(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        unit_vectors = normalize_vectors(batch["vector"], sums.shape[1])
        np.add.at(
            sums,
            find_nearest_cells(unit_vectors, broadcast_centroids.value, 1)[:, 0],
            unit_vectors,
        )

    return sum_over_tasks(vectors.select("vector"), accumulate, centroids.shape)
