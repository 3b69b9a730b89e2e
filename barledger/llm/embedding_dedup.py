"""Find near-duplicate embeddings by comparing only vectors that share a k-means cell.

See Abbas et al., "SemDeDup" (2023). Here each vector is assigned to several of its nearest cells
(multi-probe), so that pairs across a cell boundary are still compared. A larger corpus has more
boundaries, so the number of probes is calibrated on the fitted cells.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    expr,
    forall,
    size,
    when,
    xxhash64,
)

from barledger.functions.frames import sql, stack
from barledger.llm.arrays import flatten_lists, to_list_array
from barledger.llm.kmeans import (
    fit_centroids,
    find_nearest_cells,
    estimate_probes_for_recall,
    normalize_vectors,
)
from barledger.llm.linkage import (
    Comparer,
    block_id,
    compare_tiles,
    assign_blocks,
    label_groups,
    with_group_labels,
)
from barledger.llm.rows import broadcast_if_small
from barledger.sources.scratch import workspace

# Cells are compared in passes. Each pass shuffles at most roughly this many copies of a vector.
PROBES_PER_PASS = 4


def group_similar_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_cosine: float = 0.9,
    cell_size: int = 256,
    min_probes: int = 4,
    min_recall: float = 0.95,
    sample_per_cell: int = 64,
    iterations: int = 4,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Two vectors are linked if they share one of their nearest cells and their cosine similarity, in
    double precision, is at least ``min_cosine``. ``component_id`` is the minimum id in the
    connected component, and the row with that id is ``kept``. Each vector is assigned to
    ``min_probes`` cells, or more if needed to reach ``min_recall`` on synthetic pairs exactly at
    the threshold. Centroids are fitted on ``sample_per_cell`` vectors per cell, but every vector is
    assigned and compared. Oversized cells are split into tiles, all of which are computed.

    Null, empty and zero vectors, and those with null or non-finite components, are never linked.
    Neither are vectors of different lengths. Identical vectors are always linked, so duplicate rows
    link to each other and have the same ``kept`` value. ``component_id`` is null only if every id
    in the group is null. Empty input produces an empty result.
    """
    vector = col(vector_column)
    is_valid = forall(vector, lambda x: F.abs(x) < np.inf) & exists(
        vector, lambda x: x != 0
    )
    members = vectors.select(
        col(id_column).alias("id"),
        when(is_valid, xxhash64(vector)).alias("key"),
        vector.alias("vector"),
    )
    distinct = members.dropna(subset="key").groupBy("key")
    distinct = distinct.agg(
        *sql("count(*) AS copies", "min(id) AS least_id", "any_value(vector) AS vector")
    )
    with workspace(vectors.sparkSession, "vectors") as checkpoint:
        # Release the copy used for fitting before the shuffle replicates each vector per probe.
        with workspace(vectors.sparkSession, "centroids") as checkpoint_for_fitting:
            distinct = checkpoint_for_fitting(distinct, "distinct")
            centroids = fit_centroids(distinct, cell_size, sample_per_cell, iterations)
            num_probes = estimate_probes_for_recall(
                distinct, centroids, min_cosine, min_recall, min_probes
            )
            items = checkpoint(_with_cells(distinct, centroids, num_probes), "items")
        assignments = items.drop("least_id").withColumn("cell", explode("cells"))
        assignments = assignments.withColumn("home", xxhash64("cell", size("vector")))
        blocked, buckets = assign_blocks(assignments, size("vector"), checkpoint)
        make_comparer = partial(
            _make_cosine_comparer, width=centroids.shape[1], min_cosine=min_cosine
        )
        tiles = broadcast_if_small(_build_cell_tiles(buckets))
        num_passes = -(-num_probes // PROBES_PER_PASS)
        *earlier_passes, last_pass = (
            compare_tiles(
                blocked.filter(f"cell % {num_passes} = {pass_idx}").drop("home"),
                tiles,
                make_comparer,
            )
            for pass_idx in range(num_passes)
        )
        labels = label_groups(
            items,
            stack(*[checkpoint(links, "pass") for links in earlier_passes], last_pass),
            checkpoint,
        )
    return with_group_labels(members.drop("vector"), labels).select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _with_cells(items: DataFrame, centroids: np.ndarray, num_probes: int) -> DataFrame:
    broadcast_centroids = items.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_vectors(
                batch["vector"], broadcast_centroids.value.shape[1]
            )
            cells = find_nearest_cells(
                unit_vectors, broadcast_centroids.value, num_probes
            )
            yield batch.append_column(
                "cells", to_list_array(cells.ravel(), np.full(*cells.shape))
            )

    return items.mapInArrow(assign_cells, f"{items.schema.toDDL()}, cells array<int>")


def _build_cell_tiles(buckets: DataFrame) -> DataFrame:
    """Build the tiles on and above the diagonal of each cell's cosine similarity matrix."""
    rows = buckets.withColumn("row", expr("explode(sequence(0L, slices - 1))"))
    tiles = rows.withColumn("column", expr("explode(sequence(row, slices - 1))"))
    return tiles.select(
        block_id(tiles.row).alias("low"), block_id(tiles.column).alias("high")
    )


def _make_cosine_comparer(table: pa.Table, width: int, min_cosine: float) -> Comparer:
    unit_vectors = normalize_vectors(table["vector"], width)
    cells = flatten_lists(table["cells"])[0].reshape(len(unit_vectors), -1)
    # Deduplicate pairs that share several cells by counting them only in the first shared cell.
    earlier_cells = np.where(cells < table["cell"].to_numpy()[:, None], cells, -1)

    def compare(left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        left_idx, right_idx = np.nonzero(
            unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        )
        for left_cells in earlier_cells[left].T[:-1]:
            is_first = (cells[right][right_idx] != left_cells[left_idx, None]).all(
                axis=1
            )
            left_idx = left_idx[is_first]
            right_idx = right_idx[is_first]
        return left_idx, right_idx

    return compare
