"""Find series with highly correlated recent returns using locality-sensitive hashing (LSH).

Spearman's correlation is the cosine similarity of centred ranks, so random hyperplanes (Charikar,
2002) hash similar series to the same bucket, avoiding an all-pairs comparison. Adding series grows
the bucket count rather than the bucket size. Each bucket is checked exactly by a matrix product,
with oversized buckets split into tiles.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode

from barledger.analytics.correlations import PAIR_TYPES
from barledger.analytics.vectors import as_lists, as_matrix, build_recent_return_vectors
from barledger.functions.frames import sql
from barledger.scaling.batches import GroupedBatch, map_groups
from barledger.scaling.hot_keys import salted_join
from barledger.scaling.tiles import TILE_KEY, replicate_to_tiles
from barledger.schemas import DOUBLE, SERIES_KEY
from barledger.sources.scratch import materialize

# False negative rate for a pair exactly at the threshold. It is lower for more correlated pairs.
MISS_RATE = 0.01
MIN_BANDS = 6

SERIES_PER_BUCKET = 256
SERIES_PER_SLICE = 2000
SEED = 60

_BUCKET_KEY = ["band", "bucket"]


def find_similar_series(
    bars: DataFrame,
    min_correlation: float = 0.9,
    series_per_bucket: int = SERIES_PER_BUCKET,
    series_per_slice: int = SERIES_PER_SLICE,
) -> DataFrame:
    """Find series pairs at or above ``min_correlation``, with their exact rank correlation."""
    if not 0 < min_correlation < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    rank_udf = arrow_udf(_centred_ranks, "array<tinyint>")
    ranked = build_recent_return_vectors(bars).select(
        *SERIES_KEY, rank_udf("vector").alias("ranks")
    )
    ranked = materialize(ranked, "ranks")
    planes = _generate_hyperplanes(ranked, min_correlation, series_per_bucket)

    @arrow_udf("array<bigint>")
    def hash_to_buckets(ranks: pa.Array) -> pa.Array:
        return as_lists(_assign_buckets(as_matrix(ranks), planes))

    bucketed = ranked.select(
        "*", posexplode(hash_to_buckets("ranks")).alias(*_BUCKET_KEY)
    )
    slice_counts = bucketed.groupBy(_BUCKET_KEY).agg(
        expr(f"ceil(count(*) / {series_per_slice}) AS slices")
    )
    oversized_buckets = materialize(slice_counts.where("slices > 1"), "crowded-buckets")
    sliced = salted_join(
        bucketed,
        oversized_buckets,
        _BUCKET_KEY,
        spread_by="provider_symbol",
        how="left",
    )
    tiles = replicate_to_tiles(sliced, expr("coalesce(slices, 1)"))
    kernel = partial(
        _find_correlated_pairs, planes=planes, min_correlation=min_correlation
    )
    output_schema = dict(PAIR_TYPES, correlation=DOUBLE)
    return map_groups(
        tiles, [*_BUCKET_KEY, *TILE_KEY], SERIES_KEY, kernel, output_schema
    )


def _centred_ranks(vectors: pa.Array) -> pa.Array:
    """Return centred ranks, doubled so that tied ranks are also small integers."""
    returns = pd.DataFrame(as_matrix(vectors))
    return as_lists(
        (2 * returns.rank(axis=1) - (returns.shape[1] + 1)).to_numpy(np.int8)
    )


def _generate_hyperplanes(
    ranked: DataFrame, min_correlation: float, series_per_bucket: int
) -> np.ndarray:
    """Generate random hyperplanes as an array of shape (dates, bands, bits).

    Uses enough bits to separate typical pairs, which are already somewhat correlated through the
    market, and enough bands for a highly correlated pair to collide in at least one.
    """
    daily_stats = (
        ranked.selectExpr("posexplode(ranks) AS (day, rank)")
        .groupBy("day")
        .agg(
            *sql(
                "count(*) AS series",
                "avg(rank) AS mean",
                "avg(pow(rank, 2)) AS mean_square",
            )
        )
        .collect()
    )
    if not daily_stats:
        return np.zeros((0, 1, 1))
    baseline_corr = sum(row.mean**2 for row in daily_stats) / sum(
        row.mean_square for row in daily_stats
    )
    baseline_corr = min(baseline_corr, min_correlation / 2)
    num_bits = max(
        1,
        math.ceil(
            math.log(
                series_per_bucket / daily_stats[0].series,
                _collision_probability(baseline_corr),
            )
        ),
    )
    num_bands = max(
        MIN_BANDS,
        math.ceil(
            math.log(MISS_RATE, 1 - _collision_probability(min_correlation) ** num_bits)
        ),
    )
    # Integer coefficients make the dot products exact, so every task hashes a series identically.
    return np.rint(
        np.random.default_rng(SEED).normal(
            0, 1000, (len(daily_stats), num_bands, num_bits)
        )
    )


def _collision_probability(correlation: float) -> float:
    """Return the probability that two series fall on the same side of a random hyperplane."""
    return 1 - math.acos(correlation) / math.pi


def _assign_buckets(ranks: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return each series' LSH bucket ID in each band."""
    return (np.tensordot(ranks, planes, axes=1) > 0) @ (1 << np.arange(planes.shape[2]))


def _find_correlated_pairs(
    tiles: GroupedBatch, planes: np.ndarray, min_correlation: float
) -> dict:
    ranks = as_matrix(tiles.table["ranks"].combine_chunks()).astype(float)
    squared_norms = (ranks * ranks).sum(axis=1)
    a, b = _find_candidate_pairs(
        tiles, ranks / np.sqrt(squared_norms)[:, None], min_correlation
    )

    # Emit each pair only from the first band in which it collides, which avoids a distinct().
    candidate_rows = np.union1d(a, b)
    buckets = np.zeros((len(ranks), planes.shape[1]), np.int64)
    buckets[candidate_rows] = _assign_buckets(ranks[candidate_rows], planes)
    band = tiles.numbers("band")
    for prior_band in range(band.max()):
        no_prior_collision = (band[a] <= prior_band) | (
            buckets[a, prior_band] != buckets[b, prior_band]
        )
        a, b = a[no_prior_collision], b[no_prior_collision]

    correlation = sum(day_ranks[a] * day_ranks[b] for day_ranks in ranks.T) / np.sqrt(
        squared_norms[a] * squared_norms[b]
    )
    meets_threshold = correlation >= min_correlation
    keys = [
        tiles.table[name].take(indices[meets_threshold])
        for indices in (a, b)
        for name in SERIES_KEY
    ]
    return dict(zip(PAIR_TYPES, keys), correlation=correlation[meets_threshold])


def _find_candidate_pairs(
    tiles: GroupedBatch, unit_vectors: np.ndarray, min_correlation: float
) -> np.ndarray:
    """Return row index pairs that may meet the threshold, using float32 with a rounding margin."""
    unit_vectors = unit_vectors.astype(np.float32)
    slice_ids = tiles.numbers("slice")
    on_diagonal = np.equal(*map(tiles.numbers, TILE_KEY))
    candidates = []
    for start, size in zip(tiles.starts, tiles.sizes):
        tile = unit_vectors[start : start + size]
        flat_indices = np.flatnonzero(tile @ tile.T.copy() > min_correlation - 1e-4)
        a, b = pairs = np.array(np.divmod(flat_indices, size)) + start
        candidates.append(
            pairs[:, (a < b) & (on_diagonal[start] | (slice_ids[a] != slice_ids[b]))]
        )
    return np.hstack(candidates)
