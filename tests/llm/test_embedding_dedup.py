"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np

from barledger.llm.embedding_dedup import group_similar_vectors
from barledger.llm.kmeans import fit_centroids
from barledger.llm.queries import find_embedding_duplicates, read_table
from tests.llm.prose import (
    collect_multiset,
    reference_component_ids,
    table,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_dedup(vectors):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_component_ids(range(len(vectors)), np.argwhere(adjacency))
    return Counter(
        (n, adjacency[n].sum(), component_id, n == component_id)
        for n, component_id in enumerate(components)
    )


def make_vectors_with_similarity(vectors, cosines, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def test_detects_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((10_000, 64)))
    cosines = np.where(np.arange(10_000) < 5000, 0.9001, 0.8999)
    vectors = np.vstack(
        [originals, make_vectors_with_similarity(originals, cosines, rng)]
    )
    result = group_similar_vectors(table(spark, enumerate(vectors), VECTOR_SCHEMA))
    duplicates = result.filter("NOT kept").collect()
    assert all(row.component_id == row.vec_id - 10_000 < 5000 for row in duplicates)
    assert len(duplicates) / 5000 >= 0.97


def test_maintains_recall_on_large_corpus_with_many_cells(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((40_000, 64)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_with_similarity(originals[:2000], np.full(2000, 0.8501), rng),
        ]
    )
    df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    small_sample_options = {"cell_size": 20, "sample_per_cell": 1, "iterations": 1}

    def measure_recall(**options):
        result = group_similar_vectors(
            df, min_cosine=0.85, **small_sample_options, **options
        )
        linked = result.filter("n_links > 0").collect()
        assert all(
            (row.n_links, row.component_id) == (1, row.vec_id % 40_000)
            for row in linked
        )
        return len(linked) / 4000

    assert measure_recall(min_recall=0) < 0.9 < 0.93 < measure_recall()


def test_one_dimensional_vectors_across_many_cells(spark):
    vectors = np.arange(-19.5, 20)[:, None]
    result = group_similar_vectors(
        table(spark, enumerate(vectors), VECTOR_SCHEMA), cell_size=4
    )
    assert collect_multiset(result) == brute_force_dedup(vectors)


def test_dense_cluster_and_transitive_chain_match_brute_force(spark, any_scale):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(16) + 0.02 * rng.standard_normal((400, 16))
    angles = np.arange(12) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 14))
    )
    vectors = np.vstack(
        [cluster, cluster[:1].repeat(50, 0), chain, rng.standard_normal((900, 16))]
    )
    vectors = rng.permutation(vectors)
    df = with_conflicting_columns(
        table(spark, enumerate(vectors), VECTOR_SCHEMA), "vector", "cell", "kept"
    )
    assert collect_multiset(group_similar_vectors(df)) == brute_force_dedup(vectors)


def test_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    invalid_rows = list(enumerate(invalid_vectors * 2, 10))
    linked = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [3e300, 4e300]),
        (None, [3e-300, 4e-300]),
    ]
    unlinked = [(3, [3.0, 4.0, 0.0]), (4, [-3.0, -4.0])]
    expected = [(n, 0, n, True) for n, _ in invalid_rows + unlinked] + [
        (n, 3, 1, n == 1) for n, _ in linked
    ]
    result = group_similar_vectors(
        table(spark, invalid_rows + linked + unlinked, VECTOR_SCHEMA)
    )
    assert collect_multiset(result) == Counter(expected)


def test_empty_table(spark):
    assert group_similar_vectors(table(spark, [], VECTOR_SCHEMA)).count() == 0


def test_centroid_is_mean_direction_of_cell(spark):
    rows = [(1, [1.0, 0.1]), (2, [0.1, 5.0]), (3, [9.0, -0.9]), (4, [-0.2, 10.0])]
    centroids = fit_centroids(
        table(spark, rows, "key long, vector array<double>"), 2, 64, 2
    )
    np.testing.assert_allclose(centroids, np.eye(2), atol=1e-12)


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert collect_multiset(
        find_embedding_duplicates(spark, data_dir)
    ) == brute_force_dedup(vectors)
