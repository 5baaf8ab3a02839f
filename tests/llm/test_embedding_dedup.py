import numpy as np

from gaugemill.llm import embedding_dedup
from gaugemill.llm.embedding_dedup import ForestConfig, find_near_duplicate_vectors
from tests.building import INFINITY, NAN, make_df
from tests.comparing import assert_rows
from tests.llm.corpus import connected_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def table(spark, embeddings):
    return make_df(
        spark,
        [(i, vector, 0) for i, vector in enumerate(embeddings.tolist())],
        VECTOR_SCHEMA,
    )


def brute_force_adjacency(embeddings):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(embeddings), dtype=bool
    )


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    """The vectors have a nonzero mean, like real embeddings, and small leaves force a second pass."""
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 32)) + 1
    embeddings = np.vstack(
        [originals, originals + 0.27 * rng.normal(size=originals.shape)]
    )
    expected_degrees = brute_force_adjacency(embeddings).sum(axis=1)
    forest = ForestConfig(leaf_rows=16, block_rows=64)
    result = find_near_duplicate_vectors(table(spark, embeddings), forest=forest)
    actual_degrees = np.array([row.n_links for row in sorted(result.collect())])
    assert 1000 < expected_degrees.sum() < 2800
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.99 * expected_degrees.sum()


def test_link_counts_are_exact_for_dense_cluster_larger_than_tile(spark):
    rng = np.random.default_rng(2)
    cluster = 1 + 0.03 * rng.normal(size=(150, 16))
    angles = 0.15 * np.arange(12)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    embeddings = rng.permutation(
        np.vstack([cluster, cluster[:20], chain, rng.normal(size=(200, 16))])
    )
    adjacency = brute_force_adjacency(embeddings)
    component_ids = connected_components(
        range(len(embeddings)), np.argwhere(adjacency).tolist()
    )
    assert_rows(
        find_near_duplicate_vectors(
            table(spark, embeddings), forest=ForestConfig(leaf_rows=20, block_rows=40)
        ),
        [
            (i, int(adjacency[i].sum()), root, i == root)
            for i, root in component_ids.items()
        ],
    )


def test_link_counts_are_exact_for_large_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    """A third of the vectors form one cluster, and nearby vectors link to only part of it.

    The search runs in multiple waves.
    """
    rng = np.random.default_rng(3)
    near_duplicates = 1 + 0.02 * rng.normal(size=(1000, 16))
    border_vectors = 1 + rng.uniform(0.1, 0.35, (20, 1)) * rng.normal(size=(20, 16))
    embeddings = np.vstack(
        [
            near_duplicates,
            near_duplicates[:50],
            border_vectors,
            rng.normal(size=(2000, 16)),
        ]
    )
    adjacency = brute_force_adjacency(embeddings)
    n_comparisons = spark.sparkContext.accumulator(0)
    original_compare = embedding_dedup._compare

    def compare_and_count(tiles, min_cosine):
        vectors = np.array(tiles.rows["vector"].to_pylist())
        in_cluster = np.abs(vectors - 1).max(axis=1) < 0.1
        n_comparisons.add(
            sum(int((in_cluster[a] & in_cluster[b]).sum()) for a, b in tiles.pairs())
        )
        return original_compare(tiles, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_compare", compare_and_count)
    forest = ForestConfig(leaf_rows=32, block_rows=99, least_wave_bytes=0)
    result = find_near_duplicate_vectors(table(spark, embeddings), forest=forest)
    assert [row.n_links for row in sorted(result.collect())] == adjacency.sum(
        axis=1
    ).tolist()
    assert result.filter("vec_id < 1050 AND component_id != 0").isEmpty()
    assert n_comparisons.value < len(near_duplicates) ** 2 / 20


def test_handles_edge_case_vectors_ids_and_labels(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, -INFINITY]]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (24, [1.0] * 70_000, 0)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [(31, [1.0, 2.0], 0)] * 2 + [
        (30, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    vectors = make_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )
    expected_cluster = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(vectors), expected_singletons + expected_cluster
    )


def test_handles_empty_input(spark):
    assert_rows(find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)), [])
