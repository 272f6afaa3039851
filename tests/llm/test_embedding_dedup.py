import numpy as np
import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import EMBEDDINGS_SCHEMA
from playshelf.llm.embedding_dedup import (
    PermutationIndex,
    find_embedding_near_duplicates,
)
from tests.llm.made_up import compute_component_labels


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic clusters with cosine similarities near the threshold, plus some exact duplicates.

    One cluster holds a third of all rows.
    """
    rng = np.random.default_rng(1)
    cluster_ids = rng.permutation(
        np.append(np.zeros(400, int), rng.integers(1, 300, 800))
    )
    vectors = (
        rng.normal(size=(300, 32))[cluster_ids] + rng.normal(0, 0.13, (1200, 32))
    ).astype(np.float32)
    vectors[:40] = vectors[40:50].repeat(4, axis=0)
    labels = (rng.random(1200) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1200, dtype=bool)
    )
    embeddings = create_local_df(
        spark,
        zip(range(1200), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDINGS_SCHEMA,
    )
    return (
        embeddings.repartition(3),
        adjacency.sum(axis=1),
        compute_component_labels(range(1200), np.argwhere(adjacency).tolist()),
    )


def test_single_pivot_with_small_blocks_matches_brute_force(planted):
    embeddings, n_links, roots = planted
    actual = find_embedding_near_duplicates(
        embeddings, index=PermutationIndex(n_pivots=1, block_size=200)
    ).collect()
    assert sorted(actual) == [
        (vec_id, n_links[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_index_has_high_recall_without_double_counting_links(planted):
    embeddings, n_links, roots = planted
    actual = (
        find_embedding_near_duplicates(
            embeddings, index=PermutationIndex(block_size=150)
        )
        .orderBy("vec_id")
        .toPandas()
    )
    assert (actual.n_links <= n_links).all()
    assert all(
        roots[component_id] == roots[vec_id]
        for vec_id, component_id in enumerate(actual.component_id)
    )
    for in_large_cluster in (False, True):
        mask = (n_links > 20) == in_large_cluster
        assert actual.n_links[mask].sum() >= 0.98 * n_links[mask].sum() > 0


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    duplicated_rows = [
        (5, [1.0, 0.0], 1),
        (6, None, 1),
        (7, [0.0, 0.0], 1),
        (8, [1.0, None], 1),
        (9, [1.0, 0.0], None),
    ]
    duplicated_rows += [
        (10, [float("nan"), 1.0], 1),
        (11, [float("inf"), 1.0], 1),
        (12, [], 1),
    ]
    rows = [
        *duplicated_rows,
        *duplicated_rows,
        (None, [3.0], 1),
        (4, [1.0, 0.0], 2),
        (4, [0.0, 1.0], 2),
    ]
    embeddings = create_local_df(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(["node", "n_links"], F.lit("x"))
    )
    assert find_embedding_near_duplicates(embeddings).orderBy("vec_id").collect() == [
        (None, 2, 5, False),
        *[
            (vec_id, 2 * (vec_id == 5), vec_id, True)
            for vec_id in range(4, 13)
            for _ in range(2)
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_near_duplicates(
            create_local_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
