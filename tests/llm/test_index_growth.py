"""Tests that vector indexes scale their pivot count with table size without losing recall."""

import numpy as np
import pyarrow as pa

from playshelf.functions.arrow import to_list_array
from playshelf.llm.embedding_dedup import (
    PermutationIndex,
    find_embedding_near_duplicates,
)
from playshelf.llm.search import PivotIndex


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_permutation_pivot_count_scales_with_sqrt_of_row_count_within_bounds():
    assert [
        PermutationIndex().pivots_for(n) for n in (0, 10**6, 4 * 10**6, 10**12)
    ] == [512, 2000, 4000, 16_384]
    assert PermutationIndex(n_pivots=1).pivots_for(10**6) == 1


def test_permutation_index_with_max_pivots_finds_pairs_just_above_threshold(spark):
    n, cosine = 10_000, 0.9801
    base, orthogonal = map(unit, np.random.default_rng(1).normal(size=(2, n, 64)))
    orthogonal = unit(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    table = pa.table(
        {
            "vec_id": np.arange(2 * n),
            "embedding": to_list_array(vectors),
            "label": np.zeros(2 * n, np.int32),
        }
    )
    index = PermutationIndex(min_pivots=PermutationIndex.max_pivots)
    duplicates = (
        find_embedding_near_duplicates(spark.createDataFrame(table), 0.98, index)
        .where("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - n and row.n_links == 1 for row in duplicates
    )
    assert len(duplicates) >= 0.99 * n


def test_search_stays_exact_as_pivot_count_grows(spark):
    vectors = np.random.default_rng(2).integers(-20, 20, (6000, 4))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "vector": to_list_array(vectors)})
    )
    index = PivotIndex.build(vectors_df, n_pivots=2, cell_size=20, max_pivots=200)
    assert len(index.cells.pivots) == 200

    hits = index.search(
        vectors_df.where("vec_id < 40").withColumnRenamed("vec_id", "query_id"), 3
    ).collect()
    scores = vectors[:40] @ vectors.T
    np.fill_diagonal(scores, -(10**6))
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert sorted(hits) == [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id])
        for (query_id, rank), vec_id in np.ndenumerate(top_k_ids)
    ]
