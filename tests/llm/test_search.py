import numpy as np
import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import EMBEDDINGS_SCHEMA
from playshelf.llm.queries import nearest_vectors
from playshelf.llm.search import PivotIndex


def _create_vectors_df(spark, rows):
    return create_local_df(
        spark, rows, "vec_id bigint, vector array<bigint>"
    ).repartition(3)


def _search(index: PivotIndex, queries_df, k: int, **options) -> list[tuple]:
    return sorted(
        index.search(
            queries_df.withColumnRenamed("vec_id", "query_id"), k, **options
        ).collect()
    )


def _brute_force_search(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (i for i in range(len(vectors)) if i != query_id),
            key=lambda i: (-scores[i], i),
        )[:k]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return hits


def _make_clustered_vectors(rng: np.random.Generator) -> np.ndarray:
    centers = rng.normal(size=(12, 8))
    centers *= 250 / np.linalg.norm(centers, axis=1, keepdims=True)
    return (centers[rng.integers(12, size=900)] + rng.normal(0, 8, (900, 8))).astype(
        np.int64
    )


@pytest.mark.parametrize(
    "make",
    [
        _make_clustered_vectors,
        lambda rng: rng.permutation(
            np.vstack([rng.integers(-2, 3, (600, 3)), np.full((300, 3), 2)])
        ),
        lambda rng: rng.integers(-(10**9), 10**9, (900, 4))
        // rng.choice([1, 1000, 10**8], (900, 1)),
    ],
    ids=["clusters", "ties and a third equal", "scores beyond a double"],
)
def test_search_matches_brute_force(spark, make):
    vectors = make(np.random.default_rng(1))
    vectors_df = _create_vectors_df(spark, enumerate(vectors.tolist()))
    actual = _search(
        PivotIndex.build(vectors_df, 12),
        vectors_df.where("vec_id % 9 = 0"),
        5,
        block_size=60,
        annulus_size=8,
    )
    assert actual == _brute_force_search(vectors, range(0, 900, 9), 5)


def test_upper_bounds_prune_most_cells_for_clustered_vectors(spark):
    vectors = _make_clustered_vectors(np.random.default_rng(2))
    cells = PivotIndex.build(
        _create_vectors_df(spark, enumerate(vectors.tolist())), 24
    ).cells
    score_thresholds = np.sort(vectors @ vectors.T, axis=1)[:, -6, None]
    assert (cells.ceilings(vectors.astype(float)) >= score_thresholds).mean() < 0.25


def test_handles_edge_cases_and_column_collisions(spark):
    valid_rows = [(0, [1, 2]), (0, [1, 2]), (1, [3]), (2, [1, 1]), (2, [1, 1]), (3, [])]
    invalid_rows = [(4, None), (5, [None, 1]), (6, [2**40, 0]), (None, [9, 9])]
    vectors_df = _create_vectors_df(spark, valid_rows + invalid_rows).withColumns(
        dict.fromkeys(["pivot", "score"], F.lit("x"))
    )
    actual = _search(
        PivotIndex.build(vectors_df),
        vectors_df.where("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)"),
        9,
    )
    assert actual == [(0, 1, 1, 3), (0, 2, 2, 3), (0, 3, 2, 3), (0, 4, 3, 0)]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [
                (0, [-0.001], 1),
                (1, [0.5], None),
                (2, [float("nan")], 1),
                (50, [float("inf")], 1),
            ],
            [(0, 1, 1, -128)],
        ),
    ],
)
def test_quantization_rounds_down_and_skips_non_finite_embeddings(
    spark, tmp_path, rows, expected
):
    create_local_df(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert nearest_vectors(spark, str(tmp_path)).collect() == expected
