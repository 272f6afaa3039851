import itertools
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.components import connected_components, find_local_roots
from playshelf.llm.corpus import BATCH_SIZE_SETTING, limit_arrow_batch_size
from playshelf.llm.prefix_sums import with_exclusive_prefix_sum
from playshelf.llm.text import Words, chunk_slices
from tests.llm.made_up import compute_component_labels, words_of

_TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", "\xa0", "\0", "a", "é", "abcdefg", "abcdefgh"]
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.lists(_TEXT_FRAGMENTS).map("".join), min_size=1))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    vocabulary, codes = words.distinct()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert vocabulary.take(codes).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_chunk_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["abc", None, "x" * 50, "de", "fgh", "ij"])
    assert list(chunk_slices(texts, 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(rng.sample(range(100), 100)),
        *((399, leaf) for leaf in range(100, 400)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
    ]
    expected = compute_component_labels(range(600), edges)
    actual = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), chunk_size=3
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert find_local_roots(600, *np.array(edges).T).tolist() == list(expected.values())


def test_exclusive_prefix_sum_follows_hash_order(spark):
    df = spark.range(9000).selectExpr(
        "id % 7 AS size", "least(id % 5, 1) AS kind", "xxhash64(id) AS draw"
    )
    totals = [0, 0]
    for row in (
        with_exclusive_prefix_sum(df, "before", F.col("size"), "kind", F.col("draw"))
        .orderBy("draw")
        .collect()
    ):
        assert row.before == totals[row.kind]
        totals[row.kind] += row.size


def test_limits_arrow_batch_size_without_splitting_texts_or_overriding_user_config(
    spark,
):
    def get_batch_sizes_mb(session) -> list[int]:
        def measure_batches(batches):
            for batch in batches:
                yield pa.record_batch({"size": [batch["text"].nbytes // 2**20]})

        limit_arrow_batch_size(session)
        texts = session.range(0, 15, 1, 1).selectExpr(
            f"repeat('a', if(id = 0, 20, 1) * {2**20}) AS text"
        )
        return [
            row.size
            for row in texts.mapInArrow(measure_batches, "size bigint").collect()
        ]

    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_SIZE_SETTING, "50m")
    assert get_batch_sizes_mb(spark.newSession()) == [20, 7, 7]
    assert get_batch_sizes_mb(configured_session) == [34]
