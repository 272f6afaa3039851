import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from playshelf.functions.arrow import create_local_df
from playshelf.llm.corpus import DOCUMENTS_SCHEMA
from playshelf.llm.mixing import assign_blocks_to_shards, plan_mix, allocate_by_weight
from playshelf.llm.queries import source_mix
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text, words_of

# A 15000-word budget is split across sizes 1000, 6000, 2000, 1000 with weights 5, 2, 1, 5; two hit the 2x size cap.
_TARGETS = {"B": 2000, "a": Fraction(22000, 3), "é": Fraction(11000, 3), None: 2000}


@pytest.fixture
def docs(spark):
    rng = random.Random(1)
    sizes = {"B": 1, "a": 6, "é": 2, None: 1}
    records = [
        (generate_text(rng, n_words), source)
        for source, n in sizes.items()
        for n_words in (7, 31, 62) * 10 * n
    ]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)]
    return create_local_df(spark, rows, "doc_id bigint, text string, source string")


def test_redistributes_excess_budget_from_capped_sources():
    assert allocate_by_weight(Fraction(100), [6, 3, 1, 0], [10, 50, 99, 99]) == [
        10,
        50,
        40,
        0,
    ]
    assert allocate_by_weight(Fraction(100), [1, 1], [10, 0]) == [10, 0]


def test_sources_meet_targets_regardless_of_partitioning(docs):
    mixes = [
        plan_mix(docs.repartition(n), (5, 2, 1), 1.5, block_words=50, shard_blocks=60)
        for n in (1, 5)
    ]
    report = sorted(mixes[0].report().collect())
    assert report == sorted(mixes[1].report().collect())
    assert all(
        row.taken <= 2 * row.size and row.target == float(_TARGETS[row.source])
        for row in report
    )
    for source, target in _TARGETS.items():
        assert sum(row.taken for row in report if row.source == source) == round(target)

    mixed_rows = (
        mixes[0].apply(docs).withColumn("shard", F.spark_partition_id()).collect()
    )
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.doc_id] += len(words_of(row.text))
    assert word_counts == {row.doc_id: row.taken for row in report if row.taken}
    assert sorted((row.doc_id, row.shard) for row in mixed_rows) == [
        (row.doc_id, shard) for row in report for shard in row.shards
    ]
    assert (
        len({row.source for row in mixed_rows[:40]}) == 4
        and mixed_rows[-1].shard == mixes[0].n_shards - 1 == 5
    )


def test_whole_document_sampling_is_within_half_a_document_of_target(docs):
    mixed_rows = (
        plan_mix(docs, {"a": 3, None: 1}, 0.1, whole_documents=True)
        .apply(docs)
        .collect()
    )
    assert set(mixed_rows) <= set(docs.collect())
    for source, target in {"a": 750, None: 250, "B": 0}.items():
        assert sum(
            len(words_of(row.text)) for row in mixed_rows if row.source == source
        ) == pytest.approx(target, abs=31)


def test_sharding_assigns_each_block_once_with_global_shuffle_variance(spark):
    n_blocks = np.array([30_000, 0, 9_000, 1_003])
    n_shards = 400
    assignments = assign_blocks_to_shards(spark, n_blocks, n_shards, seed=1).toPandas()
    for source_idx, n in enumerate(n_blocks):
        assert sorted(assignments.block[assignments.source_no == source_idx]) == list(
            range(n)
        )
    assert set(np.bincount(assignments.shard, minlength=n_shards)) == {100, 101}
    assert np.bincount(
        assignments.shard[assignments.source_no == 0]
    ).var() == pytest.approx(100 * 0.75 * 0.25, rel=0.25)


def test_handles_edge_cases_long_text_and_column_collisions(spark):
    extra_cols = {
        **dict.fromkeys(["size", "shard", "row_key"], F.lit("x")),
        "taken": F.create_map(F.lit(1), F.lit(2)),
    }
    docs = create_local_df(
        spark, [*EDGE_CASE_ROWS, (1, "w " * 500_000, "aa", "web", 0)], DOCUMENTS_SCHEMA
    ).withColumns(extra_cols)
    mix = plan_mix(docs, [1], budget=2)
    assert sorted(row.taken for row in mix.report().collect()) == [
        0,
        0,
        0,
        0,
        6,
        6,
        6,
        1_000_000,
    ]
    mixed_df = mix.apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in mixed_df.drop("text").collect()) == {
        None: 2,
        904: 4,
        1: 2,
    }


def test_empty_input_returns_empty_mix(spark):
    docs = create_local_df(spark, [], DOCUMENTS_SCHEMA)
    mix = plan_mix(docs, [1])
    assert mix.report().collect() == mix.apply(docs).collect() == []


def test_sample_mix_is_50_percent_larger_than_corpus(spark, sample_dir):
    report = source_mix(spark, sample_dir).toPandas()
    assert report.doc_id.is_unique and report.taken.sum() == pytest.approx(
        1.5 * report["size"].sum(), abs=10
    )
