"""Game co-occurrences are counted in bounded memory, regardless of how many libraries a task processes."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa

from playshelf.functions.arrow import to_list_array
from playshelf.operators import overlap
from playshelf.operators.interactions import filter_played
from playshelf.plans import discovery_sql
from playshelf.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql


def test_tile_counts_cooccurrences_in_bounded_memory():
    n_games, n_batches, n_users = 8, 50, 10_000
    base = n_batches * n_users + 1
    libraries = to_list_array(
        np.tile(np.arange(n_games) * base + base - 1, (n_users, 1))
    )
    batches = itertools.repeat(
        pa.record_batch({"app_ids": libraries, "in_stripe": libraries}), n_batches
    )
    tracemalloc.start()
    try:
        result = pa.Table.from_batches(
            overlap._count_tile_cooccurrences(batches, base, n_games, 1)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        result["counts"].to_pylist()
        == [[n_batches * n_users] * (n_games - 1)] * n_games
    )
    assert peak_bytes < 20e6


def test_overlaps_match_sql_when_catalog_spans_multiple_stripes(
    spark, awkward_dir, monkeypatch
):
    played_df = filter_played(read_table(spark, awkward_dir, "playtime"))
    monkeypatch.setattr(
        overlap,
        "_COUNTS_PER_STRIPE",
        played_df.select("app_id").distinct().count() ** 2 // 5,
    )
    result_df = overlap.top_games_by_jaccard(played_df, 10, entries_per_shard=200)
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_dir, discovery_sql.MOST_OVERLAPPING_GAMES)
    )
