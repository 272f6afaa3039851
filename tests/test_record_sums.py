"""Rows are summed and packed by key in a single shuffle, and small groups are bundled into one stored row."""

import numpy as np
import pyarrow as pa

from playshelf.functions.records import Groups, sum_and_map_groups, flatten_bundles
from playshelf.operators import sweeps
from tests.comparing import assert_same_rows

RECORD_DTYPE = np.dtype([("item", "<i8"), ("amount", "<i8")])


def test_rating_matrix_uses_one_shuffle_and_bundles_small_groups(
    spark, monkeypatch, capsys
):
    staged_dfs = []
    monkeypatch.setattr(sweeps, "stage", lambda df: staged_dfs.append(df) or df)
    matrix = sweeps.RatingMatrix(
        spark.range(5000).selectExpr(
            "id AS user_id", "id % 7 AS app_id", "sin(id) AS z"
        )
    )
    staged_dfs[0].select("*").explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert staged_dfs[0].count() < 500
    assert matrix.by_user.count() == 5000


def test_sums_are_complete_when_skewed_key_spans_multiple_chunks(spark):
    df = spark.range(700_000, numPartitions=2).selectExpr(
        "if(id % 10 > 0, 3, id % 1000 - 500) AS owner",
        "id % 250001 AS item",
        "id AS amount",
    )

    def compute_totals(chunks):
        for keys, records, lengths in chunks:
            weighted_sums = np.add.reduceat(
                records["amount"] * (records["item"] % 9), np.cumsum(lengths) - lengths
            )
            yield pa.record_batch(
                {"owner": keys, "n_items": lengths, "weighted": weighted_sums}
            )

    result_df = sum_and_map_groups(
        df,
        "owner",
        ["item"],
        RECORD_DTYPE,
        compute_totals,
        "owner bigint, n_items bigint, weighted bigint",
    )
    agg_sql = "count(DISTINCT item) AS n_items, sum(amount * (item % 9)) AS weighted"
    assert_same_rows(
        result_df.toArrow(),
        spark.sql(
            f"SELECT owner, {agg_sql} FROM {{rows}} GROUP BY 1", rows=df
        ).toArrow(),
    )


def test_flatten_bundles_recovers_all_groups_from_sliced_batches():
    keys = np.random.default_rng(1).zipf(1.3, 3000) - 5
    groups = Groups.summed(
        keys, np.array([(i, -i) for i in range(len(keys))], RECORD_DTYPE), ["item"]
    )
    bundles = groups.bundles()
    result = pa.Table.from_batches(
        flatten_bundles(
            [bundles[:3], bundles[3:3], bundles[3:]], "owner", RECORD_DTYPE, "items"
        )
    )
    assert result["owner"].to_pylist() == sorted(set(keys))
    for row in result.to_pylist():
        expected = [(i, -i) for i in np.flatnonzero(keys == row["owner"])]
        assert np.frombuffer(row["items"], RECORD_DTYPE).tolist() == expected
