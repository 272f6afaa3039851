"""Test that reconciling an export with its source bounds the number of rows per task."""

from playshelf.operators import profiling


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(profiling, "_COMPARED_ROWS_PER_TASK", 100)
    n_partitions = 2 * spark.sparkContext.defaultParallelism + 1
    source_df = spark.range(50 * n_partitions).selectExpr(
        "id div 2 AS user_id", "10L AS app_id", "60 AS playtime_forever"
    )
    export_df = source_df.selectExpr(
        "user_id", "app_id", "if(user_id = 3, 50, 60) AS playtime_forever"
    )
    diff_df = profiling.reconcile_export(source_df, export_df)
    assert diff_df.collect() == [(3, 10, "changed", 2, 2, 60, 50)]
    assert diff_df.rdd.getNumPartitions() == n_partitions
