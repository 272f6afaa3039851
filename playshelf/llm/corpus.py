"""Readers for the input tables, and helpers for adding result columns and staging operator output."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.functions.columns import evaluate_once
from playshelf.sources.tables import table_path
from playshelf.storage.scratch import new_scratch_folder, scratch_scope

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Just under a power of two, because Arrow's buffers grow by doubling.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_SIZE = "7m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Every task holds several off-heap copies of its batch, in the JVM and in its Python worker.
    A text that exceeds the limit is still passed intact, and the batch size doesn't affect results.
    """
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, _TEXT_BATCH_SIZE)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from `data_dir`. Also applies `limit_arrow_batch_size` to the session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each struct field as a column, evaluating the struct once per row. Replaces columns of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, evaluate_once(struct_expr))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_fn` as Parquet, and clean up the intermediate tables that it staged."""
    path = new_scratch_folder(spark).path
    with scratch_scope(spark):
        result_df = build_fn()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
