"""Helpers for querying a data directory with DuckDB and comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playshelf.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, allowing a small floating-point tolerance."""
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)


def sum_operator_metric(df: DataFrame, operator_prefix: str, metric: str) -> int:
    """Sum a metric over the matching operators in the executed plan. `df` must already have been collected."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(
                node.children().apply(i) for i in range(node.children().size())
            )
            total += (
                node.metrics().apply(metric).value()
                if node.nodeName().startswith(operator_prefix)
                else 0
            )
    return total


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths differ in {name}"
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
        return
    actual = actual.drop_null().to_numpy()
    expected = expected.drop_null().to_numpy()
    if actual.dtype.kind == "f":
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual, expected, err_msg=name)
