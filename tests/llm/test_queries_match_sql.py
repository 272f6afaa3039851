import duckdb
import pytest

from playshelf.llm import queries, queries_sql
from tests.comparing import assert_same_rows

SQL_BY_QUERY = {
    queries.document_near_duplicates: queries_sql.DOCUMENT_COMPONENTS_SQL,
    queries.nearest_vectors: queries_sql.TOP_INNER_PRODUCTS_SQL,
    queries.vector_near_duplicates: queries_sql.VECTOR_COMPONENTS_SQL,
    queries.repeated_passages: queries_sql.SUBSTRING_DEDUP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)
