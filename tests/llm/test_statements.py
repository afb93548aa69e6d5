"""Compare queries that have exact results with their DuckDB SQL equivalents on the sample corpus."""

import duckdb
import pytest

from cardlens.llm import queries, sql

SQL_BY_QUERY = {
    queries.exact_duplicates: sql.EXACT_DUPLICATES,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_duckdb_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(SQL_BY_QUERY[query])
        actual = query(spark, sample_dir)
        assert actual.columns == expected.columns
        assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
