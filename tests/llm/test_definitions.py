"""Tests that compare reports with their reference SQL definitions, run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from roadtally.llm import definitions, queries
from tests.support import assert_same_rows

DEFINITIONS = {
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.benchmark_overlap: definitions.BENCHMARK_OVERLAP_SQL,
    queries.archived_pages: definitions.ARCHIVED_PAGES_SQL,
    queries.near_duplicate_classes: definitions.NEAR_DUPLICATE_CLASSES_SQL,
}


@pytest.mark.parametrize("query", DEFINITIONS)
def test_report_matches_reference_sql(spark, small_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(DEFINITIONS[query]))
    assert_same_rows(query(spark, small_dir), expected)
