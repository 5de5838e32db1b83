"""Tests that every query with an exact result matches its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from fleetlake.queries import jobs, jobs_sql, streams
from fleetlake.queries.catalog import QUERIES
from fleetlake.session import configured
from tests.exact_queries import EQUIVALENT_SQL
from tests.odd_rows import write_edge_case_export
from tests.support import NO_BROADCAST_CONF, SMALL_SLICES_CONF, assert_matches_sql

# Edge cases for end-to-end jobs and streaming queries are covered by their own tests.
SINGLE_STEP_QUERIES = [
    query
    for name, query in QUERIES.items()
    if query.__module__ != streams.__name__
    and not (query.__module__ == jobs.__name__ and "warehouse" in name)
]


class TestSampleExport:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, export):
        return lambda query: assert_matches_sql(
            query(spark, export), export, EQUIVALENT_SQL[query]
        )

    @pytest.mark.parametrize("query", EQUIVALENT_SQL)
    def test_matches_reference_sql(self, outcomes, query):
        outcomes[query].result()


class TestEdgeCasesWithFullScalePlans:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, odd_export):
        with configured(spark, SMALL_SLICES_CONF | NO_BROADCAST_CONF):
            yield lambda query: assert_matches_sql(
                query(spark, odd_export), odd_export, EQUIVALENT_SQL[query]
            )

    @pytest.mark.parametrize(
        "query", [query for query in SINGLE_STEP_QUERIES if query in EQUIVALENT_SQL]
    )
    def test_matches_reference_sql(self, outcomes, query):
        outcomes[query].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def check(spark, tmp_path_factory):
        export_dir = tmp_path_factory.mktemp("empty")
        write_edge_case_export(export_dir, is_empty=True)

        def check_query(query) -> None:
            result_df = query(spark, str(export_dir))
            if query in EQUIVALENT_SQL:
                assert_matches_sql(result_df, str(export_dir), EQUIVALENT_SQL[query])
            else:
                assert not result_df.collect()

        return check_query

    @pytest.mark.parametrize(
        "query",
        [*SINGLE_STEP_QUERIES, jobs.warehouse_incremental, streams.stream_fact_refresh],
    )
    def test_returns_no_rows_except_totals(self, outcomes, query):
        outcomes[query].result()


def test_compaction_preserves_records_and_writes_one_file_per_day(spark, export):
    compacted_df = jobs.raw_compaction(spark, export)
    assert_matches_sql(
        compacted_df.drop("data_file"), export, jobs_sql.COMPACTED_RECORDS
    )
    assert compacted_df.selectExpr(
        "count(DISTINCT data_file) = count(DISTINCT event_date)"
    ).first()[0]
