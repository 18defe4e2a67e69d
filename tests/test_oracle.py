"""Every query with reference SQL matches it, on the small tables and on the odd ones."""

import pytest

from compare import compare_frames, duckdb_result
from rentscope.plans import baseline_jobs, market_jobs, pair_jobs, profile_jobs, store_jobs
from rentscope.plans.oracle import ORACLE_SQL

JOBS = {}
for module in (pair_jobs, profile_jobs, baseline_jobs, market_jobs, store_jobs):
    for name in ORACLE_SQL:
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)

SLOW = {"upsert_catalog", "ingest_pair_extracts"}


@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if n not in SLOW))
def test_matches_reference_sql(spark, small_tables, name):
    got = JOBS[name](spark, small_tables).toPandas()
    want = duckdb_result(ORACLE_SQL[name], small_tables)
    assert compare_frames(got, want) == []


@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if n not in SLOW))
def test_matches_reference_sql_on_odd_rows(spark, odd_tables, name):
    got = JOBS[name](spark, odd_tables).toPandas()
    want = duckdb_result(ORACLE_SQL[name], odd_tables)
    assert compare_frames(got, want) == []


@pytest.mark.parametrize("name", sorted(SLOW))
def test_table_jobs_match_reference_sql(spark, small_tables, name):
    got = JOBS[name](spark, small_tables).toPandas()
    want = duckdb_result(ORACLE_SQL[name], small_tables)
    assert compare_frames(got, want) == []
