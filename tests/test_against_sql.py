"""Every job with a DuckDB statement of its result, compared on the smallest tables
and on the table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import compare
from pricelake.plans import jobs
from pricelake.plans.duckdb_sql import QUERIES_SQL

SLOW = {"silver_bars_incremental_merge"}


@pytest.mark.parametrize("name", sorted(QUERIES_SQL))
def test_job_matches_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.001")
    if name in SLOW:
        pytest.skip("exercised on the odd tables")
    df = getattr(jobs, name)(spark, base)
    assert compare(df, base, QUERIES_SQL[name], ignore=("processed_timestamp",)) == []


@pytest.mark.parametrize("name", ["classify_responses", "silver_api_bars", "silver_history_bars", "silver_quotes",
                                  "silver_ticks", "quarantine_history", "unified_daily_bars",
                                  "gold_comparison_pairs", "watchlist_snapshot", "silver_bars_incremental_merge"])
def test_job_matches_sql_on_odd_tables(spark, data_dir, name):
    base = os.path.join(data_dir, "odd")
    if not os.path.isdir(base):
        pytest.skip("no odd tables")
    df = getattr(jobs, name)(spark, base)
    assert compare(df, base, QUERIES_SQL[name], ignore=("processed_timestamp",)) == []
