"""Each feed is parsed once, however often a job needs its rows."""

from __future__ import annotations

import pytest

from pricelake.operators import silver
from pricelake.plans import flows, jobs


@pytest.mark.parametrize("job", [jobs.carry_forward_closes, jobs.symbol_history_coverage, jobs.backfill_plan, jobs.gold_comparison_pairs])
def test_jobs_read_stored_daily_bars(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "tick_messages.parquet" not in plan and "api_responses.parquet" not in plan


def test_the_whole_flow_decodes_ticks_once(spark, data_dir, scratch, monkeypatch):
    calls, decode = [], silver.decode_ticks
    monkeypatch.setattr(silver, "decode_ticks", lambda messages: calls.append(1) or decode(messages))
    flows.medallion_refresh(spark, f"{data_dir}/sf0.001", scratch)
    assert len(calls) == 1
