"""Physical plans: no Python in batch jobs, filters reach the scan, windows are partitioned."""

import contextlib
import io
import os

from pricelake.plans import jobs
from pricelake.plans.lake import Lake


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_batch_jobs_run_no_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for name in ("silver_ticks", "gold_comparison_pairs", "watchlist_snapshot", "flatten_daily_series"):
        lake = Lake(spark, base)
        df = {"silver_ticks": lake.ticks, "gold_comparison_pairs": lake.pairs,
              "watchlist_snapshot": jobs.watchlist_snapshot(spark, base), "flatten_daily_series": lake.flat}[name]
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_arrival_filter_is_pushed_to_the_scan(spark, data_dir):
    lake = Lake(spark, os.path.join(data_dir, "sf0.001"), before="2024-12-10 00:00:00")
    plan = _plan(lake.raw.tick_messages)
    assert "PushedFilters: [IsNotNull(enqueued_at), LessThan(enqueued_at" in plan


def test_windows_partition_by_symbol(spark, data_dir):
    lake = Lake(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(lake.moving_averages())
    assert "Window [" in plan and "[symbol" in plan


def test_no_cartesian_or_nested_loop_joins(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    lake = Lake(spark, base)
    for name, df in {"pairs": lake.pairs, "comparison": lake.comparison("month"),
                     "carry_forward": lake.carry_forward, "unified": lake.unified,
                     "coverage": jobs.symbol_history_coverage(spark, base),
                     "history_window": jobs.history_window(spark, base)}.items():
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, name
