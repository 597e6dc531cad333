"""Physical plans: filters reach the scan, only needed columns are read, lookups are broadcast,
per-group top-k is limited before the shuffle, and no Python evaluation sits in any plan."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens.plans import ledger_reports, results, subledger, tasks
from tests.conftest import tables_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_risk_threshold_reaches_the_scan(spark):
    p = plan_text(results.lines_at_or_above_risk(spark, tables_dir()))
    assert "GreaterThanOrEqual(risk,3000)" in p


def test_run_filter_reaches_the_scan_and_prunes_columns(spark):
    p = plan_text(tasks.lines_without_tasks(spark, tables_dir()))
    assert "EqualTo(analysis_result_id," in p and "GreaterThanOrEqual(risk,1500)" in p
    assert "ReadSchema: struct<analysis_result_id:string,rowid:bigint,txid:bigint,risk:int>" in p


def test_date_window_prefilter_reaches_the_scan(spark):
    p = plan_text(results.lines_in_date_window(spark, tables_dir()))
    assert "GreaterThanOrEqual(effective_date,2025)" in p and "LessThan(effective_date,2026)" in p


def test_aggregate_reads_only_its_columns(spark):
    p = plan_text(ledger_reports.trial_balance(spark, tables_dir()))
    assert "ReadSchema: struct<company_code:string,account:string,effective_date:date,amount:decimal(18,2)>" in p


def test_small_lookups_are_broadcast(spark):
    assert "BroadcastHashJoin" in plan_text(results.latest_result_lines(spark, tables_dir()))
    assert "BroadcastHashJoin" in plan_text(ledger_reports.tag_fiscal_period(spark, tables_dir()))


def test_top_k_is_limited_per_group_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan_text(results.top_risk_transactions(spark, tables_dir()))


@pytest.mark.parametrize("job", [
    ledger_reports.score_ledger_rules, ledger_reports.benford_first_digit, ledger_reports.keyword_search_lines,
    ledger_reports.assign_row_ids, results.parse_result_links, results.risk_percent,
    subledger.subledger_party_summary, tasks.build_task_rows,
])
def test_no_python_evaluation(spark, job):
    p = plan_text(job(spark, tables_dir()))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p
