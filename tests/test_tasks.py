"""Review-task workflow over the test tables: routing failures and idempotent creation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import ordered
from ledgerlens.operators.joins import AssignmentError
from ledgerlens.plans import analysis, tasks
from ledgerlens.plans.common import LedgerTables, default_run
from ledgerlens.session import work_path
from tests.conftest import tables_dir


def test_assign_review_tasks_creates_each_task_once(spark):
    folder = tables_dir("sf0.01")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tasks"
    first = tasks.assign_review_tasks(spark, folder, task_table=table)
    n = first.count()
    assert n > 0
    assert first.select("analysis_result_id", "row_id").distinct().count() == n
    assert {r["type"] for r in first.collect()} == {"ENTRY"} and {r["status"] for r in first.collect()} == {"OPEN"}
    second = tasks.assign_review_tasks(spark, folder, task_table=table)
    assert second.count() == 0
    assert spark.read.parquet(table).count() == n


def test_new_tasks_exclude_lines_that_have_one(spark):
    folder = tables_dir("sf0.01")
    t = LedgerTables(spark, folder)
    run = default_run(t)
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tasks"
    created = tasks.assign_review_tasks(spark, folder, task_table=table)
    existing = t.review_tasks.filter(F.col("analysis_result_id") == run).select(
        "analysis_id", "analysis_result_id", "transaction_id", "row_id")
    assert created.join(existing, ["analysis_id", "analysis_result_id", "transaction_id", "row_id"]).count() == 0
    outcomes = tasks.task_outcomes(spark, folder)
    in_window = created.select(F.col("row_id").alias("rowid"))
    assert outcomes.join(in_window, "rowid").filter("outcome = 'existing'").count() == 0


def test_legacy_rule_set_fails_and_writes_nothing(spark):
    folder = tables_dir("sf0.01")
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tasks"
    with pytest.raises(AssignmentError) as err:
        tasks.assign_review_tasks(spark, folder, task_table=table, rule_set="legacy")
    assert "@" in str(err.value)
    with pytest.raises(AssignmentError):
        tasks.resolve_assignees(spark, folder, rule_set="legacy")
    import os
    assert not os.path.exists(table)


def test_build_task_rows_ids_follow_the_key(spark):
    rows = tasks.build_task_rows(spark, tables_dir("sf0.01"))
    assert rows.count() == rows.select("task_id").distinct().count() == rows.select("row_id").distinct().count()


def test_a_scored_ledger_is_found_as_the_latest_run_and_gets_tasks(spark):
    t = LedgerTables(spark, tables_dir())
    routed = t.routing.filter("rule_set = 'default'").select("company_code")
    ledger = t.journal_lines.join(t.accounts.filter("verified").select("account"), "account", "left_semi").join(
        routed, "company_code", "left_semi")
    root = work_path(spark, "scored")
    outcome = analysis.run_analysis(ledger, t.source_files, t.accounts, t.fiscal_periods, root)
    lines, runs = analysis.result_lines_table(spark, root), analysis.analysis_runs_table(spark, root)
    run = ordered.newest_run_with_results(lines, runs)
    assert run == outcome.analysis_result_id
    assert ordered.latest_result_lines(lines, runs).count() == ledger.count()

    def assign():
        return tasks.assign_tasks(spark, lines, runs, t.routing, t.reviewers, t.review_tasks, f"{root}/tasks", run)

    expected = outcome.lines.filter("risk >= 1500 AND effective_date >= '2025-04-01' AND effective_date < '2025-06-01'").count()
    created = assign()
    assert created.count() == expected > 0
    assert created.filter("assigned_id IS NULL OR effective_date IS NULL").count() == 0
    assert assign().count() == 0
