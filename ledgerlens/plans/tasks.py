"""Review tasks: routing flagged lines to reviewers and creating each task once.

A task belongs to one line of one run; its key is (analysis, result,
transaction, row).  Status, type and assignee are not part of the key, so a
line that already has a task - in any state - gets no second one, while the
same line under a new run does.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import strict_ymd, text_date_window
from ledgerlens.functions.keys import task_id
from ledgerlens.operators import aggregations as agg
from ledgerlens.operators import joins
from ledgerlens.plans.common import DEFAULT_RUN_SQL, LedgerTables, default_run
from ledgerlens.sources.tables import path_exists

DEFAULT_RULE_SET = "default"
DEFAULT_AUDIT_AREAS = ("Audit Area 1",)
TASK_COLUMNS = ["analysis_id", "analysis_result_id", "transaction_id", "row_id", "risk", "effective_date",
                "assigned_id", "type", "status", "audit_areas", "task_id"]


def routing_rules(routing: DataFrame, rule_set: str) -> DataFrame:
    return routing.filter(F.col("rule_set") == rule_set)


def resolve_assignees(spark: SparkSession, tables_dir: str, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Company code to reviewer id for one rule set; fails on unmatched or ambiguous addresses."""
    t = LedgerTables(spark, tables_dir)
    return joins.resolve_assignees(routing_rules(t.routing, rule_set), t.reviewers)


def email_match_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing addresses (all rule sets) that match no reviewer or more than one."""
    t = LedgerTables(spark, tables_dir)
    return joins.email_match_problems(t.routing, t.reviewers)


def run_lines(t: LedgerTables, run: str) -> DataFrame:
    """Result lines of one run (the filter reaches the Parquet scan)."""
    return t.result_lines.filter(F.col("analysis_result_id") == run)


def route_lines_to_reviewers(spark: SparkSession, tables_dir: str, run: str | None = None,
                             rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Every result line of a run with the reviewer for its company code."""
    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    assignees = joins.resolve_assignees(routing_rules(t.routing, rule_set), t.reviewers)
    routed = joins.route_rows(run_lines(t, run), "company_code", assignees)
    return routed.select("rowid", "txid", "company_code", "assigned_id")


def candidates(results: DataFrame, runs: DataFrame, run: str, min_risk: int = 1500,
               window: tuple[str, str] | None = None) -> DataFrame:
    """Lines of ``run`` at or above ``min_risk`` (and in ``window``) with the run's analysis and engagement."""
    lines = results.filter((F.col("analysis_result_id") == run) & (F.col("risk") >= min_risk))
    if window is not None:
        lines = lines.filter(text_date_window("effective_date", *window))
    info = joins.broadcast_if_small(runs.filter(F.col("analysis_result_id") == run).select(
        "analysis_result_id", "analysis_id", "engagement_id"))
    return lines.join(info, "analysis_result_id")


CANDIDATE_KEY = ["analysis_id", "analysis_result_id", "txid", "rowid"]


def lines_without_tasks(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """High-risk lines of a run that have no review task yet."""
    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    tasks = t.review_tasks.filter(F.col("analysis_result_id") == run)
    todo = joins.new_tasks(candidates(t.result_lines, t.analysis_runs, run), tasks, candidate_key=CANDIDATE_KEY)
    return todo.select("analysis_result_id", "rowid", "txid", "risk")


def task_outcomes(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Each high-risk line of a run as ``existing`` (with its task id) or ``created``."""
    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    tasks = t.review_tasks.filter(F.col("analysis_result_id") == run)
    out = joins.task_outcomes(candidates(t.result_lines, t.analysis_runs, run), tasks, candidate_key=CANDIDATE_KEY)
    return out.select("rowid", "txid", "outcome", "task_id")


def shape_tasks(lines: DataFrame, audit_areas=DEFAULT_AUDIT_AREAS) -> DataFrame:
    """Turn routed candidate lines into task rows: type ENTRY, status OPEN, stable ``task_id``."""
    return lines.select(
        "analysis_id", "analysis_result_id", "engagement_id",
        F.col("txid").alias("transaction_id"), F.col("rowid").alias("row_id"), "risk",
        strict_ymd("effective_date").alias("effective_date"), "assigned_id",
        F.lit("ENTRY").alias("type"), F.lit("OPEN").alias("status"),
        F.array(*[F.lit(a) for a in audit_areas]).cast("array<string>").alias("audit_areas"),
    ).withColumn("task_id", task_id())


def build_task_rows(spark: SparkSession, tables_dir: str, run: str | None = None,
                    rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Review-task rows for the high-risk lines of a run."""
    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    assignees = joins.resolve_assignees(routing_rules(t.routing, rule_set), t.reviewers)
    routed = joins.route_rows(candidates(t.result_lines, t.analysis_runs, run), "company_code", assignees)
    return shape_tasks(routed).select(
        "task_id", "analysis_id", "analysis_result_id", "engagement_id", "transaction_id", "row_id",
        "type", "status", "audit_areas", "assigned_id")


def assign_tasks(spark: SparkSession, results: DataFrame, runs: DataFrame, routing: DataFrame,
                 reviewers: DataFrame, existing_tasks: DataFrame, task_table: str, run: str,
                 rule_set: str = DEFAULT_RULE_SET, window: tuple[str, str] = ("2025-04-01", "2025-06-01"),
                 min_risk: int = 1500, audit_areas=DEFAULT_AUDIT_AREAS) -> DataFrame:
    """Create one open task per high-risk line of ``run`` in ``window`` that has none.

    Existing tasks are ``existing_tasks`` plus everything already appended
    to ``task_table``.  Every routing address is resolved and every
    candidate's company code checked before anything is written; on failure
    nothing is appended.  New tasks are appended to ``task_table`` in their
    own folder and returned from there, so a second call finds them and
    creates nothing.
    """
    assignees = joins.resolve_assignees(routing_rules(routing, rule_set), reviewers)
    cands = candidates(results, runs, run, min_risk, window)
    routed = joins.route_rows(cands, "company_code", assignees)
    known = existing_tasks.select(*joins.TASK_KEY)
    if path_exists(spark, task_table):
        known = known.unionByName(spark.read.parquet(task_table).select(*joins.TASK_KEY))
    known = known.filter(F.col("analysis_result_id") == run)
    fresh = joins.new_tasks(routed, known, candidate_key=CANDIDATE_KEY)
    tasks = shape_tasks(fresh, audit_areas).select(*TASK_COLUMNS, "engagement_id")
    part = f"{task_table.rstrip('/')}/append_id={uuid.uuid4().hex}"
    tasks.write.mode("overwrite").parquet(part)
    return spark.read.parquet(part).select(*TASK_COLUMNS)


def assign_review_tasks(spark: SparkSession, tables_dir: str, task_table: str | None = None,
                        run: str | None = None, rule_set: str = DEFAULT_RULE_SET) -> DataFrame:
    """Assign review tasks for a run; new tasks go to ``task_table`` (default: a fresh work folder)."""
    from ledgerlens.session import work_path

    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    task_table = task_table or work_path(spark, "review_tasks")
    return assign_tasks(spark, t.result_lines, t.analysis_runs, t.routing, t.reviewers, t.review_tasks,
                        task_table, run, rule_set)


def duplicate_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task keys carrying more than one review task."""
    return agg.duplicate_tasks(LedgerTables(spark, tables_dir).review_tasks)


def reviewer_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, in-progress, resolved and total tasks per reviewer."""
    t = LedgerTables(spark, tables_dir)
    return agg.reviewer_workload(t.review_tasks, t.reviewers)


def task_backlog_aging(spark: SparkSession, tables_dir: str,
                       as_of: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Open and in-progress tasks per analysis in age buckets as of ``as_of``."""
    return agg.backlog_aging(LedgerTables(spark, tables_dir).review_tasks, as_of)


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

RESOLVE_ASSIGNEES_SQL = """
SELECT DISTINCT r.company_code, r.email, u.id AS assigned_id
FROM routing r JOIN reviewers u ON u.email = r.email WHERE r.rule_set = 'default'
"""

EMAIL_MATCH_CHECK_SQL = """
WITH e AS (SELECT email, list_sort(list(DISTINCT rule_set)) AS rule_sets FROM routing GROUP BY email)
SELECT e.email, (SELECT count(*) FROM reviewers u WHERE u.email = e.email) AS n_users, e.rule_sets
FROM e WHERE (SELECT count(*) FROM reviewers u WHERE u.email = e.email) <> 1
"""

ROUTE_LINES_TO_REVIEWERS_SQL = f"""
WITH a AS ({RESOLVE_ASSIGNEES_SQL})
SELECT l.rowid, l.txid, l.company_code, a.assigned_id FROM result_lines l JOIN a ON a.company_code = l.company_code
WHERE l.analysis_result_id = {DEFAULT_RUN_SQL}
"""

LINES_WITHOUT_TASKS_SQL = f"""
SELECT l.analysis_result_id, l.rowid, l.txid, l.risk
FROM result_lines l JOIN analysis_runs r ON r.analysis_result_id = l.analysis_result_id
WHERE l.analysis_result_id = {DEFAULT_RUN_SQL} AND l.risk >= 1500
  AND NOT EXISTS (SELECT 1 FROM review_tasks t WHERE t.analysis_id = r.analysis_id
                  AND t.analysis_result_id = l.analysis_result_id AND t.transaction_id = l.txid AND t.row_id = l.rowid)
"""

DUPLICATE_TASKS_SQL = """
SELECT analysis_id, analysis_result_id, transaction_id, row_id, count(*) AS n_tasks,
       list_sort(list(task_id)) AS task_ids, list_sort(list(DISTINCT status)) AS statuses
FROM review_tasks GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

REVIEWER_WORKLOAD_SQL = """
SELECT u.id, u.email,
       count(t.task_id) FILTER (WHERE t.status = 'OPEN') AS n_open,
       count(t.task_id) FILTER (WHERE t.status = 'IN_PROGRESS') AS n_in_progress,
       count(t.task_id) FILTER (WHERE t.status = 'RESOLVED') AS n_resolved,
       count(t.task_id) AS n_total
FROM reviewers u LEFT JOIN review_tasks t ON t.assigned_id = u.id GROUP BY u.id, u.email
"""

TASK_BACKLOG_AGING_SQL = """
WITH t AS (
  SELECT analysis_id,
         (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(created_ts)) // 86400000000 AS age
  FROM review_tasks WHERE status IN ('OPEN', 'IN_PROGRESS') AND created_ts <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT analysis_id, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 365 THEN '91-365'
                         ELSE '>365' END AS bucket, count(*) AS n_tasks
FROM t GROUP BY 1, 2
"""
