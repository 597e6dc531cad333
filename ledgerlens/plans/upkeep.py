"""Jobs that change stored tables in place: redelivered ledger files and tasks whose reviewer has left.

The tables are named in the catalog.  Each job writes the changed table
beside the old one and switches the name over in one step (see
:func:`ledgerlens.sources.tables.switch_table`), so that a failure leaves the
old rows, and a repeated call finds nothing more to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import joins
from ledgerlens.session import stored
from ledgerlens.sources.tables import scan_table, switch_table, table_location

UNFINISHED = ("OPEN", "IN_PROGRESS")


def replaced_deliveries(lines: DataFrame, sources: DataFrame) -> DataFrame:
    """``source_id`` of every delivery that a later one of its file replaces, and that one's id as ``replaced_by``.

    Deliveries of one file share ``analysis_id`` and ``file_name``.  Those
    without lines neither replace nor are replaced.  Only sources of files
    delivered more than once are looked for in ``lines``.
    """
    file = ["analysis_id", "file_name"]
    again = sources.groupBy(*file).agg(F.collect_list(F.struct("source_id", "uploaded_ts")).alias("deliveries")).filter(
        F.size("deliveries") > 1).select(*file, F.inline("deliveries"))
    again = stored(again, "repeated-deliveries")
    delivered = lines.join(joins.broadcast_if_small(again.select("source_id")), "source_id", "left_semi").select("source_id").distinct()
    found = again.join(delivered, "source_id")
    latest = found.groupBy(*file).agg(F.max(F.struct("uploaded_ts", "source_id")).alias("latest"))
    same_file = [found[c].eqNullSafe(latest[c]) for c in file]
    return found.join(latest, same_file).select("source_id", F.col("latest.source_id").alias("replaced_by")).filter(
        "source_id <> replaced_by")


def replace_redelivered_files(spark: SparkSession, ledger: str, sources: DataFrame, archive: str) -> DataFrame:
    """Keep only the latest delivery of each file in catalog table ``ledger``; returns the table.

    The lines of earlier deliveries go to the folder ``archive`` with
    ``replaced_by``.  Lines of unlisted sources stay.  The archive has one
    part for each state of the ledger that lines were taken from, so a call
    that repeats a failed one writes the same part again instead of adding
    the lines twice.
    """
    lines = scan_table(spark, ledger)
    replaced = stored(replaced_deliveries(lines, sources), "replaced-deliveries")
    if replaced.isEmpty():
        return lines
    replaced = joins.broadcast_if_small(replaced)
    state = table_location(spark, ledger).rstrip("/").rsplit("/", 1)[-1]
    lines.join(replaced, "source_id").select(*lines.columns, "replaced_by").write.mode("overwrite").parquet(
        f"{archive.rstrip('/')}/taken_from={state}")
    switch_table(lines.join(replaced, "source_id", "left_anti").select(*lines.columns), ledger)
    return scan_table(spark, ledger)


def stranded_tasks(tasks: DataFrame, results: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Unfinished tasks that no active reviewer has, with the ``company_code`` of their result line.

    Such tasks are few beside result lines, which are not shuffled while the
    tasks are small.
    """
    active = joins.broadcast_if_small(reviewers.filter("active").select(F.col("id").alias("assigned_id")))
    stranded = stored(tasks.filter(F.col("status").isin(*UNFINISHED)).join(active, "assigned_id", "left_anti").select(
        "task_id", "analysis_result_id", "transaction_id", "row_id", "assigned_id"), "stranded-tasks")
    wanted = joins.broadcast_if_small(stranded.select(
        "task_id", "analysis_result_id", F.col("transaction_id").alias("txid"), F.col("row_id").alias("rowid")))
    codes = results.select("analysis_result_id", "txid", "rowid", "company_code").join(
        wanted, ["analysis_result_id", "txid", "rowid"]).groupBy("task_id").agg(F.min("company_code").alias("company_code"))
    return stranded.join(codes, "task_id", "left").select("task_id", "company_code", "assigned_id")


def reassign_stranded_tasks(spark: SparkSession, task_table: str, results: DataFrame, routing: DataFrame,
                            reviewers: DataFrame) -> DataFrame:
    """Give unfinished tasks in catalog table ``task_table`` without an active reviewer to their company's reviewer.

    Returns every such task with its old and new reviewer.  The new one is
    null, and the task stays as it is, if the company's reviewer is not active
    either or the task's line has no company code.  An address in ``routing``
    without exactly one reviewer, or a company code without an address, is an
    error, and no task changes.
    """
    assignees = joins.resolve_assignees(routing, reviewers)
    tasks = scan_table(spark, task_table)
    stranded = stored(stranded_tasks(tasks, results, reviewers), "stranded-companies")
    joins.route_rows(stranded.filter("company_code is not null").drop("assigned_id"), "company_code", assignees)
    active = reviewers.filter("active").select(F.col("id").alias("new_assigned_id"))
    takers = joins.broadcast_if_small(assignees.withColumnRenamed("assigned_id", "new_assigned_id").join(
        active, "new_assigned_id", "left_semi").select("company_code", "new_assigned_id"))
    moves = stored(stranded.join(takers, "company_code", "left").select(
        "task_id", "company_code", F.col("assigned_id").alias("old_assigned_id"), "new_assigned_id"), "reassigned-tasks")
    changed = moves.filter("new_assigned_id is not null").select("task_id", "new_assigned_id")
    if not changed.isEmpty():
        assigned = F.coalesce("new_assigned_id", "assigned_id").alias("assigned_id")
        switch_table(tasks.join(joins.broadcast_if_small(changed), "task_id", "left").select(
            *[assigned if c == "assigned_id" else F.col(c) for c in tasks.columns]), task_table)
    return moves


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

REPLACE_REDELIVERED_FILES_SQL = """
WITH d AS (SELECT * FROM source_files s WHERE EXISTS (SELECT 1 FROM journal_lines l WHERE l.source_id = s.source_id))
SELECT * FROM journal_lines WHERE source_id IS NULL OR source_id NOT IN (
  SELECT a.source_id FROM d a JOIN d b ON a.analysis_id = b.analysis_id AND a.file_name = b.file_name
  WHERE (b.uploaded_ts, b.source_id) > (a.uploaded_ts, a.source_id))
"""

REASSIGN_STRANDED_TASKS_SQL = """
WITH owner AS (
  SELECT r.company_code, u.id FROM routing r JOIN reviewers u ON u.email = r.email WHERE r.rule_set = 'default' AND u.active)
SELECT t.task_id, l.company_code, t.assigned_id AS old_assigned_id, owner.id AS new_assigned_id
FROM review_tasks t
LEFT JOIN result_lines l ON l.analysis_result_id = t.analysis_result_id AND l.rowid = t.row_id AND l.txid = t.transaction_id
LEFT JOIN owner ON owner.company_code = l.company_code
WHERE t.status IN ('OPEN', 'IN_PROGRESS') AND NOT EXISTS (SELECT 1 FROM reviewers u WHERE u.active AND u.id = t.assigned_id)
"""
