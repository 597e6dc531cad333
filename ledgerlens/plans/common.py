"""Access to the ledger tables of one folder and shared job parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.ordered import newest_run_with_results
from ledgerlens.sources.tables import read_table

TABLES = (
    "journal_lines", "source_files", "result_lines", "review_tasks", "subledger_entries", "ledger_feed",
    "analysis_runs", "reviewers", "routing", "accounts", "fiscal_periods",
)


class LedgerTables:
    """Lazy readers for the ledger tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def default_run(t: LedgerTables, run: str | None = None) -> str:
    """``run`` if given, else the newest completed run that has result lines."""
    if run is not None:
        return run
    found = newest_run_with_results(t.result_lines, t.analysis_runs)
    if found is None:
        raise ValueError("no completed run with result lines")
    return found


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names.  These state what the jobs return and are used to test
# them; the jobs themselves are DataFrame plans.


def ymd_sql(col: str) -> str:
    """SQL for strict year-month-day text to date (null unless the whole text is such a date)."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND substr({col}, 1, 4) <> '0000' THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END")


def utc_date_sql(col: str) -> str:
    """SQL for the UTC calendar date of a timestamp with time zone."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# Each analysis's latest completed run.
LATEST_RUNS_SQL = """
SELECT analysis_id, analysis_result_id FROM (
  SELECT analysis_id, analysis_result_id,
         row_number() OVER (PARTITION BY analysis_id
                            ORDER BY completed_ts DESC, analysis_result_id DESC) AS rk
  FROM analysis_runs WHERE status = 'COMPLETED' AND completed_ts IS NOT NULL) WHERE rk = 1
"""

# The newest completed run that has result lines (the jobs' default run).
DEFAULT_RUN_SQL = """
(SELECT analysis_result_id FROM analysis_runs
 WHERE status = 'COMPLETED' AND completed_ts IS NOT NULL
   AND analysis_result_id IN (SELECT analysis_result_id FROM result_lines)
 ORDER BY completed_ts DESC, analysis_result_id DESC LIMIT 1)
"""
