"""Publishing results as tables and files, and typed conversions on the way out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import coerce_date_columns as coerce_columns, strict_ymd
from ledgerlens.operators import aggregations as agg
from ledgerlens.operators import ordered
from ledgerlens.operators.filters import filter_by_spec, filter_risk, select_fields
from ledgerlens.plans.common import DEFAULT_RUN_SQL, LATEST_RUNS_SQL, LedgerTables, default_run, ymd_sql
from ledgerlens.schemas import JOURNAL_LINES, RESULT_LINES, select_schema
from ledgerlens.session import work_path
from ledgerlens.sources.csv import read_csv_typed, write_csv, write_single_gzip_csv
from ledgerlens.sources.tables import overwrite_path, overwrite_table, scan_table

DEFAULT_TXID_BOUND = 100000050000

# Logical result-table names and the table each one is read from.
RESULT_TABLES = {"gl_journal_lines": "result_lines", "tasks": "review_tasks"}


def extract_ledger_lines(lines: DataFrame, bound: int, target: str, staging: str) -> str:
    """Lines with ``txid < bound`` as one gzip CSV file at ``target`` (see ``write_single_gzip_csv``)."""
    return write_single_gzip_csv(lines.filter(F.col("txid") < F.lit(bound)), target, staging)


def extract_ledger_gzip_csv(spark: SparkSession, tables_dir: str, bound: int = DEFAULT_TXID_BOUND,
                            target: str | None = None) -> DataFrame:
    """Extract lines below a journal-number bound to one gzip CSV; returns the file read back."""
    lines = LedgerTables(spark, tables_dir).journal_lines
    root = work_path(spark, "ledger_extract")
    target = target or f"{root}/general_ledger_extract.csv.gz"
    extract_ledger_lines(lines, bound, target, f"{root}/staging")
    return read_csv_typed(spark, target, JOURNAL_LINES)


def write_results_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all result lines as a CSV folder; returns it read back with the declared schema."""
    results = LedgerTables(spark, tables_dir).result_lines
    path = path or work_path(spark, "result_lines_csv")
    write_csv(results, path)
    return read_csv_typed(spark, path, RESULT_LINES)


def export_table(tables: dict[str, DataFrame], logical_name: str, query: dict, fields=None) -> DataFrame:
    """Pick a result table by logical name, filter it by a query dictionary and project it."""
    if logical_name not in tables:
        raise ValueError(f"unknown logical table name: {logical_name!r}")
    return select_fields(filter_by_spec(tables[logical_name], query), fields)


EXPORT_FIELDS = ["rowid", "txid", "risk", "effective_date", "company_code"]


def export_result_lines(spark: SparkSession, tables_dir: str, run: str | None = None,
                        fields=tuple(EXPORT_FIELDS), path: str | None = None) -> DataFrame:
    """Export chosen fields of a run's high-risk lines in a date window to CSV; returns it read back.

    Dates held as text compare as ISO text here, as the export query does.
    """
    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    query = {"effective_date": {"$gte": "2025-04-01", "$lt": "2025-06-01"}, "risk": {"$gte": 1500},
             "analysis_result_id": run}
    tables = {name: getattr(t, table) for name, table in RESULT_TABLES.items()}
    exported = export_table(tables, "gl_journal_lines", query, list(fields) if fields else None)
    path = path or work_path(spark, "result_export")
    write_csv(exported, path)
    schema = select_schema(RESULT_LINES, exported.columns)
    return read_csv_typed(spark, path, schema)


def publish_results(df: DataFrame, threshold: int, target: str | None, coerce_dates: bool = True,
                    table: str | None = None) -> DataFrame:
    """Keep ``risk >= threshold``, parse ``_date`` columns and overwrite the table at ``target``.

    ``table`` names a catalog table to overwrite; its files go to ``target``,
    or to the catalog's own place without one.

    Coercion fails (``KeyError``) when no column name contains ``_date``.
    Returns the published table read back.
    """
    out = filter_risk(df, threshold)
    if coerce_dates:
        out = coerce_columns(out)
    if table is not None:
        overwrite_table(out, table, path=target)
        return scan_table(df.sparkSession, table)
    overwrite_path(out, target)
    return df.sparkSession.read.parquet(target)


def publish_results_table(spark: SparkSession, tables_dir: str, run: str | None = None, threshold: int = 0,
                          target: str | None = None, table: str = "published_results") -> DataFrame:
    """Publish one run's lines at or above a threshold as catalog table ``table``, with ``_date`` columns as dates."""
    t = LedgerTables(spark, tables_dir)
    run = default_run(t, run)
    lines = t.result_lines.filter(F.col("analysis_result_id") == run)
    return publish_results(lines, threshold, target or work_path(spark, "published_results"), table=table)


def publish_high_risk_transactions(spark: SparkSession, tables_dir: str, threshold: int = 3000,
                                   target: str | None = None) -> DataFrame:
    """Publish the latest runs' transactions with risk at least ``threshold`` for dashboards."""
    t = LedgerTables(spark, tables_dir)
    tx = agg.rollup_transactions(ordered.latest_result_lines(t.result_lines, t.analysis_runs))
    out = filter_risk(tx, threshold)
    target = target or work_path(spark, "high_risk_transactions")
    overwrite_path(out, target)
    return spark.read.parquet(target)


def coerce_subledger_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subledger's text ``date`` parsed as ``date_value`` (null unless clean year-month-day)."""
    entries = LedgerTables(spark, tables_dir).subledger_entries
    return entries.select("entry_id", "date", strict_ymd("date").alias("date_value"))


def coerce_date_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``_date`` column of the subledger parsed to dates."""
    entries = LedgerTables(spark, tables_dir).subledger_entries
    return coerce_columns(entries).select("entry_id", "date", "due_date", "ship_date", "due_date_note", "amount")


def describe_result_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column profile of each result table under its logical name."""
    t = LedgerTables(spark, tables_dir)
    return agg.profile_tables({name: getattr(t, table) for name, table in RESULT_TABLES.items()})


# Reference SQL (DuckDB) for the jobs above; see ``ledgerlens.plans.common``.

EXTRACT_LEDGER_GZIP_CSV_SQL = f"SELECT * FROM journal_lines WHERE txid < {DEFAULT_TXID_BOUND}"

WRITE_RESULTS_CSV_SQL = "SELECT * FROM result_lines"

EXPORT_RESULT_LINES_SQL = f"""
SELECT rowid, txid, risk, effective_date, company_code FROM result_lines
WHERE effective_date >= '2025-04-01' AND effective_date < '2025-06-01' AND risk >= 1500
  AND analysis_result_id = {DEFAULT_RUN_SQL}
"""

PUBLISH_RESULTS_TABLE_SQL = f"""
SELECT analysis_result_id, rowid, txid, risk, {ymd_sql('effective_date')} AS effective_date,
       {ymd_sql('posted_date')} AS posted_date, company_code, account, amount, entered_by
FROM result_lines WHERE analysis_result_id = {DEFAULT_RUN_SQL} AND risk >= 0
"""

PUBLISH_HIGH_RISK_TRANSACTIONS_SQL = f"""
SELECT r.analysis_result_id, r.txid, max(r.risk) AS risk, count(*) AS n_lines,
       CAST(sum(r.amount) AS DECIMAL(28,2)) AS net_amount, min({ymd_sql('r.effective_date')}) AS effective_date
FROM result_lines r JOIN ({LATEST_RUNS_SQL}) l ON l.analysis_result_id = r.analysis_result_id
GROUP BY 1, 2 HAVING max(r.risk) >= 3000
"""

COERCE_SUBLEDGER_DATES_SQL = f"SELECT entry_id, date, {ymd_sql('date')} AS date_value FROM subledger_entries"

COERCE_DATE_COLUMNS_SQL = f"""
SELECT entry_id, date, {ymd_sql('due_date')} AS due_date, {ymd_sql('ship_date')} AS ship_date,
       {ymd_sql('due_date_note')} AS due_date_note, amount
FROM subledger_entries
"""

RELOAD_EXPORTED_RESULTS_SQL = f"""
SELECT analysis_result_id, rowid, txid, risk, {ymd_sql('effective_date')} AS effective_date,
       {ymd_sql('posted_date')} AS posted_date, account, CAST(amount AS DOUBLE) AS amount, entered_by
FROM result_lines WHERE analysis_result_id = {DEFAULT_RUN_SQL}
"""
